"""Where jobs keep what they write.

Jobs that append reports, save models, stage CSV or run streams need a
folder every executor can reach. The library uses, in order: an explicit
path argument, the session setting ``reviewlab.outputDir``, or a folder
under the cluster's ``spark.checkpoint.dir``. Only a local-mode session
without any of these gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "reviewlab.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local-mode session that has none gets a
    new temporary folder; on a cluster an unset directory is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="reviewlab-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder for one job's outputs, under the configured output root.

    Jobs that resume, replace or append pass their input's path as ``source``
    and get the same folder for the same input each time. All others get a
    new, empty one.
    """
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/reviewlab-output"
    tag = uuid.uuid4().hex[:12] if source is None else hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{name}-{tag}"


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate in memory, spilling to disk.

    Every intermediate of this library is a deterministic function of its
    input (hash-keyed sampling, no ``rand()``), so a cached partition lost
    with an executor is recomputed to the same rows.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by local-mode Python workers, once per application.

    Python UDFs are pickled by reference to their module, so every worker
    must be able to import ``reviewlab``. In local mode the package is
    zipped and added with ``addPyFile``. On a cluster it must be installed
    on the executors or passed with ``--py-files``; nothing is shipped from
    a machine-local folder there.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or not _is_local(spark):
        return
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="reviewlab-code-"), "reviewlab.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _shipped.add(app)


ROWS_PER_PARTITION = 10_000


def right_sized(df: DataFrame, n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION, min_partitions: int = 8) -> DataFrame:
    """Give ``df`` about ``rows_per_partition`` rows per partition, and at least ``min_partitions``.

    The number follows from the rows alone, since forests draw their samples
    per partition: the same rows give the same model on every cluster.
    """
    wanted = max(min_partitions, -(-n_rows // rows_per_partition))
    current = df.rdd.getNumPartitions()
    if wanted < current:
        return df.coalesce(wanted)
    if wanted > current:
        return df.repartition(wanted)
    return df


def boosting_sized(df: DataFrame, n_rows: int) -> DataFrame:
    """Partitions for boosting, whose rounds are several short jobs each: as few as the rows allow."""
    return right_sized(df, n_rows, min_partitions=1)
