"""Append-only result tables that a restarted job can report into again.

Rows are appended only for keys the table does not hold yet, so running
a report a second time after a stop adds no second copy. The anti-join
reads only the key columns of the existing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not in the table yet; return the table."""
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    fresh = df if existing is None else df.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def promote(spark: SparkSession, path: str, model_path: str) -> None:
    """Make a saved model the current one under ``path``.

    The new entry appears as one file or not at all, so readers find either
    the old model or the new one.
    """
    entry = spark.createDataFrame([(model_path,)], "model string").withColumn("promoted_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{path}/promotions")


def current_model(spark: SparkSession, path: str) -> str | None:
    """Where the model promoted last under ``path`` is saved; None before the first one."""
    entries = read_if_exists(spark, f"{path}/promotions")
    last = None if entries is None else entries.orderBy(F.desc("promoted_at")).first()
    return last["model"] if last else None


def report_lines(report: DataFrame) -> DataFrame:
    """Run report rows as readable text lines (one ``value`` column), for a plain-text log.

    ``report`` has the cluster report columns: model, params, num_classes,
    label, n_train, n_test, recall, weighted_f1 and accuracy.
    """
    line = F.format_string(
        "model=%s params=[%s] classes=%d label=%.1f train=%d test=%d recall=%.4f weighted_f1=%.4f accuracy=%.4f",
        "model", "params", "num_classes", "label", "n_train", "n_test", "recall", "weighted_f1", "accuracy",
    )
    return report.select(line.alias("value"))


def append_text_report(report: DataFrame, path: str) -> None:
    """Append the report's text lines to a text folder."""
    report_lines(report).coalesce(1).write.mode("append").text(path)
