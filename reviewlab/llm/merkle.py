"""A manifest of hash trees that proves single records of a dataset.

Every record is a leaf. Runs of three neighbouring nodes become one node,
level by level, until one is left for each group of records; the groups'
top nodes form a last tree in the same way. Whoever holds the root can check
a record against its proof, the digests beside its way up.

Builders work side by side. Each takes an aligned block of leaves and appends
nodes to its log in the order in which they are completed, so a node follows
everything below it. The place of a node then follows from the sizes of the
subtrees before it, and proofs are read from the log without any search. The
blocks' top nodes are the leaves of the next storey, which is built alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

FAN_OUT = 3
LEVELS_PER_STOREY = 7

PATH = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """The SHA-256 of the given values. Each is preceded by its length in bytes; nulls are a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """The number of levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def log_place(level: int, index: int, leaves: int) -> int:
    """The place of a node in a log of ``leaves`` leaves whose nodes are written as soon as they are complete.

    A node is written after its last leaf and the lower nodes that end with
    it. Before that leaf lie all earlier leaves and one node for every full
    run among them, on every level.
    """
    last = min((index + 1) * FAN_OUT**level, leaves) - 1
    place, runs = last + level, last // FAN_OUT
    while runs:
        place, runs = place + runs, runs // FAN_OUT
    return place


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of one block: its leaves and the nodes above them up to ``levels``, in order of completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        waiting[0].append(leaf)
        for level in range(levels):
            if len(waiting[level]) < FAN_OUT and i + 1 < len(leaves):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            log.append(node)
            waiting[level] = []
            waiting[level + 1].append(node)
    return log


def read_path(log: list[str], leaf: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """For each level, the digests before and after the node on the way up from ``leaf``, joined."""
    path, index, width = [], leaf, leaves
    for level in range(levels):
        first = index - index % FAN_OUT
        run = range(first, min(first + FAN_OUT, width))
        digests = {i: log[log_place(level, i, leaves)] for i in run if i != index}
        path.append({"before": "".join(d for i, d in digests.items() if i < index), "after": "".join(d for i, d in digests.items() if i > index)})
        index, width = index // FAN_OUT, -(-width // FAN_OUT)
    return path


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the rows of each tree from 0 in order of key and digest, and add the number of its leaves.

    Sorted ranges of rows are numbered on their own and then shifted by the
    number of rows before them, so a tree may be of any size.
    """
    order = ["tree", "row.key", "row.digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "manifest-order")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"),
    )
    return rows.join(parts, ["tree", "part"]).select("tree", "leaves", (F.col("at") + F.col("shift")).alias("rank"), "row")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks are large, so only a few are unpacked at a time."""
    for batch in batches:
        for row in range(0, batch.num_rows, 16):
            yield batch.slice(row, 16)


def _log_batches(batches: Iterator[pa.RecordBatch], below: int, storey: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        open_levels = [height(leaves) - below for leaves in batch.column("leaves").to_pylist()]
        levels = [min(storey, h) for h in open_levels]
        logs = [append_nodes(digests, n) for digests, n in zip(batch.column("digests").to_pylist(), levels, strict=True)]
        added = {
            "levels": pa.array(levels, pa.int32()), "log": pa.array(logs, pa.list_(pa.string())),
            "top": pa.array([log[-1] for log in logs], pa.string()), "ends": pa.array([h <= storey for h in open_levels]),
        }
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added.values()], [*batch.schema.names[:-1], *added])


def _log_blocks(ranked: DataFrame, below: int, storey: int) -> DataFrame:
    """Let one builder log each block of neighbouring nodes, ``storey`` levels high; ``below`` levels lie under them."""
    block = F.floor(F.col("rank") / FAN_OUT**storey).alias("block")
    blocks = ranked.groupBy("tree", "leaves", block).agg(F.array_sort(F.collect_list(F.struct("rank", "row"))).alias("members"))
    blocks = blocks.select("tree", "leaves", "block", F.col("members.row").alias("rows"), F.col("members.row.digest").alias("digests"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema.fields[:-1])
    types += ", levels int, log array<string>, top string, ends boolean"
    return written(blocks.mapInArrow(lambda b: _log_batches(b, below, storey), types), "manifest-log")


def build_logs(leaves: DataFrame, storey: int = LEVELS_PER_STOREY) -> list[DataFrame]:
    """Build one hash tree per ``tree``; the result has one table of block logs for every ``storey`` levels.

    ``leaves`` has the columns tree (a string, not null) and row, a struct
    with key and digest and whatever else shall travel along. Leaves are
    ordered by key, nulls first, and equal keys by digest. Repeated rows are
    leaves of their own.
    """
    ship_package(leaves.sparkSession)
    logs = [_log_blocks(_ranked(leaves), 0, storey)]
    while not logs[-1].where("not ends").isEmpty():
        row = F.struct("block", F.col("top").alias("digest")).alias("row")
        nodes = logs[-1].where("not ends").select("tree", "leaves", F.col("block").alias("rank"), row)
        logs.append(_log_blocks(nodes, len(logs) * storey, storey))
    return logs


def tree_tops(logs: list[DataFrame]) -> DataFrame:
    """The last node of every tree: tree, top."""
    return reduce(DataFrame.unionByName, [log.where("ends").select("tree", "top") for log in logs])


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a block with its path: through the log of the block, then on as the block's own top node."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in _slices(batches):
        for i in range(batch.num_rows):
            log, above = batch.column("log")[i].as_py(), batch.column("path")[i].as_py()
            rows, levels = batch.column("rows").slice(i, 1).flatten(), batch.column("levels")[i].as_py()
            paths = [read_path(log, leaf, len(rows), levels) + above for leaf in range(len(rows))]
            tree = batch.column("tree").take(pa.array([i] * len(rows), pa.int64()))
            yield pa.RecordBatch.from_arrays([tree, rows, pa.array(paths, kind)], ["tree", "row", "path"])


def read_paths(logs: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The path of every leaf to the top of its tree: tree, row, path.

    ``above`` (tree, path) continues the paths beyond the top. Upper storeys
    are read first and joined once per block, not per leaf.
    """
    upper = None
    for log in reversed(logs):
        blocks = log.withColumn("beyond", F.array().cast(PATH))
        if above is not None:
            blocks = log.join(above.select("tree", F.col("path").alias("beyond")), "tree")
        blocks = blocks.withColumn("path", F.col("beyond"))
        if upper is not None:
            higher = upper.select("tree", F.col("row.block").alias("block"), F.col("path").alias("higher"))
            blocks = blocks.join(higher, ["tree", "block"], "left").withColumn("path", F.coalesce("higher", "beyond"))
        row = log.schema["rows"].dataType.elementType.simpleString()
        upper = blocks.select("tree", "rows", "levels", "log", "path").mapInArrow(_path_batches, f"tree string, row {row}, path {PATH}")
    return upper


def fold(digest: Column, path: Column) -> Column:
    """The top node that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def prove_records(records: DataFrame, storey: int = LEVELS_PER_STOREY) -> DataFrame:
    """The proof of every record: its path through its group's tree to the root, with subroot and root.

    ``records`` has the columns group (string, may be null), key, digest and
    received, the digest of the copy to be checked (null: none at hand);
    others are ignored. Groups are ordered bytewise, null first. An empty
    table has no root and gives no rows.
    """
    # A letter before each name tells a missing group from an empty one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("g"), F.col("group")), F.lit("")).alias("tree")
    logs = build_logs(records.select(tree, F.struct("group", "key", "digest", "received").alias("row")), storey)
    groups = tree_tops(logs)
    summits = build_logs(groups.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("key"), F.col("top").alias("digest")).alias("row")), storey)
    above = written(read_paths(summits).select(F.col("row.key").alias("tree"), F.col("row.digest").alias("subroot"), "path"), "manifest-summits")
    root = tree_tops(summits).first()
    paths = read_paths(logs, above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    return paths.select("row.*", "subroot", F.lit(root["top"] if root else None).cast("string").alias("root"), "path")


def manifest_proofs_job(spark: SparkSession, base: str) -> DataFrame:
    """Prove every document, and check copies of which every second one lost its line breaks."""
    docs = read_table(spark, base, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    has_breaks = F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))
    records = docs.select(
        F.col("source").cast("string").alias("group"), F.col("doc_id").alias("key"), record_digest(*fields, F.col("text")).alias("digest"),
        F.when(damaged & has_breaks, record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("received"),
    )
    proofs = prove_records(records).withColumn("folded_root", fold(F.coalesce("received", "digest"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proofs.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
