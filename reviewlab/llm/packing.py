"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter
first piece. What is left is a bin-packing problem that is solved on counts
alone, since lengths are small whole numbers:

1. Large pieces are sorted by length, dealt into groups of equal size, and
   rounded up to the longest of their group, so only a few lengths remain.
2. For these few lengths, the fullest combinations that fit a sequence are
   chosen one after another, each as often as the pieces allow.
3. Actual pieces take the places of the rounded ones, by their rank.
4. Small pieces go, longest first, into the tightest remaining space.

The plan covers ranges of ranks, so its size depends on the number of lengths
and not on the number of documents; ranking and placing are Spark jobs.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.llm.tokenizer import Tokenizer
from reviewlab.llm.tokens import text_chunks
from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
GROUPS = 512
ROWS_PER_BUCKET = 50_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer_dir: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(tokenizer_dir)
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch.column("text")):
            ids, counts = tokenizer.ids(data, offsets)
            ids = np.insert(ids, np.cumsum(counts), end).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = (counts - 1) % size + 1
            start = np.where(piece > 0, short[doc] + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, short[doc])
            cuts = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc + row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), packed],
                ["doc_id", "piece", "start", "length", "ids"],
            )


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The token ids of every document, closed by ``end`` and cut into pieces of at most ``size``.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text
    is the closing token alone.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _piece_batches(batches, tokenizer_dir, size, end), PIECES)


def rounded_groups(counts: dict[int, int], least: int, groups: int = GROUPS) -> dict[int, int]:
    """The length that each length from ``least`` on is rounded up to; groups hold about equally many pieces."""
    lengths = sorted((n for n in counts if n >= least), reverse=True)
    share = sum(counts[n] for n in lengths) / groups
    rounded, top, held = {}, 0, 0.0
    for length in lengths:
        if held >= share or not top:
            top, held = length, 0.0
        rounded[length] = top
        held += counts[length]
    return rounded


def _fullest(left: dict[int, int], size: int) -> list[int]:
    """The combination of available lengths that fills ``size`` best, built around the longest one."""
    longest = max(left)
    lengths = sorted(left, reverse=True)
    room = size - longest
    through = np.full(room + 1, -1)
    through[0] = 0
    uses = np.zeros(room + 1, int)
    for k, length in enumerate(lengths):
        if length > room:
            continue
        most = left[length] - (length == longest)
        uses[:] = 0
        for total in range(length, room + 1):
            if through[total] < 0 <= through[total - length] and uses[total - length] < most:
                through[total], uses[total] = k + 1, uses[total - length] + 1
    total = int(np.flatnonzero(through >= 0)[-1])
    chosen = [longest]
    while total:
        chosen.append(lengths[through[total] - 1])
        total -= chosen[-1]
    return chosen


def combination_plan(counts: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Places for all pieces of a few lengths: ((length, first rank, end rank, first sequence) ..., sequences)."""
    left, used, plan, sequences = dict(counts), defaultdict(int), [], 0
    while left:
        chosen = _fullest(left, size)
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        for length in chosen:
            plan.append((length, used[length], used[length] + times, sequences))
            used[length] += times
            left[length] -= times
            if not left[length]:
                del left[length]
        sequences += times
    return plan, sequences


def best_fit_plan(
    counts: dict[int, int], spaces: dict[int, int], size: int
) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for small pieces: ((length, first rank, end rank, space, first rank of the sequence) ..., new sequences).

    Sequences are known by their space before the small pieces came and their
    rank among those of equal space. New ones have the space ``size + 1``.
    """
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for space, n in spaces.items():
        runs[space].append((space, 0, n))
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        done, n = 0, counts[length]
        while done < n:
            fits = [s for s, own in runs.items() if s >= length and own]
            if fits:
                space = min(fits)
                name, first, many = runs[space].pop()
            else:
                space, name, first, many = size, size + 1, opened, -(-(n - done) // (size // length))
                opened += many
            take = min(many, n - done)
            plan.append((length, done, done + take, name, first))
            runs[space - length].append((name, first, take))
            if take < many:
                runs[space].append((name, first + take, many - take))
            done += take
    return plan, opened


def _ranked(rows: DataFrame, group: str) -> DataFrame:
    """Add ``rank``, counting from 0 within ``group``, without bringing a group together."""
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("tie", F.lit(1)), F.lit(buckets)))
    sizes = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy("tie")) - 1
    return rows.withColumn("place", place).join(begins, [group, "bucket"]).withColumn("rank", F.col("begin") + F.col("place")).drop("bucket", "place", "begin")


def _placed(rows: DataFrame, group: str, plan: list[tuple], targets: list[str]) -> DataFrame:
    """Look up each row's range of ranks in the plan and add the columns ``targets``, the last counted on by rank."""
    table = pd.DataFrame(plan, columns=["group", "first", "end", *targets], dtype="int64").sort_values(["group", "first"])
    groups, firsts = table["group"].to_numpy(), table["first"].to_numpy()
    bounds = {g: (np.searchsorted(groups, g, "left"), np.searchsorted(groups, g, "right")) for g in np.unique(groups)}
    values = table[targets].to_numpy()

    def look_up(own: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.zeros(len(own), int)
        for g in own.unique():
            low, high = bounds[g]
            mine = (own == g).to_numpy()
            row[mine] = low + np.searchsorted(firsts[low:high], rank[mine], "right") - 1
        found = values[row].copy()
        found[:, -1] += rank.to_numpy() - firsts[row]
        return pd.DataFrame(found, columns=targets)

    udf = F.pandas_udf(look_up, ", ".join(f"{t} bigint" for t in targets))
    return rows.withColumn("_at", udf(group, "rank")).select("*", "_at.*").drop("_at", "rank")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> DataFrame:
    """Give every piece a sequence and a place in it: adds (sequence_id, offset).

    ``pieces`` has doc_id, piece and length, from 1 to ``size``; other columns
    pass through and are best left out, as all rows are shuffled. Sequences
    are filled without gaps from offset 0.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    tie = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())
    pieces = written(pieces.withColumn("tie", tie), "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rounded = rounded_groups({n: c for n, c in counts.items() if n < size}, size // 8, groups)
    rounded |= {size: size} if size in counts else {}
    few: dict[int, int] = defaultdict(int)
    for length, top in rounded.items():
        few[top] += counts[length]
    plan, sequences = combination_plan(few, size)
    columns = pieces.columns

    parts = []
    spaces = {}
    if rounded:
        tops = F.create_map(*[F.lit(x) for pair in rounded.items() for x in pair])
        large = pieces.where(F.col("length").isin(list(rounded))).withColumn("top", tops[F.col("length")].cast("bigint"))
        large = written(_placed(_ranked(large, "top"), "top", plan, ["sequence_id"]).select(*columns, "sequence_id"), "packing-large")
        parts.append(large)
        room = large.groupBy("sequence_id").agg((F.lit(size) - F.sum("length")).alias("space")).where("space > 0")
        room = written(_ranked(room.withColumn("tie", F.col("sequence_id")), "space").drop("tie"), "packing-room")
        spaces = {r["space"]: r["count"] for r in room.groupBy("space").count().collect()}
    small_counts = {n: c for n, c in counts.items() if n not in rounded}
    if small_counts:
        small_plan, _ = best_fit_plan(small_counts, spaces, size)
        small = pieces.where(~F.col("length").isin(list(rounded))) if rounded else pieces
        small = _placed(_ranked(small, "length"), "length", small_plan, ["space", "rank_there"])
        new = small.where(F.col("space") > size).withColumn("sequence_id", F.col("rank_there") + sequences)
        parts.append(new.select(*columns, "sequence_id"))
        if spaces:
            own = small.join(room.withColumnRenamed("rank", "rank_there"), ["space", "rank_there"])
            parts.append(own.select(*columns, "sequence_id"))
    placed = parts[0] if parts else pieces.withColumn("sequence_id", F.lit(0).cast("bigint"))
    for more in parts[1:]:
        placed = placed.union(more)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "tie").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("tie")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, cut and pack documents: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    The ids themselves come from :func:`token_pieces`; ``ids_crc32`` checks
    them when a sequence is put together. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    pieces = token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack_documents(read_table(spark, base, "documents", ["doc_id", "text"]))
