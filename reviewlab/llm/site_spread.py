"""Removing lines that many sites share.

How many distinct sites carry a line is estimated with HyperLogLog sketches,
which merge map-side, so a line that every page carries costs one small row
per task. Where the estimate lies too close to the threshold to decide, the
sites of just those lines are counted exactly. A widespread line stays in the
document with the smallest id that has it and goes everywhere else.

Copies of one document also carry the same lines on several sites. They are
not boilerplate, so the threshold lies above the sites that copies usually
reach; whole copies are found by their shingles instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.sources.tables import read_table

MIN_SITES = 10
SKETCH_LOG2_BUCKETS = 12


def _code(line: Column) -> Column:
    """Identity of a line without surrounding white space; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines on at least ``min_sites`` distinct sites: (line, owner, sites).

    ``lines`` has the columns line (a hash), site and doc_id. Rows without a
    site do not count towards the spread.
    """
    seen = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2_BUCKETS))).alias("sites"),
        F.min("doc_id").alias("owner"),
    )
    error = 4 * 1.04 / math.sqrt(2**SKETCH_LOG2_BUCKETS) * min_sites + 1
    # Written tables have a known size, so the few lines left are sent to the rows and not the rows to the lines.
    likely = written(seen.where(F.col("sites") >= min_sites - error), "likely-widespread-lines")
    unsure = written(likely.where(F.col("sites") <= min_sites + error).select("line"), "near-threshold-lines")
    counted = lines.join(unsure, "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("exact"))
    spread = F.coalesce("exact", "sites")
    return likely.join(counted, "line", "left").where(spread >= min_sites).select("line", "owner", spread.alias("sites"))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Replace ``text`` by the text without lines of other documents that many sites share.

    Adds ``n_removed_lines``, in place of a column of that name. Null and empty texts stay as they are, and so do
    rows without a ``doc_id``. Rows that repeat a ``doc_id`` are treated alike.
    """
    kept = [c for c in docs.columns if c != "n_removed_lines"]
    coded = docs.select(
        F.col(site).cast("string").alias("site"),
        F.col("doc_id"),
        F.explode(F.filter(F.transform(F.split("text", "\n"), _code), lambda c: c.isNotNull())).alias("line"),
    )
    coded = written(coded, "lines-by-site")
    spread = written(widespread_lines(coded, min_sites), "widespread-lines")
    gone = (
        coded.join(spread.select("line", "owner"), "line")
        .where("doc_id <> owner")
        .groupBy(F.col("doc_id").alias("_of"))
        .agg(F.collect_set("line").alias("_gone"))
    )
    gone = written(gone, "line-removals")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_gone", _code(line)), F.lit(False)))
    cut = F.col("_gone").isNotNull()
    return docs.join(gone, docs["doc_id"] == gone["_of"], "left").select(
        *[F.when(cut, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in kept],
        F.when(cut, F.size(lines) - F.size(left)).otherwise(F.lit(0)).alias("n_removed_lines"),
    )


def documents_without_widespread_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its text after the removal, and the number of lines removed."""
    return remove_widespread_lines(read_table(spark, base, "documents", ["doc_id", "source", "text"]))


def drop_widespread_lines(docs: DataFrame) -> DataFrame:
    """The documents with widespread lines removed, without those that consisted of nothing else."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = remove_widespread_lines(docs.select(others, "doc_id", "source", "text"))
    kept = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
