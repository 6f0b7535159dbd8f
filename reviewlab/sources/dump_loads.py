"""The curated review table, kept up to date with a folder of dump files.

Each run parses new and changed files only, yet the table equals a full load
of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.session import persist
from reviewlab.sources import dumps
from reviewlab.sources.growing import enter, new_part, read_ledger, read_parts

FILES_SCHEMA = "source_file string, version bigint, content string, load_no int, part string, run_no int"
RECORDS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dumps.CURATED_SCHEMA) + ", part string"
REVIEWS_SCHEMA = f"{RECORDS_SCHEMA}, load_no int"
QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string, line string, category string, part string"


def _folder() -> Column:
    """The folder of a dump file, which names its category."""
    return F.substring_index("source_file", "/", 1)


def loaded_files(spark: SparkSession, out: str) -> DataFrame:
    """Every dump file loaded so far, as last seen; ``load_no`` is the run that last parsed it, ``part`` what that wrote."""
    entries = read_ledger(spark, f"{out}/files", FILES_SCHEMA)
    last = F.max_by(F.struct("version", "content", "load_no", "part", "run_no"), "run_no")
    return entries.groupBy("source_file").agg(last.alias("last")).select("source_file", "last.*")


def review_table(spark: SparkSession, out: str) -> DataFrame:
    """The curated reviews with ``load_no``, the run that last parsed each row's file."""
    # A category was last written by the run that last parsed one of its files.
    current = loaded_files(spark, out).groupBy(_folder().alias("folder")).agg(F.max_by("part", "load_no").alias("part"))
    reviews = read_parts(spark, f"{out}/reviews", REVIEWS_SCHEMA).withColumn("folder", _folder())
    return reviews.join(current, ["folder", "part"], "left_semi").select(*dumps.CURATED_COLUMNS, "load_no")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The bad lines of all files as last loaded, with their reasons."""
    lines = read_parts(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    return lines.join(loaded_files(spark, out), ["source_file", "part"], "left_semi").drop("part")


def _touched_files(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``source_file, version, content, changed`` of the files that look different from when they were last seen.

    Place, size and time of the stored files tell which may have changed.
    Only those are read, for a checksum over their lines.
    """
    stat = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    stats = lines.select("source_file", stat.alias("stat")).distinct()
    versions = stats.groupBy("source_file").agg(F.bit_xor("stat").alias("version"))
    touched = versions.join(known, ["source_file", "version"], "left_anti")
    line = F.xxhash64("line_no", F.col("line").isNull(), "line").cast("decimal(38,0)")
    contents = lines.join(touched, "source_file", "left_semi").groupBy("source_file").agg(
        F.concat_ws(":", F.count("*"), F.sum(line)).alias("content")
    )
    before = known.select("source_file", F.col("content").alias("before"))
    return touched.join(contents, "source_file").join(before, "source_file", "left").select(
        "source_file", "version", "content", (~F.col("content").eqNullSafe(F.col("before"))).alias("changed")
    )


def load_new_files(lines: DataFrame, out: str) -> None:
    """Bring the review table under ``out`` up to date with the dump files behind ``lines``.

    ``lines`` has ``source_file, line_no, line`` and is read straight from
    files, best partitioned by ``source_file`` so that untouched ones are
    skipped unread. Records are compared again only in categories with a new
    or changed file. Files that have gone missing keep their records.
    """
    spark = lines.sparkSession
    known = persist(loaded_files(spark, out))
    touched = persist(_touched_files(lines, known))
    if touched.head(1):
        run_no = (known.agg(F.max("run_no")).first()[0] or 0) + 1
        part = new_part()
        before = known.select("source_file", F.col("load_no").alias("old_no"), F.col("part").alias("old_part"))
        entries = persist(touched.join(before, "source_file", "left").select(
            "source_file", "version", "content",
            F.when(F.col("changed"), F.lit(run_no)).otherwise(F.col("old_no")).alias("load_no"),
            F.when(F.col("changed"), F.lit(part)).otherwise(F.col("old_part")).alias("part"),
            F.lit(run_no).alias("run_no"),
        ))
        changed = touched.where("changed").select("source_file")
        if changed.head(1):
            _parse_files(lines.join(changed, "source_file", "left_semi"), part, out)
            files = known.join(entries, "source_file", "left_anti").unionByName(entries)
            _write_categories(spark, files, changed.select(_folder().alias("folder")).distinct(), part, out)
        enter(entries, f"{out}/files")
        entries.unpersist()
    touched.unpersist()
    known.unpersist()


def _parse_files(lines: DataFrame, part: str, out: str) -> None:
    parsed = persist(dumps.parse_review_lines(lines))
    good = parsed.where("reason is null").select(*dumps.CURATED_COLUMNS)
    good.write.partitionBy("category").parquet(f"{out}/records/part={part}")
    dumps.quarantined(parsed).write.partitionBy("category").parquet(f"{out}/quarantine/part={part}")
    parsed.unpersist()


def _write_categories(spark: SparkSession, files: DataFrame, folders: DataFrame, part: str, out: str) -> None:
    """Write the distinct records of whole categories, from the last load of each of their files."""
    records = read_parts(spark, f"{out}/records", RECORDS_SCHEMA).withColumn("folder", _folder())
    current = records.join(folders, "folder", "left_semi").join(files, ["source_file", "part"], "left_semi")
    distinct = dumps.good_records(current.withColumn("reason", F.lit(None).cast("string")))
    loads = files.select("source_file", "load_no")
    distinct.join(loads, "source_file").write.partitionBy("category").parquet(f"{out}/reviews/part={part}")
