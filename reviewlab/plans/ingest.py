"""Ingest job: raw review dump lines to a curated table partitioned by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.session import output_dir, persist
from reviewlab.sources import dumps
from reviewlab.sources.tables import raw_review_lines


def ingest_review_dumps_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse and validate every raw line; write curated rows by category and bad lines to quarantine.

    A rerun after a stop rewrites exactly the categories it processes
    (dynamic partition overwrite), so nothing is duplicated.
    """
    out = out or output_dir(spark, "ingest", base)
    parsed = persist(dumps.parse_review_lines(raw_review_lines(spark, base)))
    dumps.write_by_category(dumps.quarantined(parsed), f"{out}/quarantine")
    dumps.write_by_category(dumps.good_records(parsed), f"{out}/curated")
    curated = spark.read.schema(dumps.CURATED_SCHEMA).parquet(f"{out}/curated")
    parsed.unpersist()
    return curated.select(*dumps.CURATED_COLUMNS)
