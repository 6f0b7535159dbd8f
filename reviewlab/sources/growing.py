"""Tables that grow with each delivery instead of being built anew.

Such a table is a set of parts plus a ledger. A delivery writes its parts
into folders of its own and is entered in the ledger last, as one file.
Readers follow the ledger only, so a stopped delivery leaves nothing behind
that counts and can simply be repeated. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlab.sources.results import read_if_exists


def new_part() -> str:
    """A name for the folders of one delivery, different for every attempt."""
    return f"part-{uuid.uuid4().hex}"


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The entries of a ledger; none before the first delivery."""
    entries = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if entries is None else entries


def enter(entries: DataFrame, path: str) -> None:
    """Add ``entries`` to a ledger, all of them or none."""
    entries.coalesce(1).write.mode("append").parquet(path)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All parts under ``path``, those of stopped deliveries included; ``schema`` names the column ``part`` too."""
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
