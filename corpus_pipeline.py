"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a stage can be rerun or
inspected by itself. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.llm.benchmark_overlap import drop_contaminated
from reviewlab.llm.line_quality import keep_clean_documents
from reviewlab.llm.near_duplicates import drop_near_duplicates
from reviewlab.llm.packing import pack_documents
from reviewlab.llm.site_spread import drop_widespread_lines
from reviewlab.llm.storage import written
from reviewlab.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove bad lines, and documents that fail the rules or lose too much."""
    return keep_clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave lines that many sites carry in one document only."""
    return drop_widespread_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark", ["item_id", "text"]))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut documents into token pieces and place them in sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages on the documents under ``base`` and return the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
