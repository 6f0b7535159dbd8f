"""Reading the review tables and their companions.

Tables are Parquet, one folder or file per table under a base folder; the
reader never infers a schema because Parquet carries one. Columns are
selected as early as possible so that scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The review record as the export delivers it.
STYLE_TYPE = T.StructType(
    [
        T.StructField("size", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("format", T.StringType()),
    ]
)

PRODUCT_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField("style", STYLE_TYPE),
        T.StructField("image", T.ArrayType(T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def table_version(spark: SparkSession, base: str, name: str) -> int:
    """A number that changes whenever the files of a table do, from their names, sizes and times; no row is read."""
    stat = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(table_path(base, name)).select(stat.alias("file")).distinct()
    return files.agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0]


def product_reviews(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "product_reviews", columns)


def scored_reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_reviews", ["run_id", "review_id", "label", "prediction"])


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_runs")


def noun_lemmas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "noun_lemmas", ["lemma"])


def irregular_nouns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "irregular_nouns", ["form", "lemma"])


def raw_review_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_review_lines", ["source_file", "line_no", "line"])
