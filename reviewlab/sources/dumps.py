"""Parsing raw JSON-lines review dumps into a curated, partitioned review table.

Each line is parsed strictly, and every field is read by the kind its value
has in the JSON text, so one badly typed value never nulls its whole record.
Bad lines are kept with a reason in a quarantine table instead of being
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CURATED_COLUMNS = (
    "source_file", "line_no", "category", "asin", "reviewerID", "reviewerName", "overall", "verified",
    "reviewTime", "unixReviewTime", "summary", "reviewText", "vote",
)
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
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
        T.StructField("category", T.StringType()),
    ]
)


def _trimmed(line: Column) -> Column:
    """Drop one leading byte order mark and any trailing white space."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\s+$", "")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse ``source_file, line_no, line`` rows; adds typed fields, ``category`` and ``reason``.

    ``reason`` is null for a good line, else 'blank', 'not a JSON object'
    or 'missing asin or reviewerID'. A line must hold exactly one object in
    standard JSON, without repeated keys. Text fields take strings only;
    numbers and flags may also be written as strings.
    """
    text = _trimmed(F.col("line"))
    # In brackets, a second value on the line shows up as a second element instead of being ignored.
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).cast("array<variant>")
    df = lines.select("source_file", "line_no", "line", text.alias("_text"), values.alias("_values"))
    df = df.withColumn("_j", F.when(F.size("_values") == 1, F.get("_values", F.lit(0))))

    def kind(key: str) -> Column:
        return F.schema_of_variant(F.variant_get("_j", f"$.{key}", "variant"))

    def string(key: str) -> Column:
        return F.when(kind(key) == "STRING", F.try_variant_get("_j", f"$.{key}", "string"))

    def number(key: str, pattern: str, dtype: str) -> Column:
        is_number = kind(key).rlike("^(BIGINT|DOUBLE|DECIMAL)")
        written = F.when(string(key).rlike(pattern), string(key).try_cast(dtype))
        return F.when(is_number, F.try_variant_get("_j", f"$.{key}", dtype)).otherwise(written)

    is_object = F.coalesce(F.schema_of_variant("_j").startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(F.length("_text") == 0, F.lit("blank"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(string("asin").isNull() | string("reviewerID").isNull(), F.lit("missing asin or reviewerID"))
    )
    flag = F.lower(string("verified"))
    verified = F.when(kind("verified") == "BOOLEAN", F.try_variant_get("_j", "$.verified", "boolean"))
    verified = verified.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False))
    return df.select(
        "source_file",
        "line_no",
        "line",
        F.substring_index("source_file", "/", 1).alias("category"),
        *[string(k).alias(k) for k in ("asin", "reviewerID", "reviewerName")],
        number("overall", NUMBER_TEXT, "double").alias("overall"),
        verified.alias("verified"),
        string("reviewTime").alias("reviewTime"),
        number("unixReviewTime", r"^-?[0-9]+$", "bigint").alias("unixReviewTime"),
        *[string(k).alias(k) for k in ("summary", "reviewText", "vote")],
        reason.alias("reason"),
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Good lines, one per distinct record per category: the earliest (source_file, line_no) wins."""
    fields = [c for c in CURATED_COLUMNS if c not in ("source_file", "line_no", "category")]
    good = parsed.where(F.col("reason").isNull())
    first = good.groupBy("category", *fields).agg(
        F.min(F.struct("source_file", "line_no")).alias("_first")
    )
    return first.select(
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.line_no").alias("line_no"),
        "category",
        *fields,
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Bad lines with file, line number, reason and the raw line."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "category", "reason", "line")


def write_by_category(df: DataFrame, path: str) -> None:
    """Write partitioned by category, replacing only the categories present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("category")
        .parquet(path)
    )
