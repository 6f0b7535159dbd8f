"""Projections, filters, deduplication and labels over review tables.

These are plain ``DataFrame -> DataFrame`` functions. Filters are written
before any aggregation so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions import labels as L
from reviewlab.functions.text import filtered_tokens


def select_review_columns(reviews: DataFrame) -> DataFrame:
    """Rating and text, with ``review_id`` kept for row identity."""
    return reviews.select("review_id", "overall", "reviewText")


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Keep whole-star ratings 1 to 5; repeated rows stay repeated."""
    return reviews.where(L.is_valid_rating("overall"))


def filter_verified(reviews: DataFrame) -> DataFrame:
    """Keep verified purchases; false and null are dropped."""
    return reviews.where(F.col("verified"))


def drop_null_reviews(reviews: DataFrame, cols: Iterable[str] = ("overall", "reviewText")) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty texts are not null and stay."""
    return reviews.dropna(subset=list(cols))


def once_per_review(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``.

    Redelivered copies of a review are identical rows, so any copy will do.
    The aggregate combines map-side, so a review delivered a huge number of
    times reaches the reducer as one row per map task.
    """
    return reviews.dropDuplicates(["review_id"])


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """The cleaned review set: distinct (rating, text) pairs of valid reviews.

    Only whole-star ratings and non-null texts take part. Identical reviews
    by different people merge into one row carrying the smallest
    ``review_id``; the same text under two ratings stays as two rows.
    """
    valid = reviews.where(L.is_valid_rating("overall") & F.col("reviewText").isNotNull())
    return (
        valid.groupBy("overall", "reviewText")
        .agg(F.min("review_id").alias("review_id"))
        .select("review_id", "overall", "reviewText")
    )


def notebook_documents(reviews: DataFrame) -> DataFrame:
    """The notebook's working rows: verified reviews with a rating and a text, once per review."""
    kept = reviews.where(
        F.col("verified") & F.col("overall").isNotNull() & F.col("reviewText").isNotNull()
    )
    return once_per_review(kept)


def with_three_class_label(df: DataFrame, col: str = "label") -> DataFrame:
    return df.withColumn(col, L.three_class_label("overall"))


def with_binary_label(df: DataFrame, col: str = "label") -> DataFrame:
    return df.withColumn(col, L.binary_label("overall"))


def with_class_label(df: DataFrame, num_classes: int, col: str = "label") -> DataFrame:
    return df.withColumn(col, L.class_label(num_classes, "overall"))


def with_signed_sentiment(df: DataFrame, col: str = "sentiment") -> DataFrame:
    return df.withColumn(col, L.signed_sentiment("overall"))


def filter_by_class(df: DataFrame, classes: Iterable[float], col: str = "label") -> DataFrame:
    """Keep rows whose class is one of ``classes``."""
    return df.where(F.col(col).isin(*[float(c) for c in classes]))


def lookup_examples(cleaned: DataFrame, keys: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows of ``cleaned`` whose key appears in ``keys``, with label and tokens.

    A left-semi join: a key listed twice still returns one row and unknown
    keys return nothing. The key list is not assumed small; Spark decides
    whether to broadcast it from its size.
    """
    found = cleaned.join(keys.select(key), on=key, how="left_semi")
    return found.select(
        key,
        L.three_class_label("overall").alias("label"),
        "reviewText",
        filtered_tokens("reviewText").alias("tokens"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count, top-level column count and the column names joined by ','."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.lit(",".join(names)).alias("column_names"),
    )


def union_classes(df: DataFrame, *subsets: Column) -> DataFrame:
    """The rows of each subset of ``df``, concatenated with duplicates kept.

    A row appears once for every condition in ``subsets`` that it meets, so
    one pass over ``df`` serves all of them.
    """
    met = F.filter(F.array(*subsets), lambda m: m)
    return df.select(*df.columns, F.explode(met).alias("_met")).drop("_met")
