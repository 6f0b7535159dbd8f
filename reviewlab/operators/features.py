"""Document-term features in long form: ``(review_id, idx or term, value)``.

Hashed features use Spark's own ``HashingTF`` (MurmurHash3 x86-32 of the
UTF-8 bytes, seed 42, non-negative modulo), so the buckets are exactly those
of the trained pipelines. Document frequencies, deviations and weights are
then ordinary aggregations over the sparse long form: one row per non-zero
cell, never a dense vector. Per-feature tables are bounded by the number of
features (or the vocabulary cap) and are broadcast on that bound.

Standard deviations are computed on raw counts with exact integer sums and
the IDF factor applied afterwards: scaling a column by a constant scales its
deviation by the same constant, so a TF-IDF value over its deviation is the
count over the count's deviation wherever the IDF weight is non-zero.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 20_000


def vector_entries(df: DataFrame, vec_col: str, keep: list[str], idx_col: str = "idx", value_col: str = "value") -> DataFrame:
    """Explode an ML vector column into one row per stored entry.

    Sparse vectors give their stored entries; dense vectors give their
    non-zero entries.
    """
    u = F.unwrap_udt(F.col(vec_col))
    sparse_entries = F.arrays_zip(u["indices"].alias("i"), u["values"].alias("v"))
    dense_entries = F.filter(
        F.arrays_zip(F.sequence(F.lit(0), u["size"] - 1).alias("i"), u["values"].alias("v")),
        lambda e: e["v"] != 0,
    )
    entries = F.when(u["type"] == 0, sparse_entries).otherwise(dense_entries)
    return df.select(*keep, F.explode(entries).alias("_e")).select(
        *keep, F.col("_e.i").cast("int").alias(idx_col), F.col("_e.v").cast("double").alias(value_col)
    )


def hashed_counts(
    docs: DataFrame,
    tokens_col: str,
    num_features: int = NUM_FEATURES,
    offset: int = 0,
    id_col: str = "review_id",
    binary: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *keep, idx, value)``: tokens per hash bucket; colliding terms add up."""
    tf = HashingTF(numFeatures=num_features, inputCol=tokens_col, outputCol="_tf", binary=binary)
    long = vector_entries(tf.transform(docs.select(id_col, *keep, tokens_col)), "_tf", [id_col, *keep])
    return long.withColumn("idx", (F.col("idx") + F.lit(offset)).cast("int")) if offset else long


def column_stats(counts: DataFrame, n_docs: int) -> DataFrame:
    """Per ``idx``: document frequency and the sample deviation of the value over all documents.

    Zeros of documents without the feature count towards the deviation.
    Counts are whole numbers, so the sums are exact decimals.
    """
    v = F.col("value").cast("decimal(38,0)")
    s1 = F.sum(v)
    s2 = F.sum(v * v)
    n = F.lit(n_docs).cast("decimal(38,0)")
    numerator = (n * s2 - s1 * s1).cast("double")
    var = F.when(F.lit(n_docs) > 1, numerator / F.lit(float(n_docs) * float(n_docs - 1))).otherwise(F.lit(0.0))
    return counts.groupBy("idx").agg(
        F.count(F.lit(1)).alias("df"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std")
    )


def idf(df_col: Column, n_docs: int, min_df: int) -> Column:
    """Spark's IDF weight: ln((N + 1) / (df + 1)), or 0 where df < min_df."""
    w = F.log((F.lit(float(n_docs)) + 1.0) / (df_col.cast("double") + 1.0))
    return F.when(df_col >= F.lit(min_df), w).otherwise(F.lit(0.0))


def idf_weighted(counts: DataFrame, n_docs: int, min_df: int = 5, id_col: str = "review_id") -> DataFrame:
    """Hashed TF-IDF: count x ln((N + 1) / (df + 1)), 0 where df < min_df (the row is kept)."""
    stats = counts.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))
    weights = stats.select("idx", idf(F.col("df"), n_docs, min_df).alias("_w"))
    return counts.join(F.broadcast(weights), "idx").select(
        id_col, "idx", (F.col("value") * F.col("_w")).alias("value")
    )


def scaled(counts: DataFrame, n_docs: int, min_df: int | None = None, id_col: str = "review_id") -> DataFrame:
    """Each value over its column's sample deviation, 0 where that is 0.

    With ``min_df`` the column is first weighted by IDF, which leaves
    count / deviation where the weight is non-zero and 0 elsewhere.
    """
    stats = column_stats(counts, n_docs)
    factor = F.when(F.col("std") > 0, 1.0 / F.col("std")).otherwise(F.lit(0.0))
    if min_df is not None:
        factor = F.when(idf(F.col("df"), n_docs, min_df) > 0, factor).otherwise(F.lit(0.0))
    table = stats.select("idx", factor.alias("_f"))
    return counts.join(F.broadcast(table), "idx").select(id_col, "idx", (F.col("value") * F.col("_f")).alias("value"))


def chi_square_scores(presence: DataFrame, features_col: str, label_col: str = "label") -> DataFrame:
    """Pearson chi-square of every feature's values against the label: ``idx, statistic, dof, p_value``."""
    result = ChiSquareTest.test(presence, features_col, label_col, flatten=True)
    return result.select(
        F.col("featureIndex").cast("int").alias("idx"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def mark_top_k(scores: DataFrame, k: int) -> DataFrame:
    """``selected`` is true for the k smallest p-values, ties by larger statistic then smaller idx.

    ``scores`` has one row per feature, so it is bounded by the feature count.
    """
    order = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("idx").asc())
    return scores.withColumn("selected", F.row_number().over(order) <= F.lit(k))


def doc_term_counts(docs: DataFrame, tokens_col: str, id_col: str = "review_id") -> DataFrame:
    """``(id, term, n)``: occurrences of each term in each document.

    When ``docs`` is already partitioned by ``id_col`` this adds no shuffle.
    """
    return (
        docs.select(id_col, F.explode(tokens_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def document_bound(bound: int | float, n_docs: int) -> float:
    """An integer bound is a document count; a float is a share of the documents."""
    if isinstance(bound, bool):
        raise TypeError("bound must be a number")
    if isinstance(bound, int):
        return float(bound)
    return float(bound) * n_docs


def build_vocabulary(
    term_counts: DataFrame,
    n_docs: int,
    min_df: int | float = 2,
    max_df: int | float = 1.0,
    max_features: int = 50_000,
) -> DataFrame:
    """``(term, idx, df, tf)``: terms within the document-frequency bounds, the
    ``max_features`` with the largest total count kept (ties by term), indexed
    alphabetically from 0.

    ``term_counts`` is :func:`doc_term_counts` output. The cap is required:
    it bounds the vocabulary (which models hold in memory), makes the top-k a
    take-ordered instead of a global sort, and lets the alphabetical index be
    one small window.
    """
    if max_features is None or max_features < 1:
        raise ValueError("max_features must be a positive number of terms")
    low, high = document_bound(min_df, n_docs), document_bound(max_df, n_docs)
    stats = term_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("tf"))
    kept = stats.where((F.col("df") >= F.lit(low)) & (F.col("df") <= F.lit(high)))
    kept = kept.orderBy(F.desc("tf"), F.col("term")).limit(max_features)
    order = Window.orderBy("term")
    return kept.select(
        "term",
        (F.row_number().over(order) - 1).cast("int").alias("idx"),
        F.col("df").cast("bigint").alias("df"),
        F.col("tf").cast("bigint").alias("tf"),
    )


def count_vectorized(term_counts: DataFrame, vocabulary: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, term, n)`` for vocabulary terms only; the vocabulary is broadcast (bounded by its cap)."""
    return term_counts.join(F.broadcast(vocabulary.select("term")), "term").select(id_col, "term", F.col("n").cast("bigint"))


def vocabulary_tfidf(term_counts: DataFrame, vocabulary: DataFrame, n_docs: int, id_col: str = "review_id") -> DataFrame:
    """``(id, term, value)``: n x (ln((1 + N) / (1 + df)) + 1), scaled to unit length per document."""
    weights = vocabulary.select(
        "term", (F.log(F.lit(1.0 + n_docs) / (F.col("df").cast("double") + 1.0)) + 1.0).alias("_w")
    )
    w = term_counts.join(F.broadcast(weights), "term").select(id_col, "term", (F.col("n") * F.col("_w")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", (F.col("w") / norm).alias("value"))


def vocabulary_weights(vocabulary_rows: list, n_docs: int) -> list[float]:
    """The vocabulary's smoothed IDF plus one, in index order, for ``ElementwiseProduct``."""
    return [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in sorted(vocabulary_rows, key=lambda r: r["idx"])]
