"""Counts, term frequencies and class comparisons.

All of these aggregate with partial (map-side) aggregation, so a hot key
reaches its reducer as one row per map task. Token-level work explodes the
token arrays and drops stop words on the exploded rows, where the word
list becomes a hash-set lookup inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.text import word_tokens
from reviewlab.functions.words import STOP_WORDS

DEFAULT_TERMS = ("great", "broke", "okay", "would", "drill", "price")


def rating_histogram(reviews: DataFrame, col: str = "overall") -> DataFrame:
    """Rows per distinct non-null rating, largest first."""
    return (
        reviews.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.col(col))
    )


def category_rating_profile(reviews: DataFrame) -> DataFrame:
    """Rows per (category, rating) and their share of the category's rated rows."""
    counts = reviews.where(F.col("overall").isNotNull()).groupBy("category", "overall").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_category))


def class_counts(labelled: DataFrame, col: str = "label") -> DataFrame:
    """Rows per class."""
    return labelled.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def split_class_counts(split: DataFrame, label_col: str = "label", split_col: str = "split") -> DataFrame:
    """Rows per (split, class), plus one total per split with a null class.

    One rollup aggregation instead of one count per class and side; the
    grand total row of the rollup is dropped.
    """
    return (
        split.rollup(split_col, label_col)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping(split_col).alias("_g"))
        .where(F.col("_g") == 0)
        .select(split_col, label_col, "n")
    )


def token_rows(docs: DataFrame, keep: Sequence[str], stop_words: Iterable[str] = STOP_WORDS, text_col: str = "reviewText") -> DataFrame:
    """One row per kept token occurrence: ``keep`` columns plus ``term``."""
    exploded = docs.select(*keep, F.explode(word_tokens(text_col)).alias("term"))
    return exploded.where(~F.col("term").isin(list(stop_words)))


def class_term_frequencies(
    labelled: DataFrame,
    terms: Iterable[str] = DEFAULT_TERMS,
    label_col: str = "label",
    text_col: str = "reviewText",
) -> DataFrame:
    """Total occurrences of each chosen term in each class, zero included.

    Only occurrences of the chosen terms survive the filter, so the shuffle
    carries a handful of partial counts per task. The (class x term) grid is
    built by exploding the term list per class, not by a cross join.
    """
    term_list = sorted({t.lower() for t in terms})
    if not term_list:
        raise ValueError("need at least one term")
    hits = (
        labelled.select(label_col, F.explode(word_tokens(text_col)).alias("term"))
        .where(F.col("term").isin(term_list) & ~F.col("term").isin(list(STOP_WORDS)))
        .groupBy(label_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = (
        labelled.select(label_col)
        .distinct()
        .select(label_col, F.explode(F.array(*[F.lit(t) for t in term_list])).alias("term"))
    )
    return grid.join(hits, [label_col, "term"], "left").select(
        label_col, "term", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _pairs(freqs: DataFrame, label_col: str) -> DataFrame:
    a = freqs.select(F.col(label_col).alias("label_a"), "term", F.col("n").cast("double").alias("x"))
    b = freqs.select(F.col(label_col).alias("label_b"), "term", F.col("n").cast("double").alias("y"))
    return a.join(b, "term").where(F.col("label_a") < F.col("label_b"))


def class_cosine_similarity(freqs: DataFrame, label_col: str = "label") -> DataFrame:
    """Cosine of the term-frequency vectors of each pair of classes (label_a < label_b).

    ``freqs`` is the zero-filled output of :func:`class_term_frequencies`,
    which is classes x terms rows, so the self-join is on a small table.
    Null when either vector is all zeros.
    """
    return (
        _pairs(freqs, label_col)
        .groupBy("label_a", "label_b")
        .agg(
            F.sum(F.col("x") * F.col("y")).alias("dot"),
            F.sum(F.col("x") * F.col("x")).alias("xx"),
            F.sum(F.col("y") * F.col("y")).alias("yy"),
        )
        .select(
            "label_a",
            "label_b",
            F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("dot") / F.sqrt(F.col("xx") * F.col("yy"))).alias(
                "cosine"
            ),
        )
    )


def class_euclidean_distance(freqs: DataFrame, label_col: str = "label") -> DataFrame:
    """Euclidean distance of the raw term-frequency vectors of each pair of classes."""
    return (
        _pairs(freqs, label_col)
        .groupBy("label_a", "label_b")
        .agg(F.sqrt(F.sum(F.pow(F.col("x") - F.col("y"), 2))).alias("distance"))
    )


def corpus_term_counts(docs: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Total occurrences of every kept token over ``docs``: (term, score)."""
    return token_rows(docs, [], text_col=text_col).groupBy("term").agg(F.count(F.lit(1)).alias("score"))


def top_k_terms(scores: DataFrame, k: int = 30, score_col: str = "score") -> DataFrame:
    """The ``k`` highest-scoring terms, ties by term, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered: every task keeps its
    own top k and only those reach the final merge.
    """
    top = scores.orderBy(F.desc(score_col), F.col("term")).limit(k)
    rank = Window.orderBy(F.desc(score_col), F.col("term"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "term", score_col)
