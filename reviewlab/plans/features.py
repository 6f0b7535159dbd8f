"""Feature jobs: hashed and vocabulary TF-IDF tables in long form.

Hashed jobs work on the cleaned review set with the cluster token list;
vocabulary jobs on the notebook's rows with its bag of words. N, the
number of documents, is one count; everything else stays distributed.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.text import ascii_fold, filtered_tokens, ngrams
from reviewlab.operators import cleaning, features
from reviewlab.operators.features import NUM_FEATURES
from reviewlab.operators.prepare import once_per_review, with_signed_sentiment
from reviewlab.plans.common import HASHED_COUNTS_CTE, cleaned_reviews, labelled_reviews
from reviewlab.sources.tables import product_reviews
from reviewlab.plans.text import lemmas_for
from reviewlab.session import persist


def cluster_tokens(spark: SparkSession, base: str, num_classes: int | None = None) -> DataFrame:
    """``review_id, tokens`` (plus ``label`` when ``num_classes`` is given) of the cleaned set."""
    docs = cleaned_reviews(spark, base) if num_classes is None else labelled_reviews(spark, base, num_classes)
    keep = ["review_id"] + ([] if num_classes is None else ["label"])
    return docs.select(*keep, filtered_tokens("reviewText").alias("tokens"))


def _bigrams(docs: DataFrame) -> DataFrame:
    return docs.select("review_id", ngrams("tokens", 2, " ").alias("tokens"))


def hashing_tf_job(spark: SparkSession, base: str, num_features: int = NUM_FEATURES) -> DataFrame:
    return features.hashed_counts(cluster_tokens(spark, base), "tokens", num_features)


def idf_weight_job(spark: SparkSession, base: str, min_df: int = 5, num_features: int = NUM_FEATURES) -> DataFrame:
    docs = persist(cluster_tokens(spark, base))
    n_docs = docs.count()
    return features.idf_weighted(features.hashed_counts(docs, "tokens", num_features), n_docs, min_df)


def assemble_vectors_job(spark: SparkSession, base: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Unigram counts at idx = bucket and bigram counts at idx = num_features + bucket."""
    docs = cluster_tokens(spark, base)
    uni = features.hashed_counts(docs, "tokens", num_features)
    bi = features.hashed_counts(_bigrams(docs), "tokens", num_features, offset=num_features)
    return uni.unionByName(bi)


def standard_scale_job(spark: SparkSession, base: str, num_features: int = NUM_FEATURES) -> DataFrame:
    docs = persist(cluster_tokens(spark, base))
    n_docs = docs.count()
    return features.scaled(features.hashed_counts(docs, "tokens", num_features), n_docs)


def tfidf_unigram_features_job(
    spark: SparkSession, base: str, min_df: int = 5, num_features: int = NUM_FEATURES
) -> DataFrame:
    docs = persist(cluster_tokens(spark, base))
    n_docs = docs.count()
    return features.scaled(features.hashed_counts(docs, "tokens", num_features), n_docs, min_df)


def tfidf_bigram_features_job(
    spark: SparkSession, base: str, min_df: int = 5, num_features: int = NUM_FEATURES
) -> DataFrame:
    docs = persist(cluster_tokens(spark, base))
    n_docs = docs.count()
    uni = features.scaled(features.hashed_counts(docs, "tokens", num_features), n_docs, min_df)
    bi_counts = features.hashed_counts(_bigrams(docs), "tokens", num_features, offset=num_features)
    return uni.unionByName(features.scaled(bi_counts, n_docs, min_df))


def chi_square_select_job(
    spark: SparkSession, base: str, k: int = 500, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Chi-square of each used bucket's presence against the three-class label; the k best marked."""
    docs = persist(cluster_tokens(spark, base, 3))
    presence = HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="presence", binary=True)
    scores = features.chi_square_scores(presence.transform(docs), "presence", "label")
    used = features.hashed_counts(docs, "tokens", num_features).select("idx").distinct()
    kept = scores.join(F.broadcast(used), "idx", "left_semi")
    return features.mark_top_k(kept, k).select("idx", "statistic", "dof", "p_value", "selected")


def notebook_bags(spark: SparkSession, base: str) -> DataFrame:
    """``review_id, sentiment, bow_tokens`` of the notebook's rows.

    Texts are ASCII-folded before the per-review dedupe so that cleaning
    and regrouping reuse its partitioning.
    """
    raw = product_reviews(spark, base, ["review_id", "overall", "reviewText", "verified"])
    kept = raw.where(F.col("verified") & F.col("overall").isNotNull() & F.col("reviewText").isNotNull())
    folded = once_per_review(kept.select("review_id", "overall", ascii_fold("reviewText").alias("folded")))
    rows = with_signed_sentiment(folded)
    bags = cleaning.bag_of_words(rows, lemmas_for(spark, base), text_col="folded", fold=False)
    return bags.select("review_id", "sentiment", "bow_tokens")


def _vocabulary_inputs(spark: SparkSession, base: str, min_df, max_df, max_features):
    bags = persist(notebook_bags(spark, base))
    n_docs = bags.count()
    counts = persist(features.doc_term_counts(bags, "bow_tokens"))
    vocab = features.build_vocabulary(counts, n_docs, min_df, max_df, max_features)
    return counts, vocab, n_docs


def build_vocabulary_job(
    spark: SparkSession, base: str, min_df: int | float = 2, max_df: int | float = 1.0, max_features: int = 50_000
) -> DataFrame:
    _, vocab, _ = _vocabulary_inputs(spark, base, min_df, max_df, max_features)
    return vocab


def count_vectorize_job(spark: SparkSession, base: str) -> DataFrame:
    counts, vocab, _ = _vocabulary_inputs(spark, base, 2, 1.0, 50_000)
    return features.count_vectorized(counts, vocab)


def tfidf_vocabulary_features_job(spark: SparkSession, base: str) -> DataFrame:
    counts, vocab, n_docs = _vocabulary_inputs(spark, base, 2, 1.0, 50_000)
    return features.vocabulary_tfidf(counts, vocab, n_docs)


def _scaled_sql(counts: str, min_df: int | None) -> str:
    """SQL scaling ``counts`` by each column's sample deviation over all documents (IDF mask optional)."""
    mask = "" if min_df is None else f"AND s.df >= {min_df} AND ln((n + 1.0) / (s.df + 1.0)) > 0"
    return f"""SELECT c.review_id, c.idx,
       CASE WHEN s.sd > 0 {mask} THEN c.value / s.sd ELSE 0 END AS value
FROM {counts} c JOIN (
    SELECT idx, count(*) AS df,
           sqrt(greatest(CAST(n * sum(CAST(value AS HUGEINT) * CAST(value AS HUGEINT))
                              - sum(CAST(value AS HUGEINT)) * sum(CAST(value AS HUGEINT)) AS DOUBLE)
                         / (n * (n - 1.0)), 0)) AS sd
    FROM {counts}, n_docs GROUP BY idx, n) s ON c.idx = s.idx, n_docs"""


HASHING_TF_SQL = f"WITH {HASHED_COUNTS_CTE} SELECT review_id, idx, value FROM uni"

IDF_WEIGHT_SQL = f"""
WITH {HASHED_COUNTS_CTE},
dfs AS (SELECT idx, count(*) AS df FROM uni GROUP BY idx)
SELECT u.review_id, u.idx,
       u.value * CASE WHEN d.df >= 5 THEN ln((n + 1.0) / (d.df + 1.0)) ELSE 0 END AS value
FROM uni u JOIN dfs d ON u.idx = d.idx, n_docs
"""

ASSEMBLE_VECTORS_SQL = f"WITH {HASHED_COUNTS_CTE} SELECT * FROM uni UNION ALL SELECT * FROM bi"

STANDARD_SCALE_SQL = f"WITH {HASHED_COUNTS_CTE} {_scaled_sql('uni', None)}"

TFIDF_UNIGRAM_FEATURES_SQL = f"WITH {HASHED_COUNTS_CTE} {_scaled_sql('uni', 5)}"

TFIDF_BIGRAM_FEATURES_SQL = (
    f"WITH {HASHED_COUNTS_CTE} {_scaled_sql('uni', 5)} UNION ALL {_scaled_sql('bi', 5)}"
)

SQL_CASES = {
    "hashing_tf": (hashing_tf_job, HASHING_TF_SQL),
    "idf_weight": (idf_weight_job, IDF_WEIGHT_SQL),
    "assemble_vectors": (assemble_vectors_job, ASSEMBLE_VECTORS_SQL),
    "standard_scale": (standard_scale_job, STANDARD_SCALE_SQL),
    "tfidf_unigram_features": (tfidf_unigram_features_job, TFIDF_UNIGRAM_FEATURES_SQL),
    "tfidf_bigram_features": (tfidf_bigram_features_job, TFIDF_BIGRAM_FEATURES_SQL),
}


def vocabulary_drift_job(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per review year, the ``k`` bag-of-words terms whose document share moved most since the year before.

    share is the fraction of that year's documents using the term. Texts are
    cleaned once; the counts per year and term that come of it are kept, since
    each year is also the one before the next. Ranking per year uses a window
    limited to the top ``k``, which Spark evaluates partly before the shuffle,
    so no year's whole vocabulary meets in one task.
    """
    raw = product_reviews(spark, base, ["review_id", "overall", "reviewText", "verified", "unixReviewTime"])
    kept = raw.where(F.col("verified") & F.col("overall").isNotNull() & F.col("reviewText").isNotNull())
    year = F.year(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")))
    folded = once_per_review(
        kept.select("review_id", year.alias("year"), ascii_fold("reviewText").alias("folded"))
    )
    bags = cleaning.bag_of_words(folded, lemmas_for(spark, base), text_col="folded", fold=False, regroup=False)
    # Every document also counts under the null term, which gives the documents per year in the same pass.
    used = bags.select("year", F.explode(F.array_append(F.array_distinct("bow_tokens"), F.lit(None))).alias("term"))
    counts = persist(used.groupBy("year", "term").agg(F.count(F.lit(1)).alias("n_docs")))
    sizes = counts.where("term is null and year is not null").select("year", "n_docs").collect()
    docs_per_year = spark.createDataFrame([tuple(r) for r in sizes], "year int, docs bigint")
    per_year = (
        counts.where("term is not null")
        .join(F.broadcast(docs_per_year), "year")
        .withColumn("share", F.col("n_docs") / F.col("docs"))
    )
    before = per_year.select(
        (F.col("year") + 1).alias("year"), "term", F.col("share").alias("prev_share"), F.col("n_docs").alias("prev_docs")
    )
    years = docs_per_year.select("year")
    prev_years = docs_per_year.select((F.col("year") + 1).alias("year"))
    both = years.join(prev_years, "year", "left_semi")
    change = (
        per_year.join(before, ["year", "term"], "full_outer")
        .join(F.broadcast(both), "year", "left_semi")
        .fillna(0.0, ["share", "prev_share"])
        .fillna(0, ["n_docs", "prev_docs"])
        .withColumn("change", F.col("share") - F.col("prev_share"))
    )
    order = Window.partitionBy("year").orderBy(F.desc(F.abs("change")), F.col("term"))
    return (
        change.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), "term", "share", "prev_share", "change")
    )

