"""Text jobs: tokenisers, cleaners, n-grams and term statistics per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions import text as T
from reviewlab.functions.labels import signed_sentiment
from reviewlab.functions.words import DOMAIN_WORDS, STOP_WORDS
from reviewlab.operators import aggregates, cleaning
from reviewlab.operators.lemmas import lemma_table
from reviewlab.plans.common import (
    CLEANED_CTE,
    THREE_CLASS_SQL,
    labelled_reviews,
    cleaned_reviews,
    reviews_once,
    token_list_sql,
)
from reviewlab.operators.prepare import once_per_review
from reviewlab.session import persist
from reviewlab.sources.tables import irregular_nouns, noun_lemmas, product_reviews


def review_texts(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each review once, with a non-null text."""
    return reviews_once(spark, base, ["reviewText", *extra]).where(F.col("reviewText").isNotNull())


def folded_texts(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each review once with its ASCII-folded text in ``folded``.

    The fold runs before the per-review dedupe, so everything after it keeps
    the dedupe's partitioning by review id.
    """
    raw = product_reviews(spark, base, ["review_id", "reviewText", *extra]).where(F.col("reviewText").isNotNull())
    return once_per_review(raw.withColumn("folded", T.ascii_fold("reviewText")))


def lemmas_for(spark: SparkSession, base: str) -> DataFrame:
    """The form-to-lemma table generated from the lexicon tables under ``base``."""
    return lemma_table(noun_lemmas(spark, base), irregular_nouns(spark, base))


def regex_tokenize_job(spark: SparkSession, base: str) -> DataFrame:
    return review_texts(spark, base).select("review_id", T.word_tokens("reviewText").alias("tokens"))


REGEX_TOKENIZE_SQL = """
SELECT DISTINCT review_id, regexp_extract_all(lower(reviewText), '[a-z0-9_]+') AS tokens
FROM product_reviews WHERE reviewText IS NOT NULL
"""


def remove_stopwords_job(spark: SparkSession, base: str) -> DataFrame:
    return review_texts(spark, base).select("review_id", T.filtered_tokens("reviewText").alias("tokens"))


REMOVE_STOPWORDS_SQL = f"""
SELECT DISTINCT review_id, {token_list_sql("reviewText")} AS tokens
FROM product_reviews WHERE reviewText IS NOT NULL
"""


def ascii_fold_job(spark: SparkSession, base: str) -> DataFrame:
    return review_texts(spark, base).select("review_id", T.ascii_fold("reviewText").alias("folded"))


def space_tokenize_job(spark: SparkSession, base: str) -> DataFrame:
    return review_texts(spark, base).select("review_id", T.space_tokens(T.ascii_fold("reviewText")).alias("tokens"))


def strip_punctuation_job(spark: SparkSession, base: str) -> DataFrame:
    toks = T.strip_punctuation(T.space_tokens(T.ascii_fold("reviewText")))
    return review_texts(spark, base).select("review_id", toks.alias("tokens"))


def _cleaned(spark: SparkSession, base: str, extra: tuple[str, ...] = (), domain: bool = True) -> DataFrame:
    docs = folded_texts(spark, base, extra)
    lemmas = lemmas_for(spark, base)
    if domain:
        return cleaning.clean_text(docs, lemmas, text_col="folded", fold=False)
    return cleaning.with_lemmas(docs, lemmas, text_col="folded", fold=False)


def lemmatize_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, domain=False).select("review_id", "tokens")


def remove_domain_words_job(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base).select("review_id", "tokens")


def clean_review_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The notebook's full cleaner; identical to lemmatising then dropping domain words."""
    return _cleaned(spark, base).select("review_id", "tokens")


def propose_domain_words_job(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Words that at least ``min_share`` of the reviews of every sentiment class use.

    Words common to all classes tell them apart badly, so they are candidates
    for the cleaner's domain word list. ``spread`` is the largest class share over the
    smallest; ``listed`` marks words already on the list.
    """
    raw = product_reviews(spark, base, ["review_id", "overall", "reviewText", "verified"])
    raw = raw.where("verified and overall is not null and reviewText is not null")
    docs = once_per_review(raw.select("review_id", signed_sentiment("overall").alias("sentiment"), T.ascii_fold("reviewText").alias("folded")))
    tokens = cleaning.with_lemmas(docs, lemmas_for(spark, base), text_col="folded", fold=False, regroup=False)
    # Every review also counts under the null term, which gives the class sizes in the same pass.
    terms = tokens.select("sentiment", F.explode(F.array_append(F.array_distinct("tokens"), F.lit(None))).alias("term"))
    classes = {"negative": -1, "neutral": 0, "positive": 1}
    counts = persist(terms.groupBy("term").agg(*[F.count_if(F.col("sentiment") == c).alias(name) for name, c in classes.items()]))
    sizes = counts.where("term is null").first()
    shares = [f"{name}_share" for name in classes]
    found = counts.where("term is not null").select(
        "term", *[F.try_divide(name, F.lit(sizes[name] if sizes else 0)).alias(f"{name}_share") for name in classes]
    )
    return found.where(" and ".join(f"{s} >= {min_share!r}" for s in shares)).select(
        "term", *shares, F.try_divide(F.greatest(*shares), F.least(*shares)).alias("spread"), F.col("term").isin(*DOMAIN_WORDS).alias("listed")
    )


def word_ngrams_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return review_texts(spark, base).select("review_id", T.ngrams(T.filtered_tokens("reviewText"), n, " ").alias("tokens"))


WORD_NGRAMS_SQL = f"""
WITH t AS (SELECT DISTINCT review_id, {token_list_sql("reviewText")} AS b
           FROM product_reviews WHERE reviewText IS NOT NULL)
SELECT review_id,
       CASE WHEN len(b) >= 2 THEN list_transform(range(1, len(b)), lambda i: b[i] || ' ' || b[i + 1])
            ELSE CAST([] AS VARCHAR[]) END AS tokens
FROM t
"""


def append_ngrams_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return _cleaned(spark, base).select("review_id", T.append_ngrams("tokens", n).alias("tokens"))


def bag_of_words_job(spark: SparkSession, base: str) -> DataFrame:
    cleaned = _cleaned(spark, base, ("overall",))
    return cleaned.select("review_id", "overall", T.append_ngrams("tokens", 2).alias("bow_tokens"))


def retokenize_words_job(spark: SparkSession, base: str) -> DataFrame:
    bags = _cleaned(spark, base).select("review_id", T.append_ngrams("tokens", 2).alias("bow"))
    return bags.select("review_id", T.retokenize_words("bow").alias("tokens"))


def class_term_frequencies_job(spark: SparkSession, base: str, terms=aggregates.DEFAULT_TERMS) -> DataFrame:
    return aggregates.class_term_frequencies(labelled_reviews(spark, base, 3), terms)


_TERM_VALUES = ", ".join(f"('{t}')" for t in sorted(aggregates.DEFAULT_TERMS))
_STOP_VALUES = ", ".join(f"'{w}'" for w in STOP_WORDS)

CLASS_TERM_FREQUENCIES_SQL = f"""
WITH {CLEANED_CTE},
l AS (SELECT {THREE_CLASS_SQL} AS label, reviewText FROM cleaned),
tok AS (SELECT label, unnest(regexp_extract_all(lower(reviewText), '[a-z0-9_]+')) AS term FROM l),
hits AS (SELECT label, term, count(*) AS n FROM tok
         WHERE term NOT IN ({_STOP_VALUES}) GROUP BY label, term),
terms(term) AS (VALUES {_TERM_VALUES}),
grid AS (SELECT DISTINCT l.label, terms.term FROM l, terms)
SELECT grid.label, grid.term, CAST(coalesce(hits.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN hits ON grid.label = hits.label AND grid.term = hits.term
"""


def class_cosine_similarity_job(spark: SparkSession, base: str, terms=aggregates.DEFAULT_TERMS) -> DataFrame:
    return aggregates.class_cosine_similarity(class_term_frequencies_job(spark, base, terms))


CLASS_COSINE_SIMILARITY_SQL = f"""
WITH f AS ({CLASS_TERM_FREQUENCIES_SQL}),
p AS (SELECT a.label AS label_a, b.label AS label_b, CAST(a.n AS DOUBLE) AS x, CAST(b.n AS DOUBLE) AS y
      FROM f a JOIN f b ON a.term = b.term AND a.label < b.label)
SELECT label_a, label_b,
       CASE WHEN sum(x * x) > 0 AND sum(y * y) > 0 THEN sum(x * y) / sqrt(sum(x * x) * sum(y * y)) END AS cosine
FROM p GROUP BY label_a, label_b
"""


def class_euclidean_distance_job(spark: SparkSession, base: str, terms=aggregates.DEFAULT_TERMS) -> DataFrame:
    return aggregates.class_euclidean_distance(class_term_frequencies_job(spark, base, terms))


CLASS_EUCLIDEAN_DISTANCE_SQL = f"""
WITH f AS ({CLASS_TERM_FREQUENCIES_SQL}),
p AS (SELECT a.label AS label_a, b.label AS label_b, CAST(a.n AS DOUBLE) AS x, CAST(b.n AS DOUBLE) AS y
      FROM f a JOIN f b ON a.term = b.term AND a.label < b.label)
SELECT label_a, label_b, sqrt(sum((x - y) * (x - y))) AS distance FROM p GROUP BY label_a, label_b
"""


def top_k_terms_job(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The k most frequent kept tokens over the cleaned reviews."""
    return aggregates.top_k_terms(aggregates.corpus_term_counts(cleaned_reviews(spark, base)), k)


TOP_K_TERMS_SQL = f"""
WITH {CLEANED_CTE},
tok AS (SELECT unnest(regexp_extract_all(lower(reviewText), '[a-z0-9_]+')) AS term FROM cleaned),
s AS (SELECT term, count(*) AS score FROM tok WHERE term NOT IN ({_STOP_VALUES}) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY score DESC, term) AS INTEGER) AS rank, term, score
FROM s ORDER BY score DESC, term LIMIT 30
"""
