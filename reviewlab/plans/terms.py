"""What marks a class or a product: phrases, complaint terms and the words behind a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import aggregates, terms
from reviewlab.plans.cluster import cluster_three_class_run_job
from reviewlab.plans.common import CLEANED_CTE, THREE_CLASS_SQL, cleaned_reviews, labelled_reviews, reviews_once, token_list_sql
from reviewlab.session import output_dir
from reviewlab.sources.results import current_model


def class_phrases_job(spark: SparkSession, base: str) -> DataFrame:
    """The 50 phrases of two or three words that mark each class of the cleaned reviews most."""
    return terms.class_phrases(labelled_reviews(spark, base, 3), (0.0, 1.0, 2.0))


CLASS_PHRASES_SQL = f"""
WITH {CLEANED_CTE},
w AS (SELECT review_id, {THREE_CLASS_SQL} AS label, regexp_extract_all(lower(reviewText), '[a-z0-9_]+') AS t FROM cleaned),
sizes AS (SELECT label, count(*) AS reviews FROM w GROUP BY label),
places AS (SELECT label, review_id, t, unnest(range(1, len(t))) AS i FROM w),
found AS (SELECT DISTINCT label, review_id, t[i] || ' ' || t[i + 1] AS phrase FROM places
          UNION SELECT label, review_id, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] FROM places WHERE i + 2 <= len(t)),
n AS (SELECT label, phrase, count(*) AS n FROM found GROUP BY label, phrase),
shares AS (SELECT label, phrase, n, n / reviews AS share FROM n JOIN sizes USING (label)),
leads AS (SELECT a.label, a.phrase, a.n, a.share,
                 round(a.share - coalesce((SELECT max(b.share) FROM shares b
                                           WHERE b.phrase = a.phrase AND b.label <> a.label), 0), 9) AS lead
          FROM shares a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY lead DESC, phrase) AS r FROM leads WHERE lead > 0)
SELECT label, CAST(r AS INTEGER) AS rank, phrase, n, share, lead FROM ranked WHERE r <= 50
"""


def product_complaint_terms_job(spark: SparkSession, base: str, min_reviews: int = 5) -> DataFrame:
    """Per product, the ten terms that its one- and two-star reviews have more often than those of other products."""
    reviews = reviews_once(spark, base, ["asin", "overall", "reviewText"])
    negative = reviews.where(F.col("overall").isin(1.0, 2.0) & F.col("reviewText").isNotNull())
    return terms.group_terms(negative, "asin", min_reviews).select(
        "asin", "rank", "term", "n", F.col("n_group").alias("n_negative"), F.col("share").alias("product_share"), "other_share"
    )


PRODUCT_COMPLAINT_TERMS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, asin, reviewText FROM product_reviews
           WHERE overall IN (1, 2) AND reviewText IS NOT NULL),
sizes AS (SELECT asin, count(*) AS n_negative FROM r GROUP BY asin),
n_all AS (SELECT count(*) AS n_all FROM r),
found AS (SELECT asin, unnest(list_distinct({token_list_sql("reviewText")})) AS term FROM r),
n AS (SELECT asin, term, count(*) AS n FROM found GROUP BY asin, term),
totals AS (SELECT term, sum(n) AS n_total FROM n GROUP BY term),
shares AS (SELECT asin, term, n, n_negative, n / n_negative AS product_share,
                  CASE WHEN n_all > n_negative THEN (n_total - n) / (n_all - n_negative) ELSE 0 END AS other_share
           FROM n JOIN sizes USING (asin) JOIN totals USING (term), n_all WHERE n_negative >= 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin
                                        ORDER BY round(product_share - other_share, 9) DESC, term) AS r
           FROM shares WHERE round(product_share - other_share, 9) > 0)
SELECT asin, CAST(r AS INTEGER) AS rank, term, n, n_negative, product_share, other_share FROM ranked WHERE r <= 10
"""


def explain_three_class_model_job(spark: SparkSession, base: str, models_path: str | None = None) -> DataFrame:
    """The 30 words that speak most for each class in the saved three-class model, with hash collisions marked.

    Loads the current model under ``models_path``. Only where none was saved
    yet, the standard three-class run is started to save one.
    """
    path = models_path or output_dir(spark, "three-class-models", base)
    if current_model(spark, path) is None:
        cluster_three_class_run_job(spark, base, models_path=path)
    model = PipelineModel.load(current_model(spark, path))
    return terms.driving_terms(model, aggregates.corpus_term_counts(cleaned_reviews(spark, base)))


SQL_CASES = {
    "class_phrases": (class_phrases_job, CLASS_PHRASES_SQL),
    "product_complaint_terms": (product_complaint_terms_job, PRODUCT_COMPLAINT_TERMS_SQL),
}
