"""Table jobs: cleaning, labels, sampling, splits and counts over product_reviews.

Each ``*_job(spark, base)`` reads the tables under ``base`` and returns the
result DataFrame. ``*_SQL`` constants state the same results in plain SQL
over views named like the tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.operators import aggregates, prepare, sampling
from reviewlab.plans.common import (
    BINARY_SQL,
    CLEANED_CTE,
    NOTEBOOK_CTE,
    SENTIMENT_SQL,
    THREE_CLASS_SQL,
    cleaned_reviews,
    labelled_reviews,
    notebook_rows,
    reviews_once,
    token_list_sql,
)
from reviewlab.session import output_dir, persist
from reviewlab.sources import files
from reviewlab.sources.tables import product_reviews, read_table

# Seed of the cluster job's balancing and 70/30 split.
CLUSTER_SEED = 100123
# Seeds of the notebook job's sample and 80/20 split.
NOTEBOOK_SAMPLE_SEED = 0
NOTEBOOK_SPLIT_SEED = 42
# The notebook's sample size and the cluster job's row cap.
NOTEBOOK_SAMPLE_TOTAL = 90_000
CLUSTER_ROW_CAP = 8_000_000


def dedupe_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (rating, text) pairs of valid reviews, each with its smallest id."""
    return cleaned_reviews(spark, base)


DEDUPE_REVIEWS_SQL = f"WITH {CLEANED_CTE} SELECT review_id, overall, reviewText FROM cleaned"


def rating_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per distinct non-null rating, invalid ratings included."""
    return aggregates.rating_histogram(reviews_once(spark, base, ["overall"]))


RATING_HISTOGRAM_SQL = """
SELECT overall, count(*) AS n
FROM (SELECT DISTINCT review_id, overall FROM product_reviews)
WHERE overall IS NOT NULL
GROUP BY overall
"""


def category_rating_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Rating distribution per product category."""
    return aggregates.category_rating_profile(reviews_once(spark, base, ["category", "overall"]))


CATEGORY_RATING_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT review_id, category, overall FROM product_reviews WHERE overall IS NOT NULL),
c AS (SELECT category, overall, count(*) AS n FROM r GROUP BY category, overall)
SELECT category, overall, n, n / sum(n) OVER (PARTITION BY category) AS share FROM c
"""


def class_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned reviews per three-class label."""
    return aggregates.class_counts(labelled_reviews(spark, base, 3))


CLASS_COUNTS_SQL = f"""
WITH {CLEANED_CTE}
SELECT {THREE_CLASS_SQL} AS label, count(*) AS n FROM cleaned GROUP BY 1
"""


def cluster_balanced(spark: SparkSession, base: str, num_classes: int = 3, seed: int = CLUSTER_SEED) -> DataFrame:
    """The cluster job's balanced set for two or three classes.

    Only ids and labels: exact sampling reads them once for its key histogram
    and once for the rows, so they are persisted, and the texts are not.
    """
    labelled = persist(labelled_reviews(spark, base, num_classes).select("review_id", "label"))
    if num_classes == 3:
        return sampling.balance_three_class(labelled, seed)
    return sampling.balance_binary(labelled, seed)


def split_class_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Train and test sizes, overall and per class, of the balanced 70/30 split."""
    balanced = cluster_balanced(spark, base, 3)
    return aggregates.split_class_counts(sampling.split_random(balanced, 0.7, CLUSTER_SEED))


def select_review_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.select_review_columns(product_reviews(spark, base))


SELECT_REVIEW_COLUMNS_SQL = "SELECT review_id, overall, reviewText FROM product_reviews"


def filter_valid_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.filter_valid_ratings(product_reviews(spark, base, ["review_id", "overall", "reviewText"]))


FILTER_VALID_RATINGS_SQL = (
    "SELECT review_id, overall, reviewText FROM product_reviews WHERE overall IN (1, 2, 3, 4, 5)"
)


def filter_verified_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.filter_verified(product_reviews(spark, base, ["review_id", "overall", "reviewText", "verified"]))


FILTER_VERIFIED_SQL = "SELECT review_id, overall, reviewText, verified FROM product_reviews WHERE verified"


def drop_null_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.drop_null_reviews(product_reviews(spark, base, ["review_id", "overall", "reviewText"]))


DROP_NULL_REVIEWS_SQL = (
    "SELECT review_id, overall, reviewText FROM product_reviews "
    "WHERE overall IS NOT NULL AND reviewText IS NOT NULL"
)


def label_three_class_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.with_three_class_label(reviews_once(spark, base, ["overall"])).select("review_id", "overall", "label")


LABEL_THREE_CLASS_SQL = f"SELECT DISTINCT review_id, overall, {THREE_CLASS_SQL} AS label FROM product_reviews"


def label_binary_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.with_binary_label(reviews_once(spark, base, ["overall"])).select("review_id", "overall", "label")


LABEL_BINARY_SQL = f"SELECT DISTINCT review_id, overall, {BINARY_SQL} AS label FROM product_reviews"


def label_signed_sentiment_job(spark: SparkSession, base: str) -> DataFrame:
    df = prepare.with_signed_sentiment(reviews_once(spark, base, ["overall"]))
    return df.select("review_id", "overall", "sentiment")


LABEL_SIGNED_SENTIMENT_SQL = f"SELECT DISTINCT review_id, overall, {SENTIMENT_SQL} AS sentiment FROM product_reviews"


def filter_by_class_job(spark: SparkSession, base: str, classes: tuple[float, ...] = (0.0, 2.0)) -> DataFrame:
    """Cleaned labelled reviews of the chosen classes (negative and positive by default)."""
    return prepare.filter_by_class(labelled_reviews(spark, base, 3), classes).select("review_id", "overall", "label")


FILTER_BY_CLASS_SQL = f"""
WITH {CLEANED_CTE}
SELECT review_id, overall, label FROM (SELECT review_id, overall, {THREE_CLASS_SQL} AS label FROM cleaned)
WHERE label IN (0.0, 2.0)
"""


def lookup_examples_job(spark: SparkSession, base: str) -> DataFrame:
    """Text, label and tokens of every cleaned review a stored model run scored."""
    keys = read_table(spark, base, "scored_reviews", ["review_id"])
    return prepare.lookup_examples(cleaned_reviews(spark, base), keys)


LOOKUP_EXAMPLES_SQL = f"""
WITH {CLEANED_CTE}
SELECT review_id, {THREE_CLASS_SQL} AS label, reviewText,
       {token_list_sql("reviewText")} AS tokens
FROM cleaned
WHERE review_id IN (SELECT review_id FROM scored_reviews)
"""


def table_shape_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare.table_shape(product_reviews(spark, base))


TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM product_reviews) AS n_rows,
       CAST(count(*) AS INTEGER) AS n_columns,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'product_reviews'
"""


def limit_rows_job(spark: SparkSession, base: str, n: int = CLUSTER_ROW_CAP, seed: int = CLUSTER_SEED) -> DataFrame:
    """Cap the cleaned labelled set at ``n`` rows (the cluster job's 8,000,000 by default)."""
    labelled = persist(labelled_reviews(spark, base, 3).select("review_id", "overall", "label"))
    return sampling.limit_rows(labelled, n, seed)


def head_tail_rows_job(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first and last ``n`` cleaned rows in review_id order."""
    cleaned = cleaned_reviews(spark, base)
    head = cleaned.orderBy(F.col("review_id").asc()).limit(n).withColumn("end", F.lit("head"))
    tail = cleaned.orderBy(F.col("review_id").desc()).limit(n).withColumn("end", F.lit("tail"))
    pos = F.row_number().over(
        Window.partitionBy("end").orderBy(
            F.when(F.col("end") == "head", F.col("review_id")).otherwise(-F.col("review_id"))
        )
    )
    return (
        head.unionByName(tail)
        .withColumn("pos", pos.cast("int"))
        .select("end", "pos", "review_id", "overall", "reviewText")
    )


HEAD_TAIL_ROWS_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS pos, review_id, overall, reviewText
FROM (SELECT * FROM cleaned ORDER BY review_id LIMIT 10)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY review_id DESC) AS INTEGER), review_id, overall, reviewText
FROM (SELECT * FROM cleaned ORDER BY review_id DESC LIMIT 10)
"""


def balance_three_class_job(spark: SparkSession, base: str) -> DataFrame:
    return cluster_balanced(spark, base, 3)


def balance_binary_job(spark: SparkSession, base: str) -> DataFrame:
    return cluster_balanced(spark, base, 2)


def notebook_sample(
    spark: SparkSession, base: str, total: int = NOTEBOOK_SAMPLE_TOTAL, seed: int = NOTEBOOK_SAMPLE_SEED
) -> DataFrame:
    """The notebook's exact balanced sample of ``total`` reviews.

    A sentiment class that can't fill its third fails the job; pass a total
    from :func:`fillable_total` to sample smaller tables.
    """
    return notebook_rows(spark, base).join(sampled_ids(spark, base, total, seed).select("review_id"), "review_id", "left_semi")


def sampled_ids(spark: SparkSession, base: str, total: int, seed: int = NOTEBOOK_SAMPLE_SEED) -> DataFrame:
    """Ids and sentiments of the balanced sample, drawn without keeping any text in memory."""
    return sampling.stratified_sample(persist(notebook_rows(spark, base).select("review_id", "sentiment")), total, seed)


def fillable_total(spark: SparkSession, base: str) -> int:
    """The standard sample size, or what every sentiment class can fill where the tables hold fewer reviews."""
    return sampling.largest_feasible_total(notebook_rows(spark, base).select("sentiment"), NOTEBOOK_SAMPLE_TOTAL)


def stratified_sample_job(spark: SparkSession, base: str, total: int | None = None) -> DataFrame:
    """The balanced sample, as large as the tables allow unless ``total`` is given."""
    total = fillable_total(spark, base) if total is None else total
    return sampled_ids(spark, base, total)


def shuffle_rows_job(spark: SparkSession, base: str, seed: int = NOTEBOOK_SAMPLE_SEED) -> DataFrame:
    rows = notebook_rows(spark, base).select("review_id", "sentiment")
    return sampling.shuffle_rows(rows, seed)


def union_classes_job(spark: SparkSession, base: str) -> DataFrame:
    """The three class subsets and the five-star subset, concatenated with duplicates kept."""
    labelled = labelled_reviews(spark, base, 3).select("review_id", "overall", "label")
    return prepare.union_classes(labelled, *[F.col("label") == c for c in (0.0, 1.0, 2.0)], F.col("overall") == 5.0)


UNION_CLASSES_SQL = f"""
WITH {CLEANED_CTE}, l AS (SELECT review_id, overall, {THREE_CLASS_SQL} AS label FROM cleaned)
SELECT * FROM l WHERE label = 0 UNION ALL SELECT * FROM l WHERE label = 1
UNION ALL SELECT * FROM l WHERE label = 2 UNION ALL SELECT * FROM l WHERE overall = 5
"""


def split_random_job(spark: SparkSession, base: str, train: float = 0.7, seed: int = CLUSTER_SEED) -> DataFrame:
    labelled = labelled_reviews(spark, base, 3).select("review_id", "label")
    return sampling.split_random(labelled, train, seed)


def split_exact_job(spark: SparkSession, base: str, test: float = 0.2, seed: int = NOTEBOOK_SPLIT_SEED) -> DataFrame:
    rows = persist(notebook_rows(spark, base).select("review_id", "sentiment"))
    return sampling.split_exact(rows, test, seed)


def approx_balance_sample_job(spark: SparkSession, base: str, target: int | None = None, seed: int = CLUSTER_SEED) -> DataFrame:
    labelled = persist(labelled_reviews(spark, base, 3).select("review_id", "label"))
    return sampling.approx_balance_sample(labelled, target, seed)


STAGED_ROWS_SQL = f"WITH {NOTEBOOK_CTE} SELECT review_id, overall, reviewText, sentiment FROM notebook"



STAGED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("sentiment", T.IntegerType()),
    ]
)


def stage_and_reload_csv_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stage the notebook's labelled rows as CSV with a header and read them back.

    The folder is overwritten on every run, so a rerun after a stop leaves
    no partial files behind.
    """
    path = folder or output_dir(spark, "staged-reviews", base)
    rows = notebook_rows(spark, base).select("review_id", "overall", "reviewText", "sentiment")
    files.write_csv(rows, path)
    return files.read_csv(spark, path, STAGED_ROWS_SCHEMA)


def late_arrival_profile_job(spark: SparkSession, base: str, late_after_days: float = 1.0) -> DataFrame:
    """Per category: reviews, how many landed more than ``late_after_days`` after their review date,
    and the median and 99th percentile delay in days.

    This sizes how long running per-day counts must stay open for late rows.
    Percentiles are approximate (``percentile_approx``), so the job stays one
    aggregation whatever the table size.
    """
    rows = reviews_once(spark, base, ["category", "unixReviewTime", "ingested_at"])
    delay_days = (F.unix_seconds("ingested_at") - F.col("unixReviewTime")) / 86400.0
    return (
        rows.withColumn("delay_days", delay_days)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("delay_days") > late_after_days).cast("long")).alias("n_late"),
            F.percentile_approx("delay_days", 0.5, 10000).alias("p50_delay_days"),
            F.percentile_approx("delay_days", 0.99, 10000).alias("p99_delay_days"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n"))
        .select("category", "n", "n_late", "late_share", "p50_delay_days", "p99_delay_days")
    )


def helpful_votes_by_rating_job(spark: SparkSession, base: str) -> DataFrame:
    """Per star rating: reviews, how many carry helpful votes, and the mean votes of those that do.

    Votes arrive as text with thousands separators ("1,234"); unreadable
    vote texts count as no votes.
    """
    rows = reviews_once(spark, base, ["overall", "vote"]).where(F.col("overall").isNotNull())
    votes = F.expr("try_cast(replace(vote, ',', '') AS BIGINT)")
    return (
        rows.withColumn("votes", votes)
        .groupBy("overall")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("votes").alias("n_voted"),
            F.avg("votes").alias("mean_votes"),
        )
    )


HELPFUL_VOTES_BY_RATING_SQL = """
WITH r AS (SELECT DISTINCT review_id, overall, vote FROM product_reviews WHERE overall IS NOT NULL)
SELECT overall, count(*) AS n, count(TRY_CAST(replace(vote, ',', '') AS BIGINT)) AS n_voted,
       avg(TRY_CAST(replace(vote, ',', '') AS BIGINT)) AS mean_votes
FROM r GROUP BY overall
"""
