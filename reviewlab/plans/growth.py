"""Jobs that add new reviews to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.session import output_dir
from reviewlab.sources.cleaned_table import add_delivery, deliveries
from reviewlab.sources.tables import product_reviews


def add_review_deliveries_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add the reviews year by year of arrival (UTC) to a cleaned table, and report how much each year added.

    The table starts empty, unless ``out`` names one that a stopped run began.
    """
    out = out or output_dir(spark, "cleaned-table")
    reviews = product_reviews(spark, base, ["review_id", "overall", "reviewText", "ingested_at"])
    year = F.year(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    years = sorted(r[0] for r in reviews.select(year).distinct().collect())
    for y in years:
        add_delivery(reviews.where(year == y).drop("ingested_at"), str(y), out)
    return deliveries(spark, out).select(
        F.col("delivery").cast("int").alias("delivery_year"), "n_reviews", "n_added", "n_replaced", "n_total"
    )


ADD_REVIEW_DELIVERIES_SQL = """
WITH r AS (SELECT CAST(year(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS y, review_id, overall, reviewText
           FROM product_reviews),
valid AS (SELECT * FROM r WHERE overall IN (1, 2, 3, 4, 5) AND reviewText IS NOT NULL),
per_year AS (SELECT y, overall, reviewText, min(review_id) AS id FROM valid GROUP BY ALL),
known AS (SELECT y, id, min(id) OVER (PARTITION BY overall, reviewText ORDER BY y
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM per_year),
changes AS (SELECT y, count(*) FILTER (before IS NULL) AS n_added, count(*) FILTER (id < before) AS n_replaced
            FROM known GROUP BY y),
years AS (SELECT y, count(DISTINCT review_id) AS n_reviews FROM r GROUP BY y)
SELECT y AS delivery_year, n_reviews, coalesce(n_added, 0) AS n_added, coalesce(n_replaced, 0) AS n_replaced,
       CAST(sum(coalesce(n_added, 0)) OVER (ORDER BY y) AS BIGINT) AS n_total
FROM years LEFT JOIN changes USING (y)
"""

SQL_CASES = {"add_review_deliveries": (add_review_deliveries_job, ADD_REVIEW_DELIVERIES_SQL)}
