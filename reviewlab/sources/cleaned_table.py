"""The cleaned review table, extended by each delivery of reviews.

Known (rating, text) pairs are recognised by a SHA-256 digest, so stored
texts are not read again when a delivery is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators.prepare import dedupe_reviews
from reviewlab.session import persist
from reviewlab.sources.growing import enter, new_part, read_ledger, read_parts

PAIRS_SCHEMA = "pair binary, review_id bigint, overall double, reviewText string, part string"
IDS_SCHEMA = "pair binary, review_id bigint, part string"
DELIVERIES_SCHEMA = "delivery string, part string, n_reviews bigint, n_added bigint, n_replaced bigint, n_total bigint"


def deliveries(spark: SparkSession, out: str) -> DataFrame:
    """What each finished delivery changed: ``delivery, part, n_reviews, n_added, n_replaced, n_total``."""
    return read_ledger(spark, f"{out}/deliveries", DELIVERIES_SCHEMA)


def cleaned_table(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned reviews delivered so far: ``review_id, overall, reviewText``."""
    done = deliveries(spark, out).select("part")
    ids = read_parts(spark, f"{out}/ids", IDS_SCHEMA).join(done, "part", "left_semi")
    pairs = read_parts(spark, f"{out}/pairs", PAIRS_SCHEMA).join(done, "part", "left_semi")
    # Few pairs ever get a smaller id, so only those are looked up.
    smaller = ids.groupBy("pair").agg(F.min("review_id").alias("smaller"))
    return pairs.join(smaller, "pair", "left").select(
        F.least("review_id", "smaller").alias("review_id"), "overall", "reviewText"
    )


def add_delivery(reviews: DataFrame, delivery: str, out: str) -> None:
    """Add ``reviews`` (``review_id, overall, reviewText``) to the cleaned table under ``out``.

    Afterwards the table equals :func:`dedupe_reviews` over everything
    delivered so far. Known pairs are recognised by a SHA-256 digest, so
    neither stored texts nor earlier deliveries are read again. A delivery
    whose name was added before changes nothing.
    """
    spark = reviews.sparkSession
    earlier = deliveries(spark, out)
    if earlier.where(F.col("delivery") == delivery).head(1):
        return
    done = earlier.select("part")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.col("overall").cast("int"), "reviewText"), 256))
    new = persist(dedupe_reviews(reviews).withColumn("pair", digest))
    keys = new.select("pair")
    # An inner join first: small deliveries are broadcast to the stored digests, which then stay where they are.
    stored = read_parts(spark, f"{out}/pairs", PAIRS_SCHEMA).select("pair", "review_id", "part").unionByName(
        read_parts(spark, f"{out}/ids", IDS_SCHEMA)
    )
    known = stored.join(done, "part", "left_semi").join(keys, "pair").groupBy("pair").agg(F.min("review_id").alias("known_id"))
    compared = persist(new.select("pair", "review_id").join(known, "pair", "left"))
    part = new_part()
    added = compared.where("known_id is null")
    replaced = compared.where("review_id < known_id")
    new.join(added.select("pair"), "pair", "left_semi").select("pair", "review_id", "overall", "reviewText").write.parquet(
        f"{out}/pairs/part={part}"
    )
    replaced.select("pair", "review_id").write.parquet(f"{out}/ids/part={part}")
    n = compared.agg(F.count_if(F.col("known_id").isNull()), F.count_if(F.col("review_id") < F.col("known_id"))).first()
    n_reviews = reviews.select("review_id").distinct().count()
    n_before = earlier.agg(F.coalesce(F.sum("n_added"), F.lit(0))).first()[0]
    entry = [(delivery, part, n_reviews, n[0], n[1], n_before + n[0])]
    enter(spark.createDataFrame(entry, DELIVERIES_SCHEMA), f"{out}/deliveries")
    compared.unpersist()
    new.unpersist()
