"""Labels, exact sampling, balancing and splits: counts, exactness, repeatability and layout independence."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import labels as L
from reviewlab.operators import sampling


def test_rating_rules(spark):
    ratings = [1.0, 2.0, 3.0, 4.0, 5.0, 0.0, 3.5, -1.0, 6.0, None]
    df = spark.createDataFrame([(r,) for r in ratings], T.StructType([T.StructField("overall", T.DoubleType())]))
    rows = df.select(
        "overall", L.is_valid_rating().alias("v"), L.three_class_label().alias("p5"),
        L.binary_label().alias("p6"), L.signed_sentiment().alias("p7"),
    ).collect()
    got = {r["overall"]: (r["v"], r["p5"], r["p6"], r["p7"]) for r in rows}
    assert got[1.0] == (True, 0.0, 0.0, -1)
    assert got[3.0] == (True, 1.0, 0.0, 0)
    assert got[5.0] == (True, 2.0, 1.0, 1)
    assert got[0.0] == (False, 0.0, 0.0, -1)
    assert got[3.5] == (False, None, None, 1)
    assert got[-1.0] == (False, 0.0, 0.0, 1)
    assert got[6.0] == (False, 2.0, 1.0, 1)
    assert got[None] == (None, None, None, None)


@pytest.fixture(scope="module")
def fourteen(spark):
    # 2 negative, 3 neutral, 9 positive rows
    labels = [0.0] * 2 + [1.0] * 3 + [2.0] * 9
    return spark.createDataFrame([(i, l) for i, l in enumerate(labels)], ["review_id", "label"])


def _counts(df, col="label"):
    return {r[col]: r["count"] for r in df.groupBy(col).count().collect()}


def test_balance_three_class_caps_at_neutral(fourteen):
    got = sampling.balance_three_class(fourteen, seed=1)
    assert _counts(got) == {0.0: 2, 1.0: 3, 2.0: 3}
    assert got.select("review_id").distinct().count() == 8


def test_balance_binary(fourteen):
    binary = fourteen.withColumn("label", F.when(F.col("label") == 2.0, 1.0).otherwise(0.0))
    assert _counts(sampling.balance_binary(binary, seed=1)) == {0.0: 5, 1.0: 5}


def test_stratified_sample_exact_and_short_class(spark):
    sentiments = [-1] * 2 + [0] * 3 + [1] * 9
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sentiments)], ["review_id", "sentiment"])
    assert _counts(sampling.stratified_sample(df, total=7, seed=3), "sentiment") == {-1: 2, 0: 2, 1: 2}
    with pytest.raises(sampling.ShortClassError, match="class -1"):
        sampling.stratified_sample(df, total=9, seed=3)


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(0, 20000).select(
        F.col("id").alias("review_id"), (F.col("id") % 7 == 0).cast("double").alias("label")
    )


def test_limit_is_exact_repeatable_and_layout_free(many):
    a = sampling.limit_rows(many, 1234, seed=5)
    b = sampling.limit_rows(many.repartition(13).orderBy(F.desc("review_id")), 1234, seed=5)
    ids_a = sorted(r[0] for r in a.select("review_id").collect())
    ids_b = sorted(r[0] for r in b.select("review_id").collect())
    assert len(ids_a) == 1234 and len(set(ids_a)) == 1234
    assert ids_a == ids_b
    assert sampling.limit_rows(many, 10**9, seed=5).count() == 20000
    assert sampling.limit_rows(many, 0, seed=5).count() == 0


def test_lowest_keys_equals_brute_force(spark, many):
    from reviewlab.functions.keys import random_key

    key = random_key(9, "check", "review_id")
    keyed = many.withColumn("k", key)
    ranks = sorted(((r["k"], r["review_id"]) for r in keyed.where(F.col("label") == 0.0).collect()))
    want = sorted(i for _, i in ranks[:777])
    got = sampling.take_lowest_keys(many, key, ["label"], lambda t: {(0.0,): 777, (1.0,): 0})
    assert sorted(r[0] for r in got.select("review_id").collect()) == want


def test_split_random_within_tolerance(many):
    split = sampling.split_random(many, 0.7, seed=100123)
    m = 20000
    n_train = split.where(F.col("split") == "train").count()
    assert abs(n_train - 0.7 * m) <= 4 * math.sqrt(0.21 * m) + 1
    assert split.count() == m
    again = sampling.split_random(many.repartition(5), 0.7, seed=100123)
    assert again.where(F.col("split") == "train").count() == n_train


def test_split_exact(many):
    split = sampling.split_exact(many, 0.2, seed=42)
    assert split.where(F.col("split") == "test").count() == math.ceil(0.2 * 20000)
    assert split.count() == 20000
    small = many.limit(11)
    assert sampling.split_exact(small, 0.2, seed=42).where(F.col("split") == "test").count() == 3


def test_shuffle_numbers_rows_once(many):
    idx = sorted(r[0] for r in sampling.shuffle_rows(many, seed=2).select("idx").collect())
    assert idx == list(range(20000))
    first = sampling.shuffle_rows(many, seed=2).where(F.col("idx") < 5).orderBy("idx").collect()
    again = sampling.shuffle_rows(many.repartition(7), seed=2).where(F.col("idx") < 5).orderBy("idx").collect()
    assert [r["review_id"] for r in first] == [r["review_id"] for r in again]


def test_approx_balance_within_tolerance(many):
    got = _counts(sampling.approx_balance_sample(many, target=1000, seed=4))
    for n in got.values():
        assert abs(n - 1000) <= 4 * math.sqrt(1000) + 1


def test_hot_group_is_not_collected_in_one_task(many):
    # One class holding six sevenths of the rows still samples exactly.
    got = sampling.take_lowest_keys(
        many, F.xxhash64("review_id"), ["label"], lambda t: {g: n // 2 for g, n in t.items()}
    )
    total = _counts(many)
    assert _counts(got) == {g: n // 2 for g, n in total.items()}


def test_late_arrival_profile(spark, sf001):
    from reviewlab.plans import tables

    rows = {r["category"]: r for r in tables.late_arrival_profile_job(spark, sf001).collect()}
    src = spark.read.parquet(f"{sf001}/product_reviews.parquet").dropDuplicates(["review_id"])
    late = src.where((F.unix_seconds("ingested_at") - F.col("unixReviewTime")) > 86400)
    want = {r["category"]: r["count"] for r in late.groupBy("category").count().collect()}
    assert {c: r["n_late"] for c, r in rows.items() if r["n_late"]} == want
    assert sum(r["n"] for r in rows.values()) == src.count()
    assert all(0 <= r["late_share"] <= 1 for r in rows.values())


def test_lowest_keys_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=6, deadline=None)
    @given(
        sizes=st.lists(st.integers(min_value=0, max_value=300), min_size=1, max_size=3),
        quota=st.integers(min_value=0, max_value=350),
        seed=st.integers(min_value=0, max_value=10**6),
    )
    def check(sizes, quota, seed):
        rows = [(i * 10 + g, float(g)) for g, n in enumerate(sizes) for i in range(n)]
        if not rows:
            return
        df = spark.createDataFrame(rows, "review_id long, label double")
        got = sampling.take_lowest_keys(
            df, F.xxhash64(F.lit(seed), "review_id"), ["label"], lambda t: {g: quota for g in t}
        )
        counts = _counts(got)
        for g, n in enumerate(sizes):
            assert counts.get(float(g), 0) == min(n, quota)
        assert got.select("review_id").distinct().count() == got.count()

    check()


def test_a_short_or_absent_class_fails_the_sample(spark):
    rows = spark.createDataFrame([(i, -1 if i < 4 else 1) for i in range(10)], "review_id bigint, sentiment int")
    with pytest.raises(sampling.ShortClassError, match="class 0"):
        sampling.stratified_sample(rows, 0)
    both = rows.unionByName(spark.createDataFrame([(20, 0)], "review_id bigint, sentiment int"))
    with pytest.raises(sampling.ShortClassError, match="class 0 has 1 rows"):
        sampling.stratified_sample(both, 6)
