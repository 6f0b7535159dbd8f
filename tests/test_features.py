"""Feature operators on the hand-worked four-document case and against Spark's own stages."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StandardScaler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.operators import features
from reviewlab.plans import features as features_plans
from reviewlab.plans.cluster import naive_bayes_from_counts

TERMS = ["aa", "bb", "cc", "dd"]
DOCS = [(0, "aa aa bb", 0.0), (1, "aa cc", 1.0), (2, "aa bb bb dd", 0.0), (3, "aa cc cc", 2.0)]


@pytest.fixture(scope="module")
def docs(spark):
    schema = T.StructType([
        T.StructField("review_id", T.LongType()), T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("label", T.DoubleType()),
    ])
    return spark.createDataFrame([(i, t.split(), l) for i, t, l in DOCS], schema)


@pytest.fixture(scope="module")
def term_counts(docs):
    return features.doc_term_counts(docs, "tokens")


@pytest.fixture(scope="module")
def idx_counts(term_counts):
    mapping = F.create_map(*[x for i, t in enumerate(TERMS) for x in (F.lit(t), F.lit(i))])
    return term_counts.select("review_id", mapping[F.col("term")].alias("idx"), F.col("n").cast("double").alias("value"))


def _dense(rows, key="idx"):
    out = {}
    for r in rows:
        out.setdefault(r["review_id"], [0.0] * 4)[r[key] if key == "idx" else TERMS.index(r["term"])] = r["value"]
    return out


def test_counts(term_counts):
    got = {(r["review_id"], r["term"]): r["n"] for r in term_counts.collect()}
    assert got[(0, "aa")] == 2 and got[(2, "bb")] == 2 and got[(3, "cc")] == 2 and len(got) == 9


def test_idf_then_scale(idx_counts):
    weighted = _dense(features.idf_weighted(idx_counts, 4, min_df=2).collect())
    w = math.log(5 / 3)
    assert weighted[0] == pytest.approx([0, w, 0, 0])
    scaled = _dense(features.scaled(idx_counts, 4, min_df=2).collect())
    assert scaled[0] == pytest.approx([0, 1.044466, 0, 0], abs=1e-6)
    assert scaled[1] == pytest.approx([0, 0, 1.044466, 0], abs=1e-6)
    assert scaled[2] == pytest.approx([0, 2.088932, 0, 0], abs=1e-6)
    assert scaled[3] == pytest.approx([0, 0, 2.088932, 0], abs=1e-6)


def test_vocabulary_tfidf(term_counts):
    vocab = features.build_vocabulary(term_counts, 4, min_df=1, max_df=1.0)
    got = _dense(features.vocabulary_tfidf(term_counts, vocab, 4).collect(), key="term")
    assert got[0] == pytest.approx([0.797922, 0.602761, 0, 0], abs=1e-6)
    assert got[1] == pytest.approx([0.551939, 0, 0.833884, 0], abs=1e-6)
    assert got[2] == pytest.approx([0.269166, 0.813326, 0, 0.515801], abs=1e-6)
    assert got[3] == pytest.approx([0.314186, 0, 0.949361, 0], abs=1e-6)


@pytest.mark.parametrize(
    "max_df, kept",
    [(0.5, ["bb", "cc", "dd"]), (1.0, TERMS), (1, ["dd"])],
)
def test_vocabulary_bounds(term_counts, max_df, kept):
    vocab = features.build_vocabulary(term_counts, 4, min_df=1, max_df=max_df).orderBy("idx").collect()
    assert [r["term"] for r in vocab] == kept
    assert [r["idx"] for r in vocab] == list(range(len(kept)))


def test_vocabulary_cap_keeps_most_frequent(term_counts):
    vocab = features.build_vocabulary(term_counts, 4, min_df=1, max_df=1.0, max_features=2).collect()
    assert sorted(r["term"] for r in vocab) == ["aa", "bb"]  # tf 5 and 3; cc also 3, ties by term


def test_chi_square_on_counts(spark):
    rows = [(Vectors.dense([2, 1, 0, 0]), 0.0), (Vectors.dense([1, 0, 1, 0]), 1.0),
            (Vectors.dense([1, 2, 0, 1]), 0.0), (Vectors.dense([1, 0, 2, 0]), 2.0)]
    df = spark.createDataFrame(rows, ["f", "label"])
    scores = features.mark_top_k(features.chi_square_scores(df, "f"), 2).orderBy("idx").collect()
    assert [round(r["statistic"], 6) for r in scores] == [1.333333, 4.0, 8.0, 1.333333]
    assert [r["dof"] for r in scores] == [2, 4, 4, 2]
    assert [r["selected"] for r in scores] == [False, True, True, False]


def test_presence_chi_square_p_value_closed_form(spark):
    # With three labels a presence feature has 2 degrees of freedom, where p = exp(-x / 2).
    rows = [(Vectors.dense([1.0 if i % 3 == 0 else 0.0]), float(i % 3 == 0) * 2.0 if i % 2 else float(i % 3))
            for i in range(30)]
    df = spark.createDataFrame(rows, ["f", "label"])
    r = features.chi_square_scores(df, "f").first()
    assert r["dof"] == 2
    assert r["p_value"] == pytest.approx(math.exp(-r["statistic"] / 2), rel=1e-9)


def test_naive_bayes_closed_form(spark, docs, idx_counts):
    labels = docs.select("review_id", "label")
    table = naive_bayes_from_counts(labels, idx_counts.join(labels, "review_id"), 4).collect()
    prior = {r["label"]: math.exp(r["log_prior"]) for r in table}
    assert prior == pytest.approx({0.0: 3 / 7, 1.0: 2 / 7, 2.0: 2 / 7})
    theta0 = {r["idx"]: math.exp(r["log_theta"]) for r in table if r["label"] == 0.0}
    assert [theta0[i] for i in range(4)] == pytest.approx([4 / 11, 4 / 11, 1 / 11, 2 / 11])


def test_hashing_buckets(spark):
    words = ["good", "bad", "great", "excellent", "drill bit", "café"]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], ["review_id", "tokens"])
    got = {r["review_id"]: r["idx"] for r in features.hashed_counts(df, "tokens").collect()}
    assert [got[i] for i in range(6)] == [6168, 17956, 750, 8185, 698, 18061]


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j in reversed(range(len(tail))):
        k = (k << 8) | tail[j]
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_match_brute_force(spark, sf0001):
    from reviewlab.plans.features import cluster_tokens

    docs = cluster_tokens(spark, sf0001)
    got = {(r["review_id"], r["idx"]): r["value"] for r in features.hashed_counts(docs, "tokens").collect()}
    want = {}
    for r in docs.collect():
        for t in r["tokens"]:
            key = (r["review_id"], _murmur3_32(t.encode("utf-8")) % 20000)
            want[key] = want.get(key, 0.0) + 1.0
    assert got == want


def test_long_form_scaling_equals_fitted_stages(spark, sf0001):
    from reviewlab.plans.features import cluster_tokens

    docs = cluster_tokens(spark, sf0001).persist()
    n = docs.count()
    long = {(r["review_id"], r["idx"]): r["value"]
            for r in features.scaled(features.hashed_counts(docs, "tokens"), n, min_df=5).collect()}
    pipe = Pipeline(stages=[
        HashingTF(numFeatures=20000, inputCol="tokens", outputCol="tf"),
        IDF(minDocFreq=5, inputCol="tf", outputCol="tfidf"),
        StandardScaler(withMean=False, withStd=True, inputCol="tfidf", outputCol="features"),
    ]).fit(docs)
    fitted = features.vector_entries(pipe.transform(docs), "features", ["review_id"]).collect()
    stages = {(r["review_id"], r["idx"]): r["value"] for r in fitted}
    assert set(stages) == set(long)
    for k, v in long.items():
        assert stages[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_vocabulary_drift_reads_and_cleans_texts_once(spark, sf0001):
    plan = features_plans.vocabulary_drift_job(spark, sf0001)._jdf.queryExecution().withCachedData()
    leaves = plan.collectLeaves()
    names = {leaves.apply(i).nodeName().split()[0] for i in range(leaves.size())}
    assert "InMemoryRelation" in names and "LogicalRelation" not in names
