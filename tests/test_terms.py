"""Words behind a saved model, and intervals of stored runs against a plain bootstrap over reviews."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reviewlab.operators import bootstrap, terms
from reviewlab.plans import cluster
from reviewlab.plans.terms import explain_three_class_model_job
from reviewlab.sources.results import current_model

WORDS = {1.0: "broken awful refund", 3.0: "okay average fine", 5.0: "love great perfect"}


def test_buckets_are_named_after_their_commonest_term(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1), ("d", 9)], "term string, score bigint")
    (row,) = terms.bucket_terms(counts, 1).collect()
    assert (row["idx"], row["term"], row["n_terms"], row["term_share"]) == (0, "d", 4, 0.45)
    named = {r["term"]: r["term_share"] for r in terms.bucket_terms(counts.where("score = 5"), 1).collect()}
    assert named == {"a": 0.5}


def test_a_saved_model_is_explained_without_a_new_fit(spark, tmp_path, monkeypatch):
    # Made-up reviews whose class follows from their words.
    table = [(i, stars, f"{words} item{i % 7} {words.split()[i % 3]}") for i in range(40) for stars, words in WORDS.items()]
    reviews = [(3 * i + int(stars), stars, text) for i, stars, text in table]
    spark.createDataFrame(reviews, "review_id bigint, overall double, reviewText string").write.parquet(
        str(tmp_path / "product_reviews.parquet")
    )
    models = str(tmp_path / "models")
    first = explain_three_class_model_job(spark, str(tmp_path), models).collect()
    monkeypatch.setattr(cluster, "fit_cluster_run", None)
    again = explain_three_class_model_job(spark, str(tmp_path), models)
    assert sorted(again.collect()) == sorted(first)
    best = {(r["label"], r["term"]) for r in first if r["rank"] <= 3}
    assert best == {(label, word) for label, words in zip((0.0, 1.0, 2.0), WORDS.values()) for word in words.split()}
    model = PipelineModel.load(current_model(spark, models))
    assert all(r["weight"] == model.stages[-1].coefficientMatrix[int(r["label"]), r["idx"]] for r in first)


@pytest.fixture(scope="module")
def scored():
    """Made-up predictions: run 1 and 2 on the same reviews, run 3 on half of these and others, run 4 with two classes."""
    rng = np.random.default_rng(5)
    truth = rng.integers(0, 3, 900)
    rows = []
    for run, wrong, ids in ((1, 0.2, range(600)), (2, 0.3, range(600)), (3, 0.35, range(300, 900))):
        for i in ids:
            guess = int(truth[i]) if rng.random() > wrong else int(rng.integers(0, 3))
            rows.append((run, i, float(truth[i]), float(guess)))
    return rows + [(4, i, float(i % 2), 1.0) for i in range(200)]


def test_intervals_match_a_plain_bootstrap(spark, scored):
    table = spark.createDataFrame(scored, "run_id bigint, review_id bigint, label double, prediction double")
    runs = spark.createDataFrame([(1, 3), (2, 3), (3, 3), (4, 2), (5, 2)], "run_id bigint, num_classes int")
    result = {r["run_id"]: r for r in bootstrap.compare_runs(table, runs).collect()}
    assert sorted(result) == [1, 2, 3, 4]
    assert [r["best_run_id"] for _, r in sorted(result.items())] == [1, 1, 1, 4]
    assert sorted(bootstrap.compare_runs(table.repartition(5), runs).collect()) == sorted(result.values())
    by_run = {run: {i: (y, p) for r, i, y, p in scored if r == run} for run in result}

    def accuracy(pairs):
        return sum(y == p for y, p in pairs) / len(pairs)

    def f1(pairs):
        total = 0.0
        for c in {y for y, _ in pairs}:
            tp = sum(y == p == c for y, p in pairs)
            support, predicted = sum(y == c for y, _ in pairs), sum(p == c for _, p in pairs)
            total += support * 2 * tp / (support + predicted)
        return total / len(pairs)

    rng = np.random.default_rng(9)
    for run, r in result.items():
        mine, best = by_run[run], by_run[r["best_run_id"]]
        ids = sorted(mine.keys() | best.keys())
        assert r["n_test"] == len(mine) and r["accuracy"] == pytest.approx(accuracy(list(mine.values())))
        assert r["weighted_f1"] == pytest.approx(f1(list(mine.values())))
        assert r["gap"] == pytest.approx(accuracy(list(best.values())) - r["accuracy"])
        draws = []
        for _ in range(1000):
            drawn = [ids[i] for i in rng.integers(0, len(ids), len(ids))]
            own, other = [mine[i] for i in drawn if i in mine], [best[i] for i in drawn if i in best]
            draws.append((accuracy(own), f1(own), accuracy(other) - accuracy(own)))
        for name, values in zip(("accuracy", "f1", "gap"), zip(*draws)):
            low, high = np.quantile(values, [0.025, 0.975])
            assert r[f"{name}_low"] == pytest.approx(low, abs=0.01) and r[f"{name}_high"] == pytest.approx(high, abs=0.01)
