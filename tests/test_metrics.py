"""Metrics on ten hand-worked predictions, checked against Spark's evaluator too."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import types as T

from reviewlab.operators import aggregates, metrics

# (true, predicted, count)
CELLS = [(0, 0, 2), (0, 1, 1), (1, 1, 1), (1, 2, 1), (2, 0, 1), (2, 1, 1), (2, 2, 3)]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(float(t), float(p)) for t, p, n in CELLS for _ in range(n)]
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def scores(spark, predictions):
    cells = metrics.confusion_matrix(predictions, metrics.fixed_class_grid(spark, 3))
    return metrics.class_scores(cells)


def test_confusion_matrix_has_every_cell(spark, predictions):
    cells = metrics.confusion_matrix(predictions, metrics.fixed_class_grid(spark, 3)).collect()
    got = {(r["label"], r["prediction"]): r["n"] for r in cells}
    assert len(got) == 9 and got[(1.0, 0.0)] == 0 and got[(2.0, 2.0)] == 3 and sum(got.values()) == 10


def test_per_class_scores(scores):
    got = {r["label"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in scores.collect()}
    assert got[0.0][:3] == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert got[1.0][:3] == pytest.approx((1 / 3, 0.5, 0.4))
    assert got[2.0][:3] == pytest.approx((0.75, 0.6, 2 / 3))
    assert [got[c][3] for c in (0.0, 1.0, 2.0)] == [3, 2, 5]


def test_run_scores_and_evaluator(predictions, scores):
    summary = metrics.run_scores(scores).first()
    assert summary["accuracy"] == pytest.approx(0.6)
    assert summary["weighted_f1"] == pytest.approx(0.613333, abs=1e-6)
    assert summary["macro_f1"] == pytest.approx(0.577778, abs=1e-6)
    spark_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions)
    assert summary["weighted_f1"] == pytest.approx(spark_f1)


def test_normalized_rows_sum_to_one(spark, predictions):
    cells = metrics.confusion_matrix(predictions, metrics.fixed_class_grid(spark, 3))
    shares = {}
    for r in metrics.normalized_confusion(cells).collect():
        shares[r["label"]] = shares.get(r["label"], 0.0) + r["share"]
    assert all(v == pytest.approx(1.0) for v in shares.values())


def test_report_rows(scores):
    rows = {r["row"]: r for r in metrics.classification_report(scores).collect()}
    assert set(rows) == {"0.0", "1.0", "2.0", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"]["f1"] == pytest.approx(0.6) and rows["accuracy"]["precision"] is None
    assert rows["macro avg"]["f1"] == pytest.approx(0.577778, abs=1e-6)
    assert rows["weighted avg"]["support"] == 10


def test_empty_class_scores_zero(spark):
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType())])
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], schema)
    scores = metrics.class_scores(metrics.confusion_matrix(preds, metrics.fixed_class_grid(spark, 3)))
    got = {r["label"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in scores.collect()}
    assert got[2.0] == (0.0, 0.0, 0.0, 0)
    assert got[1.0] == (0.0, 0.0, 0.0, 0)


def test_class_distances(spark):
    schema = T.StructType([
        T.StructField("label", T.DoubleType()), T.StructField("term", T.StringType()), T.StructField("n", T.LongType()),
    ])
    rows = [(0.0, "a", 3), (0.0, "b", 4), (0.0, "c", 0), (2.0, "a", 0), (2.0, "b", 4), (2.0, "c", 3),
            (1.0, "a", 0), (1.0, "b", 0), (1.0, "c", 0)]
    freqs = spark.createDataFrame(rows, schema)
    cos = {(r["label_a"], r["label_b"]): r["cosine"] for r in aggregates.class_cosine_similarity(freqs).collect()}
    dist = {(r["label_a"], r["label_b"]): r["distance"] for r in aggregates.class_euclidean_distance(freqs).collect()}
    assert cos[(0.0, 2.0)] == pytest.approx(0.64)
    assert cos[(0.0, 1.0)] is None
    assert dist[(0.0, 2.0)] == pytest.approx(4.242641, abs=1e-6)
    assert set(cos) == {(0.0, 1.0), (0.0, 2.0), (1.0, 2.0)}
