"""Boosted trees: splits against an exhaustive search, stopped fits, and the jobs that use them."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlab.operators.boosting import Columns, best_split, fit_boosting, predict_boosting


def sparse_columns(dense):
    columns, rows = np.nonzero(dense.T)
    begins = np.searchsorted(columns, np.arange(dense.shape[1] + 1))
    return Columns(len(dense), begins, rows, dense[rows, columns])


def test_best_split_matches_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(30):
        bins = rng.integers(0, 9, (40, 6)) * (rng.random((40, 6)) < 0.5)
        data = sparse_columns(bins.astype(float))
        slope, curve = rng.normal(size=40), rng.random(40) + 0.1
        expected = max(
            sum(slope[side].sum() ** 2 / curve[side].sum() for side in (bins[:, c] > b, bins[:, c] <= b) if side.any())
            for c in (0, 2, 5) for b in range(8) if 0 < (bins[:, c] > b).sum() < 40
        )
        gain, column, above = best_split(data, data.values.astype(int), np.array([0, 2, 5]), slope, curve)
        assert gain == pytest.approx(expected - slope.sum() ** 2 / curve.sum())
        right = bins[:, column] > above
        assert expected == pytest.approx(sum(slope[s].sum() ** 2 / curve[s].sum() for s in (right, ~right)))


@pytest.fixture
def sample(spark):
    """Rows whose first three columns name their class, among columns of noise."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(150):
        label = i % 3
        filled = sorted({label, *rng.choice(np.arange(3, 20), 4, replace=False).tolist()})
        rows.append((i, float(label), Vectors.sparse(20, filled, rng.random(len(filled)) + 0.1)))
    return spark.createDataFrame(rows, ["review_id", "label", "features"]).repartition(4)


def test_a_stopped_fit_goes_on_and_prefixes_are_shorter_fits(spark, sample, tmp_path):
    whole = fit_boosting(sample, 20, 60, str(tmp_path / "whole"), step=0.1, rounds_per_job=60)
    short = fit_boosting(sample, 20, 25, str(tmp_path / "parts"), step=0.1, rounds_per_job=10)
    # A stopped job may have saved the next round for some of the classes only, and again later.
    saved = spark.read.parquet(str(tmp_path / "whole"))
    saved.where("round = 25 and cls = 1 or round = 3").write.mode("append").parquet(str(tmp_path / "parts"))
    longer = fit_boosting(sample, 20, 60, str(tmp_path / "parts"), step=0.1, rounds_per_job=20)
    assert [own[:25] for own in whole.trees] == short.trees and whole.trees == longer.trees
    assert len(longer.seconds) == 60 and longer.seconds == sorted(longer.seconds)
    found = predict_boosting(sample, whole, [5, 60]).groupBy("rounds").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()
    assert dict(map(tuple, found))[60] == 1.0 and len(found) == 2


def test_samples_beyond_the_bound_are_refused(sample, tmp_path, monkeypatch):
    monkeypatch.setattr("reviewlab.operators.boosting.MAX_TRAINING_ROWS", 100)
    with pytest.raises(ValueError, match="150 training rows"):
        fit_boosting(sample, 20, 5, str(tmp_path / "large"))
