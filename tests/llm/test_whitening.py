"""Whitening against floating-point versions and exact integers."""

import numpy as np
import pytest

from reviewlab.llm.whitening import SHIFT, STEPS_PER_UNIT, fit_whitening, identity_error, usable_vectors, whiten

SCHEMA = "vec_id bigint, vector array<float>, component string"


def made_up_vectors(n=300, dims=12):
    rng = np.random.default_rng(3)
    return (rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims)) + 5).astype(np.float32)


def test_components_match_a_plain_decomposition(documents):
    vectors = made_up_vectors()
    odd = [(900, None, "x"), (901, [1.0, None] * 6, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), (904, [], "x")]
    table = documents([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    rows = usable_vectors(table, "vector")
    model = fit_whitening(rows, "vector")
    x = np.floor(STEPS_PER_UNIT * vectors.astype(float)).astype(int) + SHIFT
    n, total = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    found = whiten(rows, "vector", model, ["vec_id"]).collect()
    assert len(found) == n * 8
    for r in found:
        assert abs(r["whitened"]) == pytest.approx(abs(expected[r["vec_id"], r["component"] - 1]), abs=1e-8)
        assert r["deviation"] == ((n * x[r["vec_id"]] - total) ** 2).sum()
        assert r["explained"] == pytest.approx(variances[::-1][r["component"] - 1] / variances.sum())
    assert identity_error(rows, "vector", model) < 1e-9


def test_large_entries_are_summed_exactly(documents):
    # Differences of one step beside a large common part vanish when squares are summed as floating-point numbers.
    rows = [(i, [4e6 + i % 2 / 1024, 4e6 + i % 3 / 1024], "x") for i in range(60)]
    table = documents(rows, SCHEMA.replace("float", "double"))
    model = fit_whitening(table, "vector")
    assert model.total_variance == pytest.approx(1 / 4 + 2 / 3, rel=1e-12)


def test_vectors_without_differences(documents):
    table = documents([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    model = fit_whitening(table, "vector")
    assert len(model.variances) == 0 and whiten(table, "vector", model, ["vec_id"]).count() == 0
    assert fit_whitening(table.where("false"), "vector") is None
