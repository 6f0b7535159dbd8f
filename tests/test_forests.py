"""Sparse forests: splits against an exhaustive search, exact feature subsets, and the saved model."""

import numpy as np
import pytest

from reviewlab.operators.boosting import Columns
from reviewlab.operators.forests import BINS, Block, Growing, Level, Settings, best_splits, count_cells, times_drawn


def test_best_splits_match_an_exhaustive_search():
    rng = np.random.default_rng(3)
    s = Settings(4, 3, 4, 1, np.arange(5.0))

    def gini(rows):
        return 1 - sum((rows == c).mean() ** 2 for c in range(3))

    for _ in range(30):
        values, labels, nodes = rng.integers(0, 4, (40, 4)) * (rng.random((40, 4)) < 0.5), rng.integers(0, 3, 40), rng.integers(0, 2, 40)
        cells = [((n * 5 + 4) * BINS) * 3 + y for n, y in zip(nodes, labels)]
        cells += [((nodes[r] * 5 + f) * BINS + BINS - values[r, f]) * 3 + labels[r] for r, f in zip(*np.nonzero(values))]
        found, _, _, gains, total, right = best_splits(np.array(cells), np.ones(len(cells)), s)
        assert found.tolist() == [0, 1]
        for node in found:
            v, y = values[nodes == node], labels[nodes == node]
            sides = [v[:, f] > cut for f in range(4) for cut in range(3)]
            best = max(gini(y) - up.mean() * gini(y[up]) - (~up).mean() * gini(y[~up]) for up in sides if 0 < up.sum() < len(y))
            assert gains[node] == pytest.approx(best)
            assert total[node].tolist() == np.bincount(y, minlength=3).tolist() and 0 < right[node].sum() < len(y)


@pytest.mark.parametrize("size, per_split", [(1, 1), (12, 5), (997, 250), (1000, 1000)])
def test_each_node_examines_exactly_the_asked_number_of_features(size, per_split):
    factor, shift = Settings(size, 3, per_split, 7, np.zeros(1)).examined(2, 3, 20)
    places = (factor[:, None] * np.arange(size) + shift[:, None]) % size
    assert ((places < per_split).sum(axis=1) == per_split).all()


def test_large_and_small_nodes_count_the_same_cells_as_a_plain_loop():
    rng = np.random.default_rng(5)
    s = Settings(40, 3, 4, 1, np.arange(5.0))
    ranges = BINS - rng.integers(1, 5, (300, 40)) * (rng.random((300, 40)) < 0.3)
    label, ids = rng.integers(0, 3, 300), np.arange(300)
    terms, rows = np.nonzero(ranges.T < BINS)
    by_row = np.nonzero(ranges < BINS)
    block = Block(
        ids, label, Columns(300, np.searchsorted(terms, np.arange(41)), rows, ranges.T[terms, rows]),
        Columns(40, np.searchsorted(by_row[0], np.arange(301)), by_row[1], ranges[by_row]),
    )
    # The root sends rows with feature 7 above 2 to the right, which leaves few there.
    root, drawn = Level(np.array([[100.0, 100.0, 100.0]]), np.zeros(1, np.int64)), times_drawn(ids, 0, 1)
    right = ranges[:, 7] <= BINS - 3
    root.feature[0], root.above[0], root.child[0] = 7, 2.0, 0
    below = Level(np.array([np.bincount(label[side], drawn[side], 3) for side in (~right, right)]), np.array([0, 1]))
    growing = Growing.of([root, below], s)
    growing.wide = np.array([True, False])
    expected = {}
    factor, shift = s.examined(0, 1, 2)
    for r in range(300):
        node = int(right[r])
        places = [(int(factor[node] * f + shift[node]) % 40, ranges[r, f]) for f in range(40) if ranges[r, f] < BINS]
        for place, range_ in [(4, 0), *((p, v) for p, v in places if p < 4)]:
            cell = ((node * 5 + place) * BINS + int(range_)) * 3 + int(label[r])
            expected[cell] = expected.get(cell, 0) + int(drawn[r])
    cells, weights = count_cells(block, 0, 1, growing, s)
    assert {c: w for c, w in zip(cells.tolist(), weights.tolist()) if w} == {c: w for c, w in expected.items() if w}
