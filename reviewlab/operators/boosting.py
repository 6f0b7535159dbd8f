"""Gradient boosting with thousands of small trees, one model for each class against the rest.

Every round follows from the one before, so a fit with one Spark job for each
tree level spends its time on starting jobs. Here a job grows hundreds of
rounds: each class is one task, which keeps the sparse columns of the training
sample in memory. The sample is therefore bounded (:data:`MAX_TRAINING_ROWS`);
drawing, cleaning, weighting and scoring reviews are not.

The trees of each job are saved before the next one starts. A stopped fit goes
on from there, and the first m rounds of a fit are the m-round model.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.session import ship_package
from reviewlab.sources.results import read_if_exists

#: A task holds about 100 bytes for each distinct word of each training row.
MAX_TRAINING_ROWS = 100_000
ROUNDS_PER_JOB = 250
VALUE_CUTS = 7
DEPTH = 3
SPLITS, LEAVES = 2**DEPTH - 1, 2**DEPTH

TREES = "cls int, round int, feature array<int>, above array<double>, leaf array<double>, seconds double"


@dataclass
class Columns:
    """The non-zero values of sparse rows, column by column."""

    n_rows: int
    begins: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array, size: int) -> Columns:
        """From sparse vectors as Arrow passes them: a struct with indices and values."""
        indices, values = (pa.concat_arrays([c.field(k) for c in _chunks(vectors)]) for k in ("indices", "values"))
        per_row = np.diff(indices.offsets.to_numpy())
        rows, columns = np.repeat(np.arange(len(indices)), per_row), indices.flatten().to_numpy()
        order = np.argsort(columns, kind="stable")
        begins = np.searchsorted(columns[order], np.arange(size + 1))
        return cls(len(indices), begins, rows[order], values.flatten().to_numpy()[order])

    def above(self, column: int, value: float) -> np.ndarray:
        """Which rows exceed ``value``, which is not negative, in a column."""
        own = slice(self.begins[column], self.begins[column + 1])
        out = np.zeros(self.n_rows, bool)
        out[self.rows[own][self.values[own] > value]] = True
        return out

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of several columns: places in ``values`` and the number of each one's column in ``columns``."""
        lengths = self.begins[columns + 1] - self.begins[columns]
        shift = np.repeat(self.begins[columns] - np.cumsum(lengths) + lengths, lengths)
        return np.arange(len(shift)) + shift, np.repeat(np.arange(len(columns)), lengths)


def _chunks(column: pa.Array | pa.ChunkedArray) -> list[pa.Array]:
    return column.chunks if isinstance(column, pa.ChunkedArray) else [column]


def best_split(data: Columns, bins: np.ndarray, columns: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[float, int, int]:
    """(gain, column, bin) of the best split "above bin" of the rows whose ``curve`` is not zero."""
    at, own = data.entries(columns)
    cells = own * (VALUE_CUTS + 1) + bins[at] - 1
    shape = len(columns), VALUE_CUTS + 1
    # Sums over the rows above each bin, from the highest bin down.
    right = [
        np.bincount(cells, w[data.rows[at]], shape[0] * shape[1]).reshape(shape)[:, ::-1].cumsum(axis=1)[:, ::-1] for w in (slope, curve)
    ]
    total = slope.sum(), curve.sum()
    left = [t - r for t, r in zip(total, right, strict=True)]
    usable = (right[1] > 1e-6) & (left[1] > 1e-6)
    gain = np.where(usable, right[0] ** 2 / np.maximum(right[1], 1e-6) + left[0] ** 2 / np.maximum(left[1], 1e-6), 0)
    best = int(gain.argmax())
    return float(gain.flat[best] - total[0] ** 2 / max(total[1], 1e-6)), int(columns[best // shape[1]]), best % shape[1]


def grow_rounds(
    data: Columns, target: np.ndarray, margin: np.ndarray, rounds: range, seed: int, step: float, features_per_split: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grow one tree for each round, (feature, above, leaf), from the logistic loss that ``margin`` leaves."""
    cuts = np.quantile(data.values, np.linspace(0, 1, VALUE_CUTS + 2)[1:-1]) if len(data.values) else np.zeros(VALUE_CUTS)
    bins = np.searchsorted(cuts, data.values) + 1
    filled = np.flatnonzero(np.diff(data.begins))
    for number in rounds:
        rng = np.random.default_rng([seed, number])
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = target - chance, np.maximum(chance * (1 - chance), 1e-6)
        feature, above, node = np.full(SPLITS, -1), np.zeros(SPLITS), np.zeros(data.n_rows, np.int64)
        for split in range(SPLITS):
            inside = node == split
            gain = 0.0
            if len(filled) and inside.any():
                columns = np.sort(rng.choice(filled, min(features_per_split, len(filled)), replace=False))
                gain, column, bin_ = best_split(data, bins, columns, slope * inside, curve * inside)
            if gain > 1e-9:
                feature[split], above[split] = column, cuts[bin_ - 1] if bin_ else 0.0
                node[inside] = 2 * split + 1 + data.above(column, above[split])[inside]
            else:
                node[inside] = 2 * split + 1
        leaf = np.bincount(node - SPLITS, slope, LEAVES) / np.maximum(np.bincount(node - SPLITS, curve, LEAVES), 1e-6)
        leaf = step * np.clip(leaf, -4, 4)
        margin += leaf[node - SPLITS]
        yield feature, above, leaf


def tree_values(data: Columns, tree) -> np.ndarray:
    """What one saved tree adds to the margin of each row."""
    node = np.zeros(data.n_rows, np.int64)
    feature, above, leaf = tree
    for split in range(SPLITS):
        inside = node == split
        right = data.above(feature[split], above[split])[inside] if feature[split] >= 0 else 0
        node[inside] = 2 * split + 1 + right
    return np.asarray(leaf)[node - SPLITS]


@dataclass
class BoostedTrees:
    """One list of trees (feature, above, leaf) per class, and the seconds that fitting took up to each round."""

    trees: list[list[tuple[list, list, list]]]
    seconds: list[float]
    size: int


def _saved(trees: DataFrame | None, classes: int, size: int) -> BoostedTrees:
    """The rounds that are saved for every class. Rounds that a stopped job left twice are equal."""
    rows = {} if trees is None else {(r["round"], r["cls"]): r for r in trees.toLocalIterator()}
    model = BoostedTrees([[] for _ in range(classes)], [], size)
    while all((len(model.seconds), c) in rows for c in range(classes)):
        own = [rows[len(model.seconds), c] for c in range(classes)]
        for cls, r in enumerate(own):
            model.trees[cls].append((r["feature"], r["above"], r["leaf"]))
        model.seconds.append((model.seconds or [0.0])[-1] + max(r["seconds"] for r in own))
    return model


def fit_boosting(
    train: DataFrame, size: int, rounds: int, path: str, classes: int = 3, step: float = 0.01, seed: int = 42,
    rounds_per_job: int = ROUNDS_PER_JOB,
) -> BoostedTrees:
    """Fit ``rounds`` rounds on ``label`` and the sparse vectors ``features`` of length ``size``.

    Each split chooses among a random set of as many columns as the square
    root of ``size``. Trees are saved under ``path``, from which a later call
    with the same arguments goes on. Raises ValueError for samples above
    :data:`MAX_TRAINING_ROWS`.
    """
    spark = train.sparkSession
    ship_package(spark)
    n_rows = train.count()
    if n_rows > MAX_TRAINING_ROWS:
        raise ValueError(f"{n_rows} training rows exceed the bound of {MAX_TRAINING_ROWS}; draw a smaller sample")
    if not n_rows:
        raise ValueError("there are no training rows")
    rows = train.select("review_id", "label", "features", F.explode(F.array(*map(F.lit, range(classes)))).alias("cls"))
    model = _saved(read_if_exists(spark, path), classes, size)
    while len(model.seconds) < rounds:
        done = len(model.seconds)
        todo = range(done, min(rounds, done + rounds_per_job))
        grow = _grower(model, todo, seed, step, size)
        rows.groupBy("cls").applyInArrow(grow, TREES).write.mode("append").parquet(path)
        model = _saved(spark.read.parquet(path), classes, size)
    return BoostedTrees([own[:rounds] for own in model.trees], model.seconds[:rounds], size)


def _grower(model: BoostedTrees, todo: range, seed: int, step: float, size: int) -> Callable[[pa.Table], pa.Table]:
    def grow(table: pa.Table) -> pa.Table:
        # In one order, so that sums come out alike in every run.
        table = table.take(pc.sort_indices(table.column("review_id")))
        cls = table.column("cls")[0].as_py()
        data = Columns.of(table.column("features").combine_chunks(), size)
        margin = np.zeros(data.n_rows)
        for tree in model.trees[cls]:
            margin += tree_values(data, tree)
        target = (table.column("label").to_numpy() == cls).astype(float)
        out, started = [], time.perf_counter()
        for number, (feature, above, leaf) in zip(todo, grow_rounds(data, target, margin, todo, seed + cls, step, int(size**0.5) or 1), strict=True):
            now = time.perf_counter()
            out.append({"cls": cls, "round": number, "feature": feature, "above": above, "leaf": leaf, "seconds": now - started})
            started = now
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
        return pa.Table.from_pylist(out, pa.schema(list(zip(out[0], kinds, strict=True))))

    return grow


def predict_boosting(rows: DataFrame, model: BoostedTrees, rounds: Sequence[int]) -> DataFrame:
    """(review_id, label, rounds, prediction): the class with the largest margin after each of ``rounds``."""
    ship_package(rows.sparkSession)
    wanted = sorted(set(rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = Columns.of(batch.column("features"), model.size)
            margins, done = np.zeros((len(model.trees), data.n_rows)), 0
            for m in wanted:
                for cls, trees in enumerate(model.trees):
                    for tree in trees[done:m]:
                        margins[cls] += tree_values(data, tree)
                done = m
                best = pa.array(margins.argmax(axis=0).astype(float))
                counts = pa.array(np.full(data.n_rows, m, np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], counts, best], ["review_id", "label", "rounds", "prediction"])

    return rows.select("review_id", "label", "features").mapInArrow(score, "review_id bigint, label double, rounds int, prediction double")


def sample_key(train: DataFrame, *settings) -> str:
    """A name for a training sample and its settings, which changes when either does."""
    row = F.xxhash64("review_id", "label", F.hash(F.col("features").cast("string")))
    n_rows, total = train.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first()
    return "/".join(map(str, (n_rows, total, *settings)))
