"""Random forests on sparse rows, grown one level of all trees at a time.

A forest over tens of thousands of terms examines mostly zeros when rows are
held densely: 50,000 terms take 200 KB a row. Here the work follows the terms
that a row contains. For each level every partition counts its rows per node,
examined term, value range and class; the counts of a tree meet in one task,
which picks the splits. Only the splits reach the Spark driver.

Partitions are packed once for a fit, by term and by row. Nodes with many rows
read the entries of the terms they examine, and nodes with few rows those of
their rows, so a level costs little however the rows are spread.

The result is Spark's own forest model, written in the format in which Spark
saves forests and loaded from there.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.boosting import Columns
from reviewlab.operators.features import vector_entries
from reviewlab.session import output_dir, persist, ship_package

#: Ranges of values that a split can tell apart; zero is the lowest.
BINS = 32
TREES_AT_ONCE = 500
#: A task counts for up to so many trees; where partitions are few, several tasks read one and share out the trees.
TREES_PER_TASK = 100
LEVEL_TASKS = 24

PACKED = ("review_id", "label", "term_begins", "term_rows", "term_ranges", "row_begins", "row_terms", "row_ranges")
CELLS = "tree int, cells array<bigint>, weights array<bigint>"
SPLITS = (
    "tree int, node array<bigint>, feature array<bigint>, above array<double>, gain array<double>, "
    "total array<double>, right array<double>"
)
NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# Chances of a row to be drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


@dataclass
class Level:
    """The nodes of one level of a tree. ``child`` is the place of the left child in the next level, or -1; the right one follows it.

    A left child keeps its parent's number in ``number``, so that only rows that go right change theirs.
    """

    stats: np.ndarray
    number: np.ndarray
    feature: np.ndarray = field(init=False)
    above: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    child: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.stats)
        self.feature, self.above, self.gain, self.child = np.full(n, -1), np.zeros(n), np.full(n, -1.0), np.full(n, -1)

    def mixed(self) -> np.ndarray:
        return (self.stats > 0).sum(axis=1) > 1


@dataclass(frozen=True)
class Settings:
    size: int
    classes: int
    per_split: int
    seed: int
    cuts: np.ndarray
    factors: np.ndarray = field(init=False)

    def __post_init__(self):
        numbers = np.arange(1, self.size + 1)
        object.__setattr__(self, "factors", numbers[np.gcd(numbers, self.size) == 1])

    def examined(self, tree: int, level: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Per node a factor and a shift: feature f is examined if (factor * f + shift) mod size < per_split.

        Factors share no divisor with the size, so exactly ``per_split`` features meet this.
        """
        rng = np.random.default_rng([self.seed, tree, level])
        return self.factors[rng.integers(0, len(self.factors), nodes)], rng.integers(0, self.size, nodes)

    def features(self, place: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """The features that a node's factor and shift put in these places."""
        back = np.array([pow(a, -1, self.size) for a in factor.tolist()], np.int64)
        return (place - shift) * back % self.size


def times_drawn(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the tree's sample with replacement; it follows from the row's id alone."""
    start = np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)
    x = ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_DRAWN, (x >> np.uint64(11)) / 2.0**53, side="right")


@dataclass
class Block:
    """Some rows with their non-zero values as ranges, numbered from the highest down, by term and by row."""

    ids: np.ndarray
    label: np.ndarray
    by_term: Columns
    by_row: Columns

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, i: int) -> Block:
        kinds = [np.int64, np.int64, np.int64, np.int32, np.uint8, np.int64, np.int32, np.uint8]
        ids, label, *parts = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in zip(PACKED, kinds, strict=True))
        return cls(ids, label, Columns(len(ids), *parts[:3]), Columns(len(parts[0]) - 1, *parts[3:]))


def _packer(s: Settings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = Columns.of(batch.column("features"), s.size)
            terms = np.repeat(np.arange(s.size), np.diff(data.begins))
            ranges = BINS - np.searchsorted(s.cuts, data.values)
            filled = ranges < BINS
            terms, rows, ranges = terms[filled], data.rows[filled], ranges[filled].astype(np.uint8)
            order = np.argsort(rows, kind="stable")
            parts = [
                batch.column("review_id").to_numpy(), batch.column("label").to_numpy().astype(np.int64),
                np.searchsorted(terms, np.arange(s.size + 1)), rows.astype(np.int32), ranges,
                np.searchsorted(rows[order], np.arange(data.n_rows + 1)), terms[order].astype(np.int32), ranges[order],
            ]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], list(PACKED))

    return pack


@dataclass
class Growing:
    """What the tasks of a level need of a tree: its splits so far, level by level, and the nodes to split next."""

    splits: list[tuple[np.ndarray, ...]]
    place: np.ndarray
    wide: np.ndarray

    @classmethod
    def of(cls, levels: list[Level], s: Settings) -> Growing:
        splits = []
        for level, below in zip(levels, levels[1:]):
            at = np.flatnonzero(level.child >= 0)
            lowest = BINS - 1 - np.searchsorted(s.cuts, level.above[at])
            splits.append(tuple(part.astype(np.int32) for part in (level.number[at], level.feature[at], lowest, below.number[level.child[at] + 1])))
        last, mixed = levels[-1], levels[-1].mixed()
        place = np.full(max(int(level.number.max()) for level in levels) + 1, -1)
        place[last.number[mixed]] = np.flatnonzero(mixed)
        # Reading a node's examined terms costs less than reading its rows if it has the larger share of the rows.
        wide = last.stats.sum(axis=1) * s.size > s.per_split * levels[0].stats.sum()
        return cls(splits, place, wide)

    def nodes(self, block: Block, drawn: np.ndarray) -> np.ndarray:
        """Each row's place in the last level, or -1 if it isn't drawn or its node isn't split further."""
        number = np.zeros(len(drawn), np.int32)
        for own, feature, lowest, right in self.splits:
            at, split = block.by_term.entries(feature)
            rows = block.by_term.rows[at]
            moved = (number[rows] == own[split]) & (block.by_term.values[at] <= lowest[split])
            number[rows[moved]] = right[split[moved]]
        return np.where(drawn > 0, self.place[number], -1)


def _summed(cells: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(cells, return_inverse=True)
    return found, np.bincount(place, weights, len(found)).astype(np.int64)


def count_cells(block: Block, tree: int, level: int, growing: Growing, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Count rows per (node, examined feature, value range, class), each packed into one number.

    The place after the last examined feature holds the node's own class counts.
    """
    drawn = times_drawn(block.ids, tree, s.seed)
    node = growing.nodes(block, drawn)
    factor, shift = s.examined(tree, level, len(growing.wide))
    live = np.flatnonzero(node >= 0)
    totals = np.bincount(node[live] * s.classes + block.label[live], drawn[live], len(growing.wide) * s.classes)
    some = np.flatnonzero(totals)
    cells = [(some // s.classes * (s.per_split + 1) + s.per_split) * BINS * s.classes + some % s.classes]
    weights = [totals[some]]

    def add(own: np.ndarray, place: np.ndarray, range_: np.ndarray, rows: np.ndarray) -> None:
        cells.append(((own * (s.per_split + 1) + place) * BINS + range_) * s.classes + block.label[rows])
        weights.append(drawn[rows])

    wide = np.intersect1d(growing.place[growing.place >= 0], np.flatnonzero(growing.wide))
    if len(wide):
        at, own = block.by_term.entries(s.features(np.arange(s.per_split)[:, None], factor[wide], shift[wide]).ravel())
        rows = block.by_term.rows[at]
        hit = np.flatnonzero(node[rows] == wide[own % len(wide)])
        add(wide[own[hit] % len(wide)], own[hit] // len(wide), block.by_term.values[at[hit]], rows[hit])
    few = live[~growing.wide[node[live]]]
    if len(few):
        at, row = block.by_row.entries(few)
        own = node[few]
        place = (factor[own][row] * block.by_row.rows[at] + shift[own][row]).astype(np.uint64)
        place = (place - place // np.uint64(s.size) * np.uint64(s.size)).astype(np.int64)
        hit = np.flatnonzero(place < s.per_split)
        add(own[row[hit]], place[hit], block.by_row.values[at[hit]], few[row[hit]])
    return _summed(np.concatenate(cells), np.concatenate(weights))


def _counter(trees: dict[int, Growing], level: int, shares: int, s: Settings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the cells of the trees whose number has the remainder ``share`` by ``shares``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, share in enumerate(batch.column("share").to_pylist()):
                block = Block.unpack(batch, i)
                for tree, growing in trees.items():
                    if tree % shares == share:
                        found = count_cells(block, tree, level, growing, s)
                        parts = (pa.array([part], pa.list_(pa.int64())) for part in found)
                        yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), *parts], ["tree", "cells", "weights"])

    return count


def best_splits(cells: np.ndarray, weights: np.ndarray, s: Settings) -> tuple[np.ndarray, ...]:
    """(node, place, range, gain, total, right) of every node counted; the place is -1 where no split separates classes better."""
    cells, weights = _summed(cells, weights)
    cut, label = np.divmod(cells, s.classes)
    place = cut // BINS % (s.per_split + 1)
    whole = place == s.per_split
    nodes, own = np.unique(cut[whole] // BINS // (s.per_split + 1), return_inverse=True)
    total = np.zeros((len(nodes), s.classes))
    total[own, label[whole]] = weights[whole]
    place_out, range_out, gain_out, right_out = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.full(len(nodes), -1.0), np.zeros_like(total)
    cuts, row = np.unique(cut[~whole], return_inverse=True)
    if len(cuts):
        counts = np.zeros((len(cuts), s.classes))
        counts[row, label[~whole]] = weights[~whole]
        # Rows above each range's lower end: a running sum within each node and feature.
        right = counts.cumsum(axis=0)
        _, first, group = np.unique(cuts // BINS, return_index=True, return_inverse=True)
        right -= (right - counts)[first][group]
        own = np.searchsorted(nodes, cuts // BINS // (s.per_split + 1))
        left = total[own] - right
        n_left, n_right, n = left.sum(axis=1), right.sum(axis=1), total.sum(axis=1)
        gain = (right**2).sum(axis=1) / n_right + (left**2).sum(axis=1) / np.maximum(n_left, 1) - ((total**2).sum(axis=1) / n)[own]
        gain = np.where(n_left > 0, gain / n[own], -1.0)
        order = np.lexsort((-np.arange(len(cuts)), gain, own))
        best = order[np.append(np.diff(own[order]) > 0, True)]
        best = best[gain[best] > 1e-12]
        at = own[best]
        place_out[at], range_out[at] = cuts[best] // BINS % (s.per_split + 1), cuts[best] % BINS
        gain_out[at], right_out[at] = gain[best], right[best]
    return nodes, place_out, range_out, gain_out, total, right_out


def _splitter(trees: dict[int, list[int]], s: Settings) -> Callable[[pa.Table], pa.Table]:
    """Pick a tree's splits from the counts of all partitions; ``trees`` has each one's level and number of nodes there."""

    def split(table: pa.Table) -> pa.Table:
        tree = table.column("tree")[0].as_py()
        cells, weights = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("cells", "weights"))
        node, place, range_, gain, total, right = best_splits(cells, weights, s)
        factor, shift = (part[node] for part in s.examined(tree, *trees[tree]))
        feature = np.where(place >= 0, s.features(place, factor, shift), -1)
        above = s.cuts[np.where(place >= 0, BINS - range_ - 1, 0)]
        columns = [node, feature, above, gain, total.ravel(), right.ravel()]
        kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 4]
        arrays = [pa.array([tree], pa.int32()), *(pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds, strict=True))]
        return pa.Table.from_arrays(arrays, ["tree", "node", "feature", "above", "gain", "total", "right"])

    return split


def value_cuts(rows: DataFrame) -> np.ndarray:
    """Zero and up to ``BINS - 2`` values that cut the non-zero values into ranges of about equal counts."""
    values = vector_entries(rows, "features", []).where("value > 0").groupBy(F.round(F.log("value"), 2).alias("v")).count().orderBy("v").toPandas()
    if values.empty:
        return np.zeros(1)
    shares = values["count"].cumsum() / values["count"].sum()
    at = np.searchsorted(shares, np.arange(1, BINS - 1) / (BINS - 1))
    return np.concatenate([[0.0], np.unique(np.exp(values["v"].to_numpy()[at]))])


def grow_trees(packed: DataFrame, numbers: range, depth: int, s: Settings) -> dict[int, list[Level]]:
    """Grow the trees with these numbers on packed rows, one job for each level."""
    shares = max(1, min(LEVEL_TASKS // max(1, packed.rdd.getNumPartitions()), -(-len(numbers) // TREES_PER_TASK)))
    rows = reduce(DataFrame.union, [packed.withColumn("share", F.lit(i)) for i in range(shares)])
    # The root's counts are not known before the first job; it is open.
    trees = {t: [Level(np.ones((1, s.classes)), np.zeros(1, np.int64))] for t in numbers}
    growing = dict(trees)
    for level in range(depth):
        growing = {t: levels for t, levels in growing.items() if len(levels) == level + 1 and levels[-1].mixed().any()}
        if not growing:
            break
        sizes = {t: [level, len(levels[-1].stats)] for t, levels in growing.items()}
        counts = rows.mapInArrow(_counter({t: Growing.of(levels, s) for t, levels in growing.items()}, level, shares, s), CELLS)
        for r in counts.groupBy("tree").applyInArrow(_splitter(sizes, s), SPLITS).toArrow().to_batches():
            for i in range(r.num_rows):
                tree, node, feature, above, gain, total, right = (c[i].as_py() if k == 0 else c[i].values.to_numpy() for k, c in enumerate(r.columns))
                last = growing[tree][-1]
                total, right = total.reshape(-1, s.classes), right.reshape(-1, s.classes)
                last.stats[node] = total
                found = feature >= 0
                node = node[found]
                last.feature[node], last.above[node], last.gain[node] = feature[found], above[found], gain[found]
                last.child[node] = 2 * np.arange(len(node))
                if len(node):
                    sides = np.stack([total[found] - right[found], right[found]], axis=1)
                    new = max(int(one.number.max()) for one in growing[tree]) + 1 + np.arange(len(node))
                    growing[tree].append(Level(sides.reshape(-1, s.classes), np.stack([last.number[node], new], axis=1).ravel()))
    return trees


def node_table(trees: dict[int, list[Level]]) -> pa.Table:
    """The nodes of some trees as Spark saves them, numbered from each root down."""
    parts = []
    for tree, levels in trees.items():
        begins = np.cumsum([0, *(len(level.stats) for level in levels)])
        stats, feature, above, gain = (np.concatenate([getattr(level, name) for level in levels]) for name in ("stats", "feature", "above", "gain"))
        left = np.concatenate([np.where(level.child >= 0, below + level.child, -1) for below, level in zip(begins[1:], levels)])
        parts.append((np.full(len(left), tree), np.arange(len(left)), stats, feature, above, gain, left))
    tree, number, stats, feature, above, gain, left = (np.concatenate(part) for part in zip(*parts))
    n, split = stats.sum(axis=1), left >= 0

    def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))

    def struct(**columns) -> pa.Array:
        return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    cut = struct(featureIndex=feature.astype(np.int32), leftCategoriesOrThreshold=lists(above[split], split), numCategories=np.full(len(left), -1, np.int32))
    nodes = struct(
        id=number.astype(np.int32), prediction=stats.argmax(axis=1).astype(float), impurity=1 - ((stats / np.maximum(n, 1)[:, None]) ** 2).sum(axis=1),
        impurityStats=lists(stats.ravel(), np.full(len(left), stats.shape[1])), rawCount=np.maximum(n, 1).astype(np.int64), gain=gain,
        leftChild=left.astype(np.int32), rightChild=np.where(split, left + 1, -1).astype(np.int32), split=cut,
    )
    return pa.table({"treeID": pa.array(tree, pa.int32()), "nodeData": nodes})


class SparseForestClassifier(Estimator):
    """A Gini forest for rows with an id and non-negative sparse features; every tree draws its rows with replacement."""

    def __init__(self, num_trees: int = 200, features_per_split: int = 250, max_depth: int = 30, seed: int = 42):
        super().__init__()
        self.num_trees, self.features_per_split, self.max_depth, self.seed = num_trees, features_per_split, max_depth, seed

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return next(self.fit_sizes(dataset, [self.num_trees]))

    def fit_sizes(self, dataset: DataFrame, sizes: Sequence[int]) -> Iterator[RandomForestClassificationModel]:
        """Forests of these numbers of trees, smallest first, each equal to one fitted alone.

        A tree follows from its number and the rows, so a larger forest begins with the trees of the smaller one.
        """
        spark = dataset.sparkSession
        ship_package(spark)
        rows = dataset.select("review_id", "label", "features")
        size = F.unwrap_udt("features")["size"]
        found = rows.agg(F.max(size).alias("size"), F.max("label").alias("label")).first()
        if found["label"] is None:
            raise ValueError("there are no training rows")
        classes = max(2, int(found["label"]) + 1)
        s = Settings(found["size"], classes, min(self.features_per_split, found["size"]), self.seed, value_cuts(rows))
        packed = persist(rows.mapInArrow(_packer(s), ", ".join(f"{name} binary" for name in PACKED)))
        done, earlier = 0, None
        try:
            for num_trees in sorted(sizes):
                path = output_dir(spark, "forest")
                if earlier:
                    spark.read.parquet(f"{earlier}/data").write.parquet(f"{path}/data")
                for first in range(done, num_trees, TREES_AT_ONCE):
                    trees = grow_trees(packed, range(first, min(num_trees, first + TREES_AT_ONCE)), self.max_depth, s)
                    spark.createDataFrame(node_table(trees), NODES).write.mode("append").parquet(f"{path}/data")
                self._write_settings(spark, path, s, num_trees)
                done, earlier = num_trees, path
                yield RandomForestClassificationModel.load(path)
        finally:
            packed.unpersist()

    def _write_settings(self, spark, path: str, s: Settings, num_trees: int) -> None:
        def settings(kind: str, uid: str, params: dict, **more) -> str:
            common = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
            common["paramMap"] = {"impurity": "gini", "maxDepth": self.max_depth, "seed": self.seed, **params}
            return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}ClassificationModel", "uid": uid, **common, **more})

        trees = [(t, settings("DecisionTree", f"{self.uid}_{t}", {}, numFeatures=s.size, numClasses=s.classes), 1.0) for t in range(num_trees)]
        spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        forest = settings("RandomForest", self.uid, {"numTrees": num_trees}, numFeatures=s.size, numClasses=s.classes, numTrees=num_trees)
        spark.createDataFrame([(forest,)], "value string").coalesce(1).write.text(f"{path}/metadata")
