"""Confidence intervals for stored runs, from counts instead of rows.

Accuracy and weighted F1 depend on a run's confusion cells alone. Drawing
its reviews with replacement therefore gives the same scores as one
multinomial draw over the cells, so thousands of resamples cost nothing per
review. The gap between two runs works likewise on the counts of reviews
that both, one or neither of them got right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators import metrics
from reviewlab.session import ship_package

RESAMPLES = 10_000
INTERVAL_SCHEMA = (
    "run_id bigint, n_test bigint, accuracy double, accuracy_low double, accuracy_high double, weighted_f1 double, "
    "f1_low double, f1_high double, best_run_id bigint, gap double, gap_low double, gap_high double"
)


def best_runs(scores: DataFrame) -> DataFrame:
    """Add ``best_run_id`` and ``best_accuracy``: the most accurate run with as many classes, ties by smaller id."""
    order = Window.partitionBy("num_classes").orderBy(F.desc("accuracy"), "run_id")
    return scores.withColumns(
        {"best_run_id": F.first("run_id").over(order), "best_accuracy": F.first("accuracy").over(order)}
    )


def paired_counts(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, reviews by (right here, right in the best run); null where only one of the two scored them.

    ``scored`` has each review once per run. Reviews of the best run that the
    other run lacks follow from the totals, so no outer join is needed.
    """
    right = scored.select("run_id", "review_id", (F.col("label") == F.col("prediction")).alias("hit"))
    best_ids = runs.select(F.col("best_run_id").alias("run_id")).distinct()
    best = right.join(best_ids, "run_id", "left_semi").select(
        F.col("run_id").alias("best_run_id"), "review_id", F.col("hit").alias("best_hit")
    )
    mine = right.join(runs.select("run_id", "best_run_id"), "run_id").where("run_id != best_run_id")
    both = mine.join(best, ["best_run_id", "review_id"], "left")
    seen = both.groupBy("run_id", "best_run_id", "hit", "best_hit").agg(F.count("*").alias("n"))
    shared = seen.where("best_hit is not null").groupBy("run_id", "best_hit").agg(F.sum("n").alias("shared"))
    totals = best.groupBy("best_run_id", "best_hit").agg(F.count("*").alias("total"))
    only_best = (
        runs.select("run_id", "best_run_id").where("run_id != best_run_id").join(totals, "best_run_id")
        .join(shared, ["run_id", "best_hit"], "left")
        .select("run_id", F.lit(None).cast("boolean").alias("hit"), "best_hit",
                (F.col("total") - F.coalesce("shared", F.lit(0))).alias("n"))
    )
    return seen.select("run_id", "hit", "best_hit", "n").union(only_best).where("n > 0")


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(np.broadcast(part, whole).shape), where=whole > 0)


def weighted_f1(cells: np.ndarray) -> np.ndarray:
    """Weighted F1 of confusion matrices ``(..., true class, predicted class)``."""
    support, predicted = cells.sum(-1), cells.sum(-2)
    hits = np.diagonal(cells, axis1=-2, axis2=-1)
    f1 = _ratio(2.0 * hits, (support + predicted).astype(float))
    return _ratio((support * f1).sum(-1), support.sum(-1).astype(float))


def _ends(values: np.ndarray) -> tuple[float, float]:
    low, high = np.quantile(values, [0.025, 0.975])
    return float(low), float(high)


def _resample(n: np.ndarray, resamples: int, rng: np.random.Generator) -> np.ndarray:
    return rng.multinomial(int(n.sum()), n / n.sum(), size=resamples)


def run_intervals(run: pd.Series, resamples: int = RESAMPLES, seed: int = 0) -> tuple:
    """One row of :data:`INTERVAL_SCHEMA` for a run with its ``cells`` and ``pairs``."""
    rng = np.random.default_rng([seed, int(run.run_id) & (2**63 - 1)])
    classes = int(run.num_classes)
    table = np.zeros((classes, classes), dtype=np.int64)
    for cell in run.cells:
        table[int(cell["label"]), int(cell["prediction"])] = cell["n"]
    if table.sum() == 0:
        return (run.run_id, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, run.best_run_id, run.best_accuracy, 0.0, 0.0)
    drawn = _resample(table.ravel(), resamples, rng).reshape(-1, classes, classes)
    accuracy = _ends(np.trace(drawn, axis1=1, axis2=2) / table.sum())
    f1 = _ends(weighted_f1(drawn))
    gap = (0.0, 0.0)
    if run.run_id != run.best_run_id:
        # Sorted, so that a rerun draws the same numbers for the same counts.
        pairs = sorted((str(p["hit"]), str(p["best_hit"]), p["n"]) for p in run.pairs)
        drawn = _resample(np.array([p[2] for p in pairs]), resamples, rng)

        def share(side: int) -> np.ndarray:
            right, scored = (drawn[:, [p[side] in kinds for p in pairs]].sum(1) for kinds in (("True",), ("True", "False")))
            return _ratio(right, scored.astype(float))

        gap = _ends(share(1) - share(0))
    return (run.run_id, int(table.sum()), run.accuracy, *accuracy, run.weighted_f1, *f1,
            run.best_run_id, run.best_accuracy - run.accuracy, *gap)


def compare_runs(scored: DataFrame, runs: DataFrame, resamples: int = RESAMPLES, seed: int = 0) -> DataFrame:
    """95 % intervals of every run's accuracy and weighted F1, and of its distance to the best run.

    ``scored`` has ``run_id, review_id, label, prediction``, each review once
    per run; ``runs`` has ``run_id, num_classes``. Runs without rows are left
    out. The same rows always give the same intervals.
    """
    ship_package()
    present = runs.join(scored.select("run_id").distinct(), "run_id", "left_semi").select("run_id", "num_classes")
    cells = metrics.confusion_matrix(scored, metrics.class_grid(present, ["run_id"]), ["run_id"])
    scores = metrics.run_scores(metrics.class_scores(cells, ["run_id"]), ["run_id"])
    ranked = best_runs(scores.join(present, "run_id"))
    # At most classes x classes cells and eight pair counts a run.
    cell_lists = cells.groupBy("run_id").agg(F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
    pairs = paired_counts(scored, ranked).groupBy("run_id").agg(F.collect_list(F.struct("hit", "best_hit", "n")).alias("pairs"))
    summary = ranked.join(cell_lists, "run_id").join(pairs, "run_id", "left")

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in INTERVAL_SCHEMA.split(", ")]
        for batch in batches:
            yield pd.DataFrame([run_intervals(run, resamples, seed) for run in batch.itertuples()], columns=names)

    return summary.mapInPandas(intervals, INTERVAL_SCHEMA)
