"""Classification metrics as DataFrames, all derived from one confusion table.

Predictions are counted once per (group, label, prediction) cell; the
group columns (``by``) hold run identifiers, so any number of runs is
evaluated in the same pass. Everything after the first aggregation works
on runs x classes x classes rows. Undefined ratios (a class with no true
or no predicted rows) are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def class_grid(groups: DataFrame, by: Sequence[str], num_classes_col: str = "num_classes") -> DataFrame:
    """Every (label, prediction) pair of classes 0..k-1 for each group row of ``groups``."""
    classes = F.transform(F.sequence(F.lit(0), F.col(num_classes_col) - 1), lambda c: c.cast("double"))
    return (
        groups.select(*by, F.explode(classes).alias("label"), F.col(num_classes_col))
        .select(*by, "label", F.explode(classes).alias("prediction"))
    )


def fixed_class_grid(spark: SparkSession, num_classes: int) -> DataFrame:
    """The (label, prediction) grid of one run with ``num_classes`` classes."""
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType())])
    rows = [(float(a), float(b)) for a in range(num_classes) for b in range(num_classes)]
    return spark.createDataFrame(rows, schema)


def confusion_matrix(predictions: DataFrame, grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, true class, predicted class), empty cells included as 0."""
    keys = [*by, "label", "prediction"]
    counts = predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return grid.select(*keys).join(counts, keys, "left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def normalized_confusion(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each cell over its true class's total; 0 when the class has no rows."""
    totals = cells.groupBy(*by, "label").agg(F.sum("n").alias("_support"))
    return cells.join(totals, [*by, "label"]).select(
        *by, "label", "prediction", "n", _ratio(F.col("n"), F.col("_support")).alias("share")
    )


def class_scores(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: ``tp, support, predicted, precision, recall, f1``.

    Support counts true rows of the class, ``predicted`` rows predicted as it.
    """
    truth = cells.groupBy(*by, "label").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))).alias("tp"),
    )
    predicted = cells.groupBy(*by, F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    joined = truth.join(predicted, [*by, "label"])
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    scored = joined.select(
        *by,
        "label",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        p.alias("precision"),
        r.alias("recall"),
    )
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return scored.withColumn("f1", f1)


def run_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows ``n``, ``accuracy``, ``macro_f1`` (plain mean) and ``weighted_f1`` (by support)."""
    n = F.sum("support")
    return scores.groupBy(*by).agg(
        n.cast("bigint").alias("n"),
        _ratio(F.sum("tp"), n).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("support") * F.col("f1")), n).alias("weighted_f1"),
    )


def evaluate(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support beside the group's accuracy and F1 averages.

    The group totals are window aggregates over the class rows of each
    group, which are only as many as the classes.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    n = F.sum("support").over(group)
    return scores.select(
        *scores.columns,
        _ratio(F.sum("tp").over(group), n).alias("accuracy"),
        F.avg("f1").over(group).alias("macro_f1"),
        _ratio(F.sum(F.col("support") * F.col("f1")).over(group), n).alias("weighted_f1"),
    )


def classification_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Class rows (row = class value as text) plus 'accuracy', 'macro avg' and 'weighted avg'."""
    classes = scores.select(
        *by,
        F.format_string("%.1f", F.col("label")).alias("row"),
        "precision",
        "recall",
        "f1",
        "support",
    )
    n = F.sum("support")
    accuracy = scores.groupBy(*by).agg(
        F.lit("accuracy").alias("row"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        _ratio(F.sum("tp"), n).alias("f1"),
        n.cast("bigint").alias("support"),
    )
    macro = scores.groupBy(*by).agg(
        F.lit("macro avg").alias("row"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        n.cast("bigint").alias("support"),
    )
    weighted = scores.groupBy(*by).agg(
        F.lit("weighted avg").alias("row"),
        _ratio(F.sum(F.col("support") * F.col("precision")), n).alias("precision"),
        _ratio(F.sum(F.col("support") * F.col("recall")), n).alias("recall"),
        _ratio(F.sum(F.col("support") * F.col("f1")), n).alias("f1"),
        n.cast("bigint").alias("support"),
    )
    return classes.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def once_per_scored_review(scored: DataFrame) -> DataFrame:
    """Scored rows once per (run, review): a rewritten batch repeats rows exactly."""
    return scored.dropDuplicates(["run_id", "review_id"])
