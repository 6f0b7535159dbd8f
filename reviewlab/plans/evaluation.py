"""Evaluation jobs over stored model runs: scored_reviews joined to model_runs.

Each run is evaluated on its own with its classes 0..num_classes-1. Exact
repeats of scored rows (a batch rewritten after a restart) count once. The
only pass over the large table is one aggregation into confusion cells;
all metrics follow from those runs x classes x classes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import bootstrap, metrics
from reviewlab.session import output_dir
from reviewlab.sources.results import append_new
from reviewlab.sources.tables import model_runs, read_table, scored_reviews

BY = ["run_id"]


def stored_run_cells(spark: SparkSession, base: str) -> DataFrame:
    """Confusion cells of every run present in scored_reviews."""
    scored = metrics.once_per_scored_review(scored_reviews(spark, base))
    runs = scored.select("run_id").distinct().join(model_runs(spark, base).select("run_id", "num_classes"), "run_id")
    return metrics.confusion_matrix(scored, metrics.class_grid(runs, BY), BY)


def stored_run_scores(spark: SparkSession, base: str) -> DataFrame:
    return metrics.class_scores(stored_run_cells(spark, base), BY)


def confusion_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return stored_run_cells(spark, base)


def confusion_matrix_normalized_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.normalized_confusion(stored_run_cells(spark, base), BY)


def accuracy_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.run_scores(stored_run_scores(spark, base), BY).select("run_id", "n", "accuracy")


def weighted_f1_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.run_scores(stored_run_scores(spark, base), BY).select("run_id", "weighted_f1")


def per_class_recall_job(spark: SparkSession, base: str) -> DataFrame:
    return stored_run_scores(spark, base).select("run_id", "label", "tp", "support", "recall")


def precision_recall_fscore_job(spark: SparkSession, base: str) -> DataFrame:
    return stored_run_scores(spark, base).select("run_id", "label", "precision", "recall", "f1", "support")


def classification_report_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_report(stored_run_scores(spark, base), BY)


def evaluate_stored_runs_job(spark: SparkSession, base: str) -> DataFrame:
    scores = metrics.evaluate(stored_run_scores(spark, base), BY)
    return scores.select(
        "run_id", "label", "precision", "recall", "f1", "support", "accuracy", "macro_f1", "weighted_f1"
    )


def run_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """One report row per stored run and class, with the run's settings."""
    scores = metrics.evaluate(stored_run_scores(spark, base), BY)
    settings = model_runs(spark, base).select("run_id", "model", "params", "num_classes")
    return scores.join(settings, "run_id").select(
        "run_id",
        "model",
        "params",
        F.col("num_classes").cast("int").alias("num_classes"),
        "label",
        "recall",
        "weighted_f1",
        F.col("support").alias("n_test"),
    )


def append_run_report_job(spark: SparkSession, base: str, results_path: str | None = None) -> DataFrame:
    """Append every stored run's report rows to the results table and return the table.

    Runs already in the table are skipped, so a rerun after a stop adds no copies.
    """
    path = results_path or output_dir(spark, "run-reports", base)
    return append_new(run_report_rows(spark, base), path, ["run_id"])


# Reference SQL: confusion cells and per-class scores of every stored run.
STORED_RUN_SCORES_CTE = """
s AS (SELECT DISTINCT run_id, review_id, label, prediction FROM scored_reviews),
runs AS (SELECT run_id, num_classes FROM model_runs WHERE run_id IN (SELECT run_id FROM s)),
cls AS (SELECT run_id, CAST(unnest(range(num_classes)) AS DOUBLE) AS c FROM runs),
grid AS (SELECT a.run_id, a.c AS label, b.c AS prediction FROM cls a JOIN cls b ON a.run_id = b.run_id),
cells AS (SELECT g.run_id, g.label, g.prediction, CAST(count(s.review_id) AS BIGINT) AS n
          FROM grid g LEFT JOIN s ON s.run_id = g.run_id AND s.label = g.label AND s.prediction = g.prediction
          GROUP BY g.run_id, g.label, g.prediction),
truth AS (SELECT run_id, label, sum(n) AS support,
                 sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
          FROM cells GROUP BY run_id, label),
pred AS (SELECT run_id, prediction AS label, sum(n) AS predicted FROM cells GROUP BY run_id, prediction),
pr AS (SELECT t.run_id, t.label, CAST(t.tp AS BIGINT) AS tp, CAST(t.support AS BIGINT) AS support,
              CASE WHEN p.predicted > 0 THEN t.tp / p.predicted ELSE 0 END AS precision,
              CASE WHEN t.support > 0 THEN t.tp / t.support ELSE 0 END AS recall
       FROM truth t JOIN pred p ON t.run_id = p.run_id AND t.label = p.label),
sc AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
       FROM pr),
tot AS (SELECT run_id, CAST(sum(support) AS BIGINT) AS n,
               CASE WHEN sum(support) > 0 THEN sum(tp) / sum(support) ELSE 0 END AS accuracy,
               avg(f1) AS macro_f1,
               CASE WHEN sum(support) > 0 THEN sum(support * f1) / sum(support) ELSE 0 END AS weighted_f1
        FROM sc GROUP BY run_id)
"""

CONFUSION_MATRIX_SQL = f"WITH {STORED_RUN_SCORES_CTE} SELECT run_id, label, prediction, n FROM cells"

CONFUSION_MATRIX_NORMALIZED_SQL = f"""
WITH {STORED_RUN_SCORES_CTE}
SELECT c.run_id, c.label, c.prediction, c.n,
       CASE WHEN t.support > 0 THEN c.n / t.support ELSE 0 END AS share
FROM cells c JOIN truth t ON c.run_id = t.run_id AND c.label = t.label
"""

ACCURACY_SQL = f"WITH {STORED_RUN_SCORES_CTE} SELECT run_id, n, accuracy FROM tot"

WEIGHTED_F1_SQL = f"WITH {STORED_RUN_SCORES_CTE} SELECT run_id, weighted_f1 FROM tot"

PER_CLASS_RECALL_SQL = f"WITH {STORED_RUN_SCORES_CTE} SELECT run_id, label, tp, support, recall FROM sc"

PRECISION_RECALL_FSCORE_SQL = (
    f"WITH {STORED_RUN_SCORES_CTE} SELECT run_id, label, precision, recall, f1, support FROM sc"
)

EVALUATE_STORED_RUNS_SQL = f"""
WITH {STORED_RUN_SCORES_CTE}
SELECT sc.run_id, label, precision, recall, f1, support, accuracy, macro_f1, weighted_f1
FROM sc JOIN tot ON sc.run_id = tot.run_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {STORED_RUN_SCORES_CTE}
SELECT run_id, printf('%.1f', label) AS "row", precision, recall, f1, support FROM sc
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n FROM tot
UNION ALL SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
          FROM sc GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg',
                 sum(support * precision) / sum(support), sum(support * recall) / sum(support),
                 sum(support * f1) / sum(support), CAST(sum(support) AS BIGINT)
          FROM sc GROUP BY run_id
"""

APPEND_RUN_REPORT_SQL = f"""
WITH {STORED_RUN_SCORES_CTE}
SELECT sc.run_id, m.model, m.params, CAST(m.num_classes AS INTEGER) AS num_classes, sc.label, sc.recall,
       tot.weighted_f1, sc.support AS n_test
FROM sc JOIN tot ON sc.run_id = tot.run_id JOIN model_runs m ON m.run_id = sc.run_id
"""

SQL_CASES = {
    "confusion_matrix": (confusion_matrix_job, CONFUSION_MATRIX_SQL),
    "confusion_matrix_normalized": (confusion_matrix_normalized_job, CONFUSION_MATRIX_NORMALIZED_SQL),
    "accuracy": (accuracy_job, ACCURACY_SQL),
    "weighted_f1": (weighted_f1_job, WEIGHTED_F1_SQL),
    "per_class_recall": (per_class_recall_job, PER_CLASS_RECALL_SQL),
    "precision_recall_fscore": (precision_recall_fscore_job, PRECISION_RECALL_FSCORE_SQL),
    "evaluate_stored_runs": (evaluate_stored_runs_job, EVALUATE_STORED_RUNS_SQL),
    "classification_report": (classification_report_job, CLASSIFICATION_REPORT_SQL),
    "append_run_report": (append_run_report_job, APPEND_RUN_REPORT_SQL),
}


def probability_calibration_job(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Reliability of stored class probabilities: per run and confidence bin, rows, mean confidence, accuracy.

    Confidence is the probability of the predicted class (the largest one);
    bin b holds confidences in [b / bins, (b + 1) / bins), the last bin
    closed. Rows without probabilities (one-vs-rest boosting) are left out.
    A well calibrated run has accuracy close to mean confidence in every bin.
    """
    scored = read_table(spark, base, "scored_reviews", ["run_id", "review_id", "label", "prediction", "probability"])
    rows = metrics.once_per_scored_review(scored).where(F.col("probability").isNotNull())
    confidence = F.array_max("probability")
    binned = rows.select(
        "run_id",
        F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        confidence.alias("confidence"),
        (F.col("label") == F.col("prediction")).cast("double").alias("correct"),
    )
    return binned.groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("correct").alias("accuracy"),
    )


PROBABILITY_CALIBRATION_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, review_id) run_id, review_id, label, prediction, probability
           FROM scored_reviews WHERE probability IS NOT NULL),
b AS (SELECT run_id, CAST(least(floor(list_max(probability) * 10), 9) AS INTEGER) AS bin,
             list_max(probability) AS confidence, CAST(label = prediction AS DOUBLE) AS correct FROM s)
SELECT run_id, bin, count(*) AS n, avg(confidence) AS mean_confidence, avg(correct) AS accuracy
FROM b GROUP BY run_id, bin
"""

SQL_CASES["probability_calibration"] = (probability_calibration_job, PROBABILITY_CALIBRATION_SQL)


def compare_stored_runs_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether one stored run is really better than another: intervals of its scores and of its gap to the best run."""
    scored = metrics.once_per_scored_review(scored_reviews(spark, base))
    return bootstrap.compare_runs(scored, model_runs(spark, base))
