"""Choosing a model: regularisation, amount of data, newer reviews, and one model per category.

All jobs use the reviews, labels, features and logistic regression of the
standard three-class run. Balancing and splitting look at ids and labels only;
texts are fetched for the chosen reviews.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.keys import random_key, uniform
from reviewlab.functions.labels import is_valid_rating
from reviewlab.operators import metrics, models, sampling
from reviewlab.operators.prepare import with_class_label
from reviewlab.plans.cluster import LIVE_RUN_PARAMS, ClusterRun, balanced_split
from reviewlab.plans.common import labelled_reviews
from reviewlab.session import output_dir, persist
from reviewlab.sources.results import promote, read_if_exists
from reviewlab.sources.tables import product_reviews

log = logging.getLogger(__name__)

CLASSES = {0.0: "negative", 1.0: "neutral", 2.0: "positive"}
RUN = ClusterRun()


def with_texts(spark: SparkSession, base: str, chosen: DataFrame) -> DataFrame:
    """Add the texts of the chosen reviews, each once."""
    texts = product_reviews(spark, base, ["review_id", "reviewText"])
    return texts.join(chosen, "review_id").dropDuplicates(["review_id"])


def cleaned_with(spark: SparkSession, base: str, column: str) -> DataFrame:
    """Id and label of the cleaned reviews, with ``column`` of the review that gives each its id."""
    raw = product_reviews(spark, base, ["review_id", "overall", "reviewText", column])
    valid = raw.where(is_valid_rating("overall") & F.col("reviewText").isNotNull())
    first = valid.groupBy("overall", "reviewText").agg(F.min(F.struct("review_id", column)).alias("first"))
    return with_class_label(first.select("first.*", "overall"), 3).drop("overall")


def token_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with hashed token counts in place of their texts, for fits and scores that pass over them again and again."""
    tokenizer, counter, *_ = models.hashed_tfidf_stages(RUN.num_features, RUN.min_df)
    return counter.transform(tokenizer.transform(rows)).drop("reviewText", "tokens")


def fit(train: DataFrame, params: dict = LIVE_RUN_PARAMS) -> PipelineModel:
    """Features and logistic regression, fitted on ``train`` alone: on its texts, or on their :func:`token_counts`."""
    stages = models.hashed_tfidf_stages(RUN.num_features, RUN.min_df)
    if "reviewText" not in train.columns:
        stages = stages[2:]
    return models.feature_pipeline([*stages, models.make_classifier("logistic_regression", params)]).fit(train)


def judge(predictions: DataFrame) -> list:
    """Per class recall and support, each row with the accuracy and weighted F1 of all of them."""
    cells = metrics.confusion_matrix(predictions, metrics.fixed_class_grid(predictions.sparkSession, 3))
    return metrics.evaluate(metrics.class_scores(cells)).orderBy("label").collect()


def three_class_split(spark: SparkSession, base: str) -> DataFrame:
    """The balanced reviews of the standard run without a row cap, marked 'train' or 'test'."""
    labelled = persist(labelled_reviews(spark, base, 3).select("review_id", "label"))
    return persist(with_texts(spark, base, balanced_split(labelled, RUN)))


def learning_curve_run_job(spark: SparkSession, base: str, fractions: Sequence[float] = (0.01, 0.03, 0.1, 0.3, 1.0)) -> DataFrame:
    """Scores of the standard run when it learns from growing shares of its training reviews.

    Draws are the first rows of one random order, so each lies within the
    larger ones. All are scored on the same test reviews. The texts of a draw
    are tokenised once, which counts towards its seconds.
    """
    split = three_class_split(spark, base)
    train, test = split.where("split = 'train'"), persist(token_counts(split.where("split = 'test'")))
    n_all, n_test, rows = train.count(), test.count(), []
    for fraction in fractions:
        # Decimal digits decide how many rows a fraction asks for, not its binary rounding.
        wanted = -(-round(fraction * 10**9) * n_all // 10**9)
        draw = persist(sampling.limit_rows(train, wanted, RUN.seed))
        present = {r["label"] for r in draw.select("label").distinct().collect()}
        if not present:
            rows.append((float(fraction), 0, n_test, None, None, None))
            continue
        started = time.perf_counter()
        counts = persist(token_counts(draw))
        model = fit(counts)
        seconds = time.perf_counter() - started
        classifier = model.stages[-1]
        if 1 < len(present) < classifier.numClasses:
            # A class that the draw lacks can't win against the others.
            classifier.setThresholds([1.0 if float(c) in present else 1e300 for c in range(classifier.numClasses)])
        scores = judge(model.transform(test))[0]
        rows.append((float(fraction), wanted, n_test, scores["accuracy"], scores["weighted_f1"], seconds))
        counts.unpersist()
        draw.unpersist()
    schema = "fraction double, n_train bigint, n_test bigint, accuracy double, weighted_f1 double, fit_seconds double"
    return spark.createDataFrame(rows, schema)


def tune_logistic_regression_job(
    spark: SparkSession, base: str, reg_params: Sequence[float] = (0.01, 0.1, 0.3, 1.0), elastic_nets: Sequence[float] = (0.0, 0.5),
    folds: int = 3, parallelism: int = 4, out: str | None = None,
) -> DataFrame:
    """Cross-validated scores per regularisation, and the test accuracy of the best one, refitted on all training rows.

    Features are fitted once per fold and shared by the settings. Each
    finished fit is recorded under ``out``, so a restarted job only fits what
    is missing; other training rows start a new record. The refitted model,
    features included, is saved under ``out`` too.
    """
    out = out or output_dir(spark, "regularisation", base)
    split = three_class_split(spark, base)
    train = split.where("split = 'train'").withColumn("fold", F.floor(uniform(RUN.seed, "fold", "review_id") * folds).cast("int"))
    rows_key = F.xxhash64("review_id", "label", "fold", "reviewText").cast("decimal(38,0)")
    sample = "-".join(map(str, train.agg(F.count("*"), F.sum(rows_key)).first()))
    record, schema = f"{out}/fits", "sample string, fold int, reg_param double, elastic_net double, weighted_f1 double"

    def finished() -> dict:
        table = read_if_exists(spark, record)
        rows = [] if table is None else table.where(F.col("sample") == sample).collect()
        return {(r["fold"], r["reg_param"], r["elastic_net"]): r["weighted_f1"] for r in rows}

    done, settings = finished(), list(product(map(float, reg_params), map(float, elastic_nets)))
    for fold in range(folds):
        missing = [s for s in settings if (fold, *s) not in done]
        if not missing:
            continue
        features = models.feature_pipeline(models.hashed_tfidf_stages(RUN.num_features, RUN.min_df)).fit(train.where(F.col("fold") != fold))
        ready = persist(features.transform(train).select("label", "features", "fold"))

        def score(setting: tuple[float, float], fold: int = fold, ready: DataFrame = ready) -> tuple:
            params = LIVE_RUN_PARAMS | {"regParam": setting[0], "elasticNetParam": setting[1]}
            model = LogisticRegression(**params).fit(ready.where(F.col("fold") != fold))
            return sample, fold, *setting, judge(model.transform(ready.where(F.col("fold") == fold)))[0]["weighted_f1"]

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for row in pool.map(score, missing):
                spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(record)
        ready.unpersist()
    done = finished()
    f1s = {s: [done[fold, *s] for fold in range(folds)] for s in settings}
    best = max(settings, key=lambda s: (sum(f1s[s]) / folds, s[0], -s[1]))
    model = fit(train, LIVE_RUN_PARAMS | {"regParam": best[0], "elasticNetParam": best[1]})
    model.write().save(f"{out}/model-{time.time_ns()}")
    accuracy = judge(model.transform(split.where("split = 'test'")))[0]["accuracy"]
    rows = [(*s, sum(f1s[s]) / folds, min(f1s[s]), max(f1s[s]), s == best, accuracy if s == best else None) for s in settings]
    columns = "mean_f1 double, min_f1 double, max_f1 double, chosen boolean, test_accuracy double"
    return spark.createDataFrame(rows, f"reg_param double, elastic_net double, {columns}")


def _midnight(day: str) -> float:
    return datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp()


def retrain_and_promote_job(
    spark: SparkSession, base: str, old_cutoff: str = "2017-01-01", new_cutoff: str = "2018-01-01", out: str | None = None
) -> DataFrame:
    """Compare a model trained before ``old_cutoff`` with one trained before ``new_cutoff`` on what arrived since.

    The better one by mean recall becomes the current model under ``out``, in
    one step at the very end, so a run that fails leaves the current one in
    place (:func:`reviewlab.sources.results.current_model`). Raises ValueError
    if a class is missing from the training reviews.
    """
    out = out or output_dir(spark, "three-class-models", base)
    arrived = persist(cleaned_with(spark, base, "ingested_at").withColumn("at", F.col("ingested_at").cast("double")).drop("ingested_at"))
    test = persist(with_texts(spark, base, arrived.where(F.col("at") >= _midnight(new_cutoff))))
    found = {}
    for name, cutoff in (("champion", old_cutoff), ("challenger", new_cutoff)):
        chosen = persist(sampling.balance_classes(arrived.where(F.col("at") < _midnight(cutoff)), 1.0, RUN.seed))
        sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
        lacking = [text for label, text in CLASSES.items() if label not in sizes]
        if lacking:
            raise ValueError(f"no {' or '.join(lacking)} reviews to train the {name} on before {cutoff}")
        path = f"{out}/{name}-{time.time_ns()}"
        fit(persist(with_texts(spark, base, chosen))).write().save(path)
        scores = judge(PipelineModel.load(path).transform(test))
        recalls = [r["recall"] for r in scores if r["support"]]
        found[name] = path, sizes, scores, sum(recalls) / len(recalls) if recalls else None
    promoted = "challenger" if (found["challenger"][3] or 0) > (found["champion"][3] or 0) else "champion"
    promote(spark, out, found[promoted][0])
    rows = [
        (name, r["label"], sizes[r["label"]], r["support"], r["recall"] if r["support"] else None, mean, name == promoted)
        for name, (_, sizes, scores, mean) in found.items() for r in scores
    ]
    columns = "model string, label double, n_train bigint, n_test bigint, recall double, mean_recall double, promoted boolean"
    return spark.createDataFrame(rows, columns)


def per_category_run_job(spark: SparkSession, base: str, parallelism: int = 4, out: str | None = None) -> DataFrame:
    """The standard run for each product category, beside one model for all, on the same test reviews.

    A few categories are fitted at a time, and each fit is spread over the
    cluster, so a category may hold any share of the reviews. Those without
    training rows are logged by name and have no scores of their own. The
    report is added to the table ``out``/reports.
    """
    out = out or output_dir(spark, "category-reports", base)
    cleaned = persist(cleaned_with(spark, base, "category"))

    def quotas(totals: dict[tuple, int]) -> dict[tuple, int | None]:
        neutral = {category: n for (category, label), n in totals.items() if label == 1.0}
        return {g: None if g[1] == 1.0 else min(n, neutral.get(g[0], 0)) for g, n in totals.items()}

    balanced = sampling.take_lowest_keys(cleaned, random_key(RUN.seed, "balance", "review_id"), ["category", "label"], quotas, ["review_id"])
    split = persist(with_texts(spark, base, sampling.split_random(balanced, RUN.train_fraction, RUN.seed)))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    names = sorted(r["category"] for r in cleaned.select("category").distinct().collect())
    trained = {r["category"] for r in train.select("category").distinct().collect()}
    if trained != set(names):
        log.warning("categories without a model of their own: %s", ", ".join(n for n in names if n not in trained))

    def own_predictions(name: str) -> DataFrame:
        return fit(train.where(F.col("category") == name)).transform(test.where(F.col("category") == name))

    def scores(parts: list[DataFrame]) -> DataFrame:
        found = parts[0].select("category", "label", "prediction")
        for part in parts[1:]:
            found = found.union(part.select("category", "label", "prediction"))
        groups = spark.createDataFrame([(n, 3) for n in names], "category string, num_classes int")
        cells = metrics.confusion_matrix(found, metrics.class_grid(groups, ["category"]), ["category"])
        some = F.sum("support").over(Window.partitionBy("category")) > 0
        rows = metrics.evaluate(metrics.class_scores(cells, ["category"]), ["category"])
        recall = F.when(F.col("support") > 0, F.col("recall")).alias("recall")
        return rows.select("category", "label", recall, *[F.when(some, F.col(c)).alias(c) for c in ("weighted_f1", "accuracy")])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        own = list(pool.map(own_predictions, sorted(trained)))
    none = test.where("false").withColumn("prediction", F.lit(0.0))
    pooled = scores([fit(train).transform(test)] if trained else [none])
    pooled = pooled.select("category", "label", F.col("recall").alias("pooled_recall"), F.col("accuracy").alias("pooled_accuracy"))
    sizes = split.groupBy("category", "label").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    report = scores(own or [none]).join(pooled, ["category", "label"]).join(sizes, ["category", "label"], "left").fillna(0, ["n_train", "n_test"])
    report = report.select("category", "label", "n_train", "n_test", "recall", "weighted_f1", "accuracy", "pooled_recall", "pooled_accuracy")
    report = persist(report)
    report.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{out}/reports")
    return report
