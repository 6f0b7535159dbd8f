"""The cluster job: clean, label, cap, balance, split, featurise, train, evaluate, report.

One configuration is a :class:`ClusterRun`. The cleaned and labelled rows
are computed once and shared by every configuration of a grid; the
balanced split of each configuration is persisted because the feature
fits and the classifier pass over it several times. Features are fitted on
the training side only. Reports go to an append-only results table.
"""

from __future__ import annotations

import logging
import time
import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.labels import is_valid_rating, three_class_label
from reviewlab.functions.text import filtered_tokens
from reviewlab.operators import features, metrics, models, sampling
from reviewlab.operators.features import NUM_FEATURES
from reviewlab.operators.prepare import once_per_review
from reviewlab.plans.common import HASHED_COUNTS_CTE, THREE_CLASS_SQL, labelled_reviews
from reviewlab.session import boosting_sized, checkpoint_dir, output_dir, persist, right_sized
from reviewlab.sources.results import append_new, promote, read_if_exists
from reviewlab.sources.tables import model_runs, product_reviews, table_version

log = logging.getLogger(__name__)

LIVE_RUN_PARAMS = {"maxIter": 40, "regParam": 0.3, "elasticNetParam": 0.0}
REPORT_COLUMNS = [
    "model", "params", "num_classes", "label", "n_train", "n_test", "recall", "weighted_f1", "accuracy",
]


#: The standard three-class run balances at most this many reviews.
THREE_CLASS_ROW_CAP = 8_000_000


@dataclass(frozen=True)
class ClusterRun:
    """One cluster experiment configuration. The defaults are the standard three-class run."""

    num_classes: int = 3
    model: str = "logistic_regression"
    params: dict = field(default_factory=lambda: dict(LIVE_RUN_PARAMS))
    bigrams: bool = False
    chi_k: int | None = None
    num_features: int = NUM_FEATURES
    min_df: int = 5
    train_fraction: float = 0.7
    seed: int = 100123
    row_cap: int | None = None
    run_id: int | None = None
    # 'train' fits IDF, scaling and chi-square on the training side only;
    # 'all' fits them on train and test together, to compare with runs that fitted before splitting.
    fit_features_on: str = "train"

    def params_text(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in self.params.items())

    def settings_key(self) -> int:
        """A number that differs between runs with different settings."""
        text = repr((self.num_classes, self.model, sorted(self.params.items()), self.bigrams, self.chi_k,
                     self.num_features, self.min_df, self.train_fraction, self.seed, self.row_cap, self.fit_features_on))
        return zlib.crc32(text.encode())

    def key(self) -> int:
        """The run's id in reports; runs without one are known by their settings."""
        return self.settings_key() if self.run_id is None else int(self.run_id)


@dataclass
class RunResult:
    config: ClusterRun
    model: PipelineModel
    split: DataFrame
    predictions: DataFrame
    report: DataFrame
    class_counts: dict
    fit_seconds: float
    cached_split: DataFrame


def balanced_split(labelled: DataFrame, cfg: ClusterRun) -> DataFrame:
    """Cap, balance on the neutral (three classes) or negative (two) class, then split at random."""
    capped = labelled if cfg.row_cap is None else sampling.limit_rows(labelled, cfg.row_cap, cfg.seed)
    anchor = 1.0 if cfg.num_classes == 3 else 0.0
    balanced = sampling.balance_classes(capped, anchor, cfg.seed)
    return sampling.split_random(balanced, cfg.train_fraction, cfg.seed)


def split_counts(split: DataFrame) -> DataFrame:
    """``label, n_train, n_test`` of a split."""
    is_train = F.col("split") == "train"
    return split.groupBy("label").agg(
        F.sum(F.when(is_train, 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(is_train, 0).otherwise(1)).cast("bigint").alias("n_test"),
    )


def fit_cluster_run(labelled: DataFrame, cfg: ClusterRun) -> RunResult:
    """Run one configuration on labelled cleaned rows (``review_id, overall, reviewText, label``)."""
    spark = labelled.sparkSession
    if cfg.model in ("gbt", "random_forest"):
        # Tree ensembles cut their per-iteration lineage in the shared checkpoint folder.
        checkpoint_dir(spark)
    cached = persist(balanced_split(labelled, cfg))
    counts_df = split_counts(cached)
    counts = {r["label"]: (int(r["n_train"]), int(r["n_test"])) for r in counts_df.collect()}
    log.info("balanced class counts (train, test) for run %s: %s", cfg.key(), counts)
    n_rows = sum(a + b for a, b in counts.values())
    split = boosting_sized(cached, n_rows) if cfg.model == "gbt" else right_sized(cached, n_rows)
    if split is not cached:
        # Every feature fit and classifier pass reads the split; keep the resized copy too.
        split = persist(split)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    trees = cfg.model in ("gbt", "random_forest")
    stages = models.hashed_tfidf_stages(cfg.num_features, cfg.min_df, cfg.bigrams, cfg.chi_k, filled_only=trees)
    classifier = models.make_classifier(cfg.model, cfg.params, cfg.num_classes, cfg.seed, n_rows)
    started = time.perf_counter()
    if cfg.fit_features_on == "train":
        model = models.feature_pipeline([*stages, classifier]).fit(train)
    elif cfg.fit_features_on == "all":
        fitted = models.feature_pipeline(stages).fit(split)
        model = PipelineModel([*fitted.stages, classifier.fit(fitted.transform(train))])
    else:
        raise ValueError("fit_features_on must be 'train' or 'all'")
    fit_seconds = time.perf_counter() - started
    predictions = persist(model.transform(test).select("review_id", "label", "prediction"))
    cells = metrics.confusion_matrix(predictions, metrics.fixed_class_grid(spark, cfg.num_classes))
    scores = metrics.evaluate(metrics.class_scores(cells))
    report = scores.join(counts_df, "label", "left").select(
        F.lit(cfg.model).alias("model"),
        F.lit(cfg.params_text()).alias("params"),
        F.lit(cfg.num_classes).cast("int").alias("num_classes"),
        "label",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "recall",
        "weighted_f1",
        "accuracy",
    )
    return RunResult(cfg, model, split, predictions, report, counts, fit_seconds, cached)


REPORT_KEYS = ["run_id", "settings", "reviews_version"]


def report_run(result: RunResult, results_path: str, reviews_version: int) -> DataFrame:
    """Append a run's report rows to the results table.

    A restarted run adds none; one with other settings or on other reviews does.
    """
    keys = (result.config.key(), result.config.settings_key(), reviews_version)
    rows = result.report.withColumns({name: F.lit(k).cast("bigint") for name, k in zip(REPORT_KEYS, keys)})
    return append_new(rows, results_path, REPORT_KEYS)


def run_and_report(
    spark: SparkSession, base: str, cfg: ClusterRun, results_path: str | None, models_path: str | None = None
) -> DataFrame:
    labelled = persist(labelled_reviews(spark, base, cfg.num_classes))
    result = fit_cluster_run(labelled, cfg)
    path = results_path or output_dir(spark, "cluster-run-reports", base)
    report_run(result, path, table_version(spark, base, "product_reviews"))
    if models_path:
        saved = f"{models_path}/{uuid.uuid4().hex}"
        result.model.save(saved)
        promote(spark, models_path, saved)
    return persist(result.report).select(*REPORT_COLUMNS)


def cluster_three_class_run_job(
    spark: SparkSession, base: str, results_path: str | None = None, models_path: str | None = None
) -> DataFrame:
    """The standard run: three classes, hashed unigram TF-IDF, logistic regression (40 iterations, L2 0.3).

    With ``models_path`` the model is saved there, features included, and becomes the current one.
    """
    return run_and_report(spark, base, ClusterRun(row_cap=THREE_CLASS_ROW_CAP), results_path, models_path)


def cluster_binary_run_job(spark: SparkSession, base: str, results_path: str | None = None) -> DataFrame:
    """Positive against negative-or-neutral, balanced on the negative class."""
    return run_and_report(spark, base, ClusterRun(num_classes=2), results_path)


def grid_configs(runs: DataFrame) -> list[ClusterRun]:
    """Hashed-feature configurations from a model_runs table (a few dozen rows)."""
    rows = runs.where(F.col("transform_type").isin("tfidf", "tfidf_bigram")).orderBy("run_id").collect()
    out = []
    for r in rows:
        out.append(
            ClusterRun(
                num_classes=int(r["num_classes"]),
                model=r["model"],
                params=models.parse_params(r["params"]),
                bigrams=r["transform_type"] == "tfidf_bigram",
                chi_k=int(r["chi_k"]) if r["chi_square"] and r["chi_k"] is not None else None,
                num_features=int(r["num_features"]),
                min_df=int(r["min_df"]),
                train_fraction=float(r["train_fraction"]),
                seed=int(r["seed"]),
                run_id=int(r["run_id"]),
            )
        )
    return out


GRID_SCHEMA = (
    "run_id bigint, model string, num_classes int, label double, n_train bigint, n_test bigint, "
    "recall double, weighted_f1 double, accuracy double"
)
GRID_COLUMNS = [column.split()[0] for column in GRID_SCHEMA.split(", ")]


def cluster_experiment_grid_job(
    spark: SparkSession, base: str, results_path: str | None = None, configs: list[ClusterRun] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Run every hashed-feature configuration of model_runs; one report row per configuration and class.

    Cleaned, labelled rows are computed once per class count and shared, and
    ``parallelism`` configurations are fitted at a time. Those that the
    results table already holds with the same settings and reviews are not
    fitted again, so a stopped grid goes on where it was. A configuration that fails is logged and yields no rows;
    the rest still run.
    """
    configs = configs if configs is not None else grid_configs(model_runs(spark, base))
    path = results_path or output_dir(spark, "grid-run-reports", base)
    version = table_version(spark, base, "product_reviews")
    earlier = read_if_exists(spark, path)
    done = set() if earlier is None else {tuple(r) for r in earlier.select(REPORT_KEYS).distinct().collect()}
    open_configs = [c for c in configs if (c.key(), c.settings_key(), version) not in done]
    labelled = {k: persist(labelled_reviews(spark, base, k)) for k in sorted({c.num_classes for c in open_configs})}
    errors = []
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = {pool.submit(fit_cluster_run, labelled[cfg.num_classes], cfg): cfg for cfg in open_configs}
        for fit in as_completed(fits):
            cfg = fits.pop(fit)
            try:
                result = fit.result()
                report_run(result, path, version)
                result.cached_split.unpersist()
                result.split.unpersist()
                result.predictions.unpersist()
            except Exception as err:
                log.error("configuration %s (%s) failed: %s", cfg.run_id, cfg.model, err)
                errors.append((cfg.run_id, str(err)))
    for rows in labelled.values():
        rows.unpersist()
    if errors:
        log.warning("%d of %d configurations failed", len(errors), len(configs))
        error_schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("error", T.StringType())])
        spark.createDataFrame(errors, error_schema).write.mode("append").parquet(path.rstrip("/") + "-errors")
    table = read_if_exists(spark, path)
    if table is None:
        return spark.createDataFrame([], GRID_SCHEMA)
    wanted = spark.createDataFrame(
        [(c.key(), c.settings_key(), version) for c in configs], ", ".join(f"{name} bigint" for name in REPORT_KEYS)
    )
    return table.join(wanted.distinct(), REPORT_KEYS, "left_semi").select(*GRID_COLUMNS)


def _test_predictions(spark: SparkSession, base: str, cfg: ClusterRun) -> DataFrame:
    labelled = persist(labelled_reviews(spark, base, cfg.num_classes))
    result = fit_cluster_run(labelled, cfg)
    return result.predictions.select("review_id", "label", "prediction")


def train_logistic_regression_job(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of the live run's logistic regression (40 iterations, L2 0.3)."""
    return _test_predictions(spark, base, ClusterRun())


def train_random_forest_job(
    spark: SparkSession, base: str, num_trees: int = 20, max_depth: int = 5, max_bins: int = 32
) -> DataFrame:
    """Held-out predictions of a Gini random forest on the live run's features."""
    params = {"numTrees": num_trees, "maxDepth": max_depth, "maxBins": max_bins}
    return _test_predictions(spark, base, ClusterRun(model="random_forest", params=params))


def train_gbt_binary_job(spark: SparkSession, base: str, rounds: int = 30) -> DataFrame:
    """Held-out predictions of two-class gradient-boosted trees."""
    return _test_predictions(spark, base, ClusterRun(num_classes=2, model="gbt", params={"maxIter": rounds}))


def train_gbt_multiclass_job(spark: SparkSession, base: str, rounds: int = 500) -> DataFrame:
    """Three-class boosting: one binary boosted-tree model per class (depth 3, step 0.01, sqrt features)."""
    params = {"maxIter": rounds, "maxDepth": 3, "stepSize": 0.01, "featureSubsetStrategy": "sqrt"}
    return _test_predictions(spark, base, ClusterRun(model="gbt", params=params))


def naive_bayes_table(labelled_tokens: DataFrame, num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> DataFrame:
    """The closed-form multinomial naive Bayes fit on hashed counts: ``label, idx, log_prior, log_theta``."""
    docs = persist(labelled_tokens)
    counts = features.hashed_counts(docs, "tokens", num_features, keep=("label",))
    return naive_bayes_from_counts(docs.select("review_id", "label"), counts, num_features, smoothing)


def naive_bayes_from_counts(
    docs: DataFrame, counts: DataFrame, num_features: int, smoothing: float = 1.0
) -> DataFrame:
    """Multinomial naive Bayes parameters from sparse counts ``(review_id, label, idx, value)``.

    log_prior(c) = ln((n_c + a) / (N + k a)) over the k labels present;
    log_theta(c, j) = ln((s_cj + a) / (s_c + num_features a)). One row per
    label present and feature used anywhere. Class and feature totals are
    aggregations of the sparse counts; the (label x feature) grid comes
    from exploding the few labels onto each used feature.
    """
    per_cell = counts.groupBy("label", "idx").agg(F.sum("value").alias("s_cj"))
    per_class = counts.groupBy("label").agg(F.sum("value").alias("s_c"))
    docs_per_class = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    stats = docs_per_class.collect()
    labels = sorted(r["label"] for r in stats)
    n_docs = sum(int(r["n_c"]) for r in stats)
    a = float(smoothing)
    grid = per_cell.select("idx").distinct().select("idx", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    prior = docs_per_class.select(
        "label", F.log((F.col("n_c") + a) / F.lit(n_docs + len(labels) * a)).alias("log_prior")
    )
    return (
        grid.join(per_cell, ["label", "idx"], "left")
        .join(F.broadcast(per_class), "label", "left")
        .join(F.broadcast(prior), "label")
        .select(
            "label",
            F.col("idx").cast("int").alias("idx"),
            "log_prior",
            F.log(
                (F.coalesce("s_cj", F.lit(0.0)) + a) / (F.coalesce("s_c", F.lit(0.0)) + F.lit(num_features * a))
            ).alias("log_theta"),
        )
    )


def _labelled_tokens(spark: SparkSession, base: str) -> DataFrame:
    return labelled_reviews(spark, base, 3).select("review_id", "label", filtered_tokens("reviewText").alias("tokens"))


def train_naive_bayes_job(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes with add-one smoothing on hashed counts of all cleaned reviews, as a parameter table."""
    return naive_bayes_table(_labelled_tokens(spark, base))


def predict_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every cleaned review with a naive Bayes model fitted on hashed counts of all of them."""
    docs = persist(_labelled_tokens(spark, base))
    tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="tokens", outputCol="features").transform(docs)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(tf)
    return model.transform(tf).select("review_id", "label", "prediction")


def product_sentiment_report_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per product, what the review texts say beside what the stars say.

    The standard three-class run is fitted and saved, and the saved model
    scores every review that has a text. Predictions are written to
    ``out``/predictions, replacing those of an earlier run. ``n_agree`` counts
    reviews whose text is predicted to be of the class of their stars; missing
    and part-star ratings belong to no class.
    """
    out = out or output_dir(spark, "product-sentiment", base)
    labelled = persist(labelled_reviews(spark, base, 3))
    fit_cluster_run(labelled, ClusterRun()).model.write().overwrite().save(f"{out}/model")
    labelled.unpersist()
    reviews = product_reviews(spark, base, ["review_id", "asin", "overall", "reviewText"]).where("reviewText is not null")
    scored = PipelineModel.load(f"{out}/model").transform(once_per_review(reviews))
    scored.select("review_id", "asin", "overall", "prediction").write.mode("overwrite").parquet(f"{out}/predictions")
    stars = F.when(is_valid_rating("overall"), three_class_label("overall"))
    classes = {"negative": 0.0, "neutral": 1.0, "positive": 2.0}
    return spark.read.parquet(f"{out}/predictions").withColumn("stars", stars).groupBy("asin").agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col("prediction") == c).alias(f"text_{name}") for name, c in classes.items()],
        *[F.count_if(F.col("stars") == c).alias(f"stars_{name}") for name, c in classes.items()],
        F.count_if(F.col("prediction") == F.col("stars")).alias("n_agree"),
    )


def save_and_reload_model_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit the live run, save model and feature stages, reload in a new session and score both ways."""
    cfg = ClusterRun()
    labelled = persist(labelled_reviews(spark, base, cfg.num_classes))
    result = fit_cluster_run(labelled, cfg)
    path = model_path or output_dir(spark, "three-class-model")
    result.model.write().overwrite().save(path)
    restored = PipelineModel.read().session(spark.newSession()).load(path)
    test = result.split.where(F.col("split") == "test").select("review_id", "overall", "reviewText", "label")
    before = result.predictions.select("review_id", F.col("prediction").alias("prediction_before"))
    after = restored.transform(test).select("review_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "review_id")



# Reference SQL: the closed-form naive Bayes fit on hashed counts of the cleaned reviews.
NAIVE_BAYES_CTE = f"""{HASHED_COUNTS_CTE},
lab AS (SELECT review_id, {THREE_CLASS_SQL} AS label FROM cleaned),
cells AS (SELECT l.label, u.idx, sum(u.value) AS s_cj FROM uni u JOIN lab l ON u.review_id = l.review_id
          GROUP BY l.label, u.idx),
classes AS (SELECT l.label, count(*) AS n_c,
                   coalesce(sum(t.total), 0) AS s_c
            FROM lab l LEFT JOIN (SELECT review_id, sum(value) AS total FROM uni GROUP BY review_id) t
                 ON l.review_id = t.review_id
            GROUP BY l.label),
k AS (SELECT count(*) AS k FROM classes),
params AS (SELECT c.label, i.idx,
                  ln((c.n_c + 1.0) / ((SELECT n FROM n_docs) + (SELECT k FROM k))) AS log_prior,
                  ln((coalesce(x.s_cj, 0) + 1.0) / (c.s_c + 20000.0)) AS log_theta
           FROM classes c CROSS JOIN (SELECT DISTINCT idx FROM uni) i
           LEFT JOIN cells x ON x.label = c.label AND x.idx = i.idx)"""

TRAIN_NAIVE_BAYES_SQL = f"WITH {NAIVE_BAYES_CTE} SELECT label, idx, log_prior, log_theta FROM params"

PREDICT_REVIEWS_SQL = f"""
WITH {NAIVE_BAYES_CTE},
priors AS (SELECT DISTINCT label, log_prior FROM params),
scores AS (SELECT l.review_id, p.label,
                  p.log_prior + coalesce((SELECT sum(u.value * q.log_theta) FROM uni u JOIN params q
                                          ON q.idx = u.idx AND q.label = p.label
                                          WHERE u.review_id = l.review_id), 0) AS score
           FROM lab l CROSS JOIN priors p),
best AS (SELECT review_id, label AS prediction,
                row_number() OVER (PARTITION BY review_id ORDER BY score DESC, label) AS r
         FROM scores)
SELECT l.review_id, l.label, b.prediction FROM lab l JOIN best b ON l.review_id = b.review_id AND b.r = 1
"""

SQL_CASES = {
    "train_naive_bayes": (train_naive_bayes_job, TRAIN_NAIVE_BAYES_SQL),
    "predict_reviews": (predict_reviews_job, PREDICT_REVIEWS_SQL),
}
