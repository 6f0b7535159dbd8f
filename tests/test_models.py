"""Model jobs: they learn the signal in the reviews, save and reload, and match closed forms."""

import math
import tempfile

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from reviewlab.plans import cluster
from reviewlab.plans.common import labelled_reviews
from reviewlab.sources.results import read_if_exists


def test_three_class_run_beats_majority(spark, sf001):
    results = tempfile.mkdtemp() + "/results"
    report = cluster.cluster_three_class_run_job(spark, sf001, results).collect()
    assert sorted(r["label"] for r in report) == [0.0, 1.0, 2.0]
    n_test = sum(r["n_test"] for r in report)
    largest = max(r["n_test"] for r in report) / n_test
    assert report[0]["accuracy"] >= largest + 0.1
    table = read_if_exists(spark, results)
    assert table is not None and table.count() == 3
    # Reporting the same run again adds no copy.
    cluster.cluster_three_class_run_job(spark, sf001, results)
    assert read_if_exists(spark, results).count() == 3


def test_binary_run_quality(spark, sf001):
    report = cluster.cluster_binary_run_job(spark, sf001, tempfile.mkdtemp() + "/results").collect()
    assert report[0]["accuracy"] >= 0.6
    assert all(r["recall"] >= 0.5 for r in report)


def test_features_fit_on_train_only(spark, sf001):
    labelled = labelled_reviews(spark, sf001, 3).persist()
    cfg = cluster.ClusterRun()
    first = cluster.fit_cluster_run(labelled, cfg)
    idf_before = first.model.stages[2].idf.toArray()
    # Changing the test rows does not change the fitted IDF.
    test_ids = first.split.where(F.col("split") == "test").select("review_id")
    altered = labelled.join(test_ids, "review_id", "left_anti").unionByName(
        labelled.join(test_ids, "review_id", "left_semi").withColumn("reviewText", F.lit("zzz"))
    )
    second = cluster.fit_cluster_run(altered, cfg)
    assert (second.model.stages[2].idf.toArray() == idf_before).all()


def test_chi_square_option_keeps_k_features(spark, sf0001):
    labelled = labelled_reviews(spark, sf0001, 3).persist()
    cfg = cluster.ClusterRun(chi_k=50)
    result = cluster.fit_cluster_run(labelled, cfg)
    slicer = result.model.stages[-2]
    assert len(slicer.getIndices()) == 50


def test_save_and_reload_scores_identically(spark, sf0001):
    rows = cluster.save_and_reload_model_job(spark, sf0001, tempfile.mkdtemp() + "/model").collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)
    assert {r["prediction_before"] for r in rows} <= {0.0, 1.0, 2.0}


def test_naive_bayes_table_matches_spark(spark, sf0001):
    table = cluster.train_naive_bayes_job(spark, sf0001).collect()
    docs = cluster._labelled_tokens(spark, sf0001)
    tf = HashingTF(numFeatures=20000, inputCol="tokens", outputCol="features").transform(docs)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(tf)
    pi, theta = model.pi.toArray(), model.theta.toArray()
    for r in table:
        c = int(r["label"])
        assert r["log_prior"] == pytest.approx(pi[c], rel=1e-9)
        assert r["log_theta"] == pytest.approx(theta[c][r["idx"]], rel=1e-9)


def test_predictions_follow_naive_bayes_parameters(spark, sf0001):
    table = cluster.train_naive_bayes_job(spark, sf0001).collect()
    prior = {r["label"]: r["log_prior"] for r in table}
    theta = {(r["label"], r["idx"]): r["log_theta"] for r in table}
    from reviewlab.operators import features

    docs = cluster._labelled_tokens(spark, sf0001)
    counts = {}
    for r in features.hashed_counts(docs, "tokens").collect():
        counts.setdefault(r["review_id"], []).append((r["idx"], r["value"]))
    predicted = {r["review_id"]: r["prediction"] for r in cluster.predict_reviews_job(spark, sf0001).collect()}
    labels = sorted(prior)
    for rid, pred in predicted.items():
        scores = [prior[c] + sum(v * theta[(c, j)] for j, v in counts.get(rid, [])) for c in labels]
        best = max(scores)
        want = labels[[i for i, s in enumerate(scores) if math.isclose(s, best, rel_tol=1e-12)][0]]
        assert pred == want


def test_binary_labels_can_drop_neutral(spark, sf0001):
    merged = labelled_reviews(spark, sf0001, 2).where(F.col("overall") == 3.0).count()
    dropped = labelled_reviews(spark, sf0001, 2, neutral="drop").where(F.col("overall") == 3.0).count()
    assert merged > 0 and dropped == 0


def test_features_fitted_on_all_rows(spark, sf0001):
    labelled = labelled_reviews(spark, sf0001, 3).persist()
    result = cluster.fit_cluster_run(labelled, cluster.ClusterRun(fit_features_on="all"))
    assert result.report.count() == 3


def test_grid_keeps_going_after_a_failed_configuration(spark, sf0001):
    path = tempfile.mkdtemp() + "/grid"
    configs = [
        cluster.ClusterRun(model="naive_bayes", params={"smoothing": 1.0}, run_id=1),
        cluster.ClusterRun(model="no_such_model", run_id=2),
        cluster.ClusterRun(num_classes=2, model="logistic_regression", bigrams=True, chi_k=20, run_id=3),
    ]
    out = cluster.cluster_experiment_grid_job(spark, sf0001, path, configs).collect()
    assert sorted({r["run_id"] for r in out}) == [1, 3]
    assert len(out) == 5
    errors = spark.read.parquet(path + "-errors").collect()
    assert [r["run_id"] for r in errors] == [2]


def test_restarted_grid_fits_only_what_is_left(spark, sf0001, monkeypatch):
    path = tempfile.mkdtemp() + "/grid"
    forest = cluster.ClusterRun(model="random_forest", params={"numTrees": 3, "maxDepth": 3}, run_id=1)
    boosted = cluster.ClusterRun(num_classes=2, model="gbt", params={"maxIter": 2, "maxDepth": 2}, run_id=2)
    first = cluster.cluster_experiment_grid_job(spark, sf0001, path, [forest]).collect()
    fitted, fit = [], cluster.fit_cluster_run
    monkeypatch.setattr(cluster, "fit_cluster_run", lambda rows, cfg: fitted.append(cfg.run_id) or fit(rows, cfg))
    both = cluster.cluster_experiment_grid_job(spark, sf0001, path, [forest, boosted]).collect()
    assert fitted == [2]
    assert sorted(r for r in both if r["run_id"] == 1) == sorted(first) and len(both) == 5


def test_reports_notice_other_settings_and_other_reviews(spark, sf0001, tmp_path):
    base, path = str(tmp_path), str(tmp_path / "reports")
    reviews = spark.read.parquet(f"{sf0001}/product_reviews.parquet")
    reviews.write.parquet(f"{base}/product_reviews.parquet")

    def n_train(smoothing):
        """Run one configuration; return its training rows and how many reports the table holds by now."""
        bayes = cluster.ClusterRun(model="naive_bayes", params={"smoothing": smoothing}, run_id=1)
        rows = cluster.cluster_experiment_grid_job(spark, base, path, [bayes]).collect()
        assert len(rows) == 3
        return sum(r["n_train"] for r in rows), spark.read.parquet(path).count() // 3

    before, reports = n_train(1.0)
    assert reports == 1 and n_train(1.0) == (before, 1) and n_train(2.0) == (before, 2)
    reviews.where("overall != 3 or review_id % 2 = 0").write.mode("overwrite").parquet(f"{base}/product_reviews.parquet")
    after, reports = n_train(2.0)
    assert after < before and reports == 3 and n_train(2.0) == (after, 3)


def test_product_sentiment_report_counts_every_text_once(spark, sf001):
    out = tempfile.mkdtemp() + "/sentiment"
    texts = spark.read.parquet(f"{sf001}/product_reviews.parquet").where("reviewText is not null")
    for _ in range(2):
        rows = cluster.product_sentiment_report_job(spark, sf001, out).collect()
        assert sum(r["n"] for r in rows) == texts.select("review_id").distinct().count()
    assert len(rows) == texts.select("asin").distinct().count()
    assert all(r["n"] == r["text_negative"] + r["text_neutral"] + r["text_positive"] for r in rows)
    starred = sum(r["stars_negative"] + r["stars_neutral"] + r["stars_positive"] for r in rows)
    assert starred == texts.where("overall in (1, 2, 3, 4, 5)").select("review_id").distinct().count()
    assert sum(r["n_agree"] for r in rows) >= starred / 2
