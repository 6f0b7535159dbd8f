"""Choosing models: what each job learns from, what survives a stop, and categories that can't be learned."""

from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewlab.plans import selection
from reviewlab.sources.results import current_model, read_if_exists

WORDS = {1.0: "broken awful refund", 3.0: "okay average fine", 5.0: "love great perfect"}


@pytest.fixture
def reviews(spark, tmp_path):
    """Write a table of made-up reviews; rows are (rating, category, year of arrival)."""

    def write(rows):
        table = [
            (i, category, stars, f"{WORDS[stars]} {WORDS[stars].split()[i % 3]} item{i}", datetime(year, 6, 1 + i % 28))
            for i, (stars, category, year) in enumerate(rows)
        ]
        schema = "review_id bigint, category string, overall double, reviewText string, ingested_at timestamp"
        df = spark.createDataFrame(table, schema)
        df.union(df.limit(5)).write.parquet(str(tmp_path / "product_reviews.parquet"))
        return str(tmp_path)

    return write


def test_larger_draws_contain_smaller_ones(spark, reviews):
    base = reviews([(stars, "a", 2016) for stars in WORDS for _ in range(60)])
    train = selection.three_class_split(spark, base).where("split = 'train'")
    draws = [{r["review_id"] for r in selection.sampling.limit_rows(train, n, selection.RUN.seed).collect()} for n in (3, 20, 70)]
    assert [len(d) for d in draws] == [3, 20, 70] and draws[0] < draws[1] < draws[2]
    rows = selection.learning_curve_run_job(spark, base, (0.01, 1.0)).collect()
    n_train = train.count()
    assert [r["n_train"] for r in rows] == [-(-n_train // 100), n_train] and len({r["n_test"] for r in rows}) == 1
    assert rows[1]["accuracy"] > 0.9 and all(r["fit_seconds"] > 0 for r in rows)


def test_learning_curve_tokenises_each_draw_once(spark, reviews, monkeypatch):
    base, fitted_on = reviews([(stars, "a", 2016) for stars in WORDS for _ in range(20)]), []
    plain = selection.fit

    def fit(train):
        fitted_on.append((set(train.columns), train.is_cached))
        return plain(train)

    monkeypatch.setattr(selection, "fit", fit)
    selection.learning_curve_run_job(spark, base, (0.5, 1.0))
    assert len(fitted_on) == 2 and all(cached and not columns & {"reviewText", "tokens"} for columns, cached in fitted_on)


def test_finished_settings_survive_a_restart(spark, reviews, tmp_path, monkeypatch):
    base = reviews([(stars, "a", 2016) for stars in WORDS for _ in range(40)])
    out, fits = str(tmp_path / "out"), []
    plain = selection.judge

    def judge(predictions):
        fits.append(1)
        if len(fits) == 4:
            raise RuntimeError("stopped")
        return plain(predictions)

    monkeypatch.setattr(selection, "judge", judge)
    arguments = {"reg_params": (0.1, 0.3), "elastic_nets": (0.0,), "parallelism": 1, "out": out}
    with pytest.raises(RuntimeError, match="stopped"):
        selection.tune_logistic_regression_job(spark, base, **arguments)
    assert read_if_exists(spark, f"{out}/fits").count() == 3
    rows = selection.tune_logistic_regression_job(spark, base, **arguments).collect()
    # Three fits were left, and one more scores the chosen setting on the test reviews.
    assert len(fits) == 4 + 3 + 1
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 2 and len(chosen) == 1 and chosen[0]["test_accuracy"] > 0.9
    assert chosen[0]["mean_f1"] == max(r["mean_f1"] for r in rows)


def test_a_failed_retraining_leaves_the_current_model(spark, reviews, tmp_path, monkeypatch):
    base = reviews([(stars, "a", year) for year in (2015, 2017, 2018) for stars in WORDS for _ in range(12)])
    out = str(tmp_path / "models")
    assert current_model(spark, out) is None
    rows = selection.retrain_and_promote_job(spark, base, out=out).collect()
    assert {(r["model"], r["n_train"], r["n_test"]) for r in rows} == {("champion", 12, 12), ("challenger", 24, 12)}
    assert len({r["model"] for r in rows if r["promoted"]}) == 1
    before = current_model(spark, out)
    with monkeypatch.context() as patch:
        patch.setattr(selection, "promote", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            selection.retrain_and_promote_job(spark, base, out=out)
    assert current_model(spark, out) == before
    text = spark.createDataFrame([(1, "love it, perfect and great")], "review_id bigint, reviewText string")
    assert PipelineModel.load(before).transform(text).first()["prediction"] == 2.0
    with pytest.raises(ValueError, match="no negative or neutral or positive reviews"):
        selection.retrain_and_promote_job(spark, base, old_cutoff="2010-01-01", out=out)


def test_categories_side_by_side(spark, reviews, tmp_path):
    rows = [(stars, "large", 2016) for stars in WORDS for _ in range(50)] + [(stars, "small", 2016) for stars in WORDS for _ in range(5)]
    base = reviews(rows + [(5.0, "no neutral", 2016)] * 6)
    found = {(r["category"], r["label"]): r for r in selection.per_category_run_job(spark, base, out=str(tmp_path / "out")).collect()}
    assert len(found) == 9
    for (category, _), r in found.items():
        assert r["n_train"] + r["n_test"] == {"large": 50, "small": 5, "no neutral": 0}[category]
        assert (r["accuracy"] is None) == (r["pooled_accuracy"] is None) == (category == "no neutral")
    assert found["large", 1.0]["accuracy"] > 0.9 and found["small", 1.0]["pooled_accuracy"] > 0.9
    assert spark.read.parquet(str(tmp_path / "out/reports")).where(F.col("reported_at").isNotNull()).count() == 9
