"""Plan shape: scans read only needed columns, no row-at-a-time Python, no single-task exchange of reviews."""

import pytest

from reviewlab.plans import cluster, evaluation, features, tables, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        tables.dedupe_reviews_job,
        tables.split_random_job,
        tables.balance_three_class_job,
        text.clean_review_text_job,
        features.hashing_tf_job,
        features.tfidf_unigram_features_job,
        evaluation.evaluate_stored_runs_job,
    ],
)
def test_no_single_partition_exchange_or_row_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "Exchange SinglePartition" not in plan


def test_review_scan_is_pruned(spark, sf0001):
    spark.catalog.clearCache()
    plan = _plan(tables.class_counts_job(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<overall:double,reviewText:string>" in scan
    assert "PushedFilters: [In(overall, [1.0,2.0,3.0,4.0,5.0]), IsNotNull(reviewText)]" in scan


def test_filters_reach_the_scan(spark, sf0001):
    spark.catalog.clearCache()
    plan = _plan(tables.filter_verified_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(verified), EqualTo(verified,true)]" in plan


def test_only_python_step_is_ascii_fold(spark, sf0001):
    plan = _plan(text.clean_review_text_job(spark, sf0001))
    assert plan.count("ArrowEvalPython") == 1 and "_ascii_fold_batch" in plan


def test_exact_split_ranks_only_the_boundary_bucket(spark, sf0001):
    lines = _plan(tables.split_exact_job(spark, sf0001)).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) == 1
    below = lines[single[0]:]
    assert any("Filter" in line and "shiftright(xxhash64(split" in line and " = " in line for line in below)


def test_class_subsets_come_from_one_scan(spark, sf0001):
    spark.catalog.clearCache()
    assert _plan(tables.union_classes_job(spark, sf0001)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [tables.balance_three_class_job, tables.split_class_counts_job, tables.stratified_sample_job])
def test_sampling_keeps_no_texts_in_memory(spark, sf0001, job):
    spark.catalog.clearCache()
    cached = [line for line in _plan(job(spark, sf0001)).splitlines() if "InMemoryTableScan" in line]
    assert cached and not any("reviewText" in line for line in cached)


def test_naive_bayes_joins_no_documents_to_tokens(spark, sf0001):
    spark.catalog.clearCache()
    joins = [line for line in _plan(cluster.train_naive_bayes_job(spark, sf0001)).splitlines() if "Join" in line]
    assert joins and not any("review_id" in line for line in joins)
