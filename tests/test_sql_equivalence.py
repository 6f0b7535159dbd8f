"""Every job that has reference SQL returns the same rows as that SQL at sf0.01."""

import pytest

from reviewlab.plans import cluster, evaluation, features, growth, tables, terms, text

from compare import assert_same_rows, duck

CASES = {
    "dedupe_reviews": (tables.dedupe_reviews_job, tables.DEDUPE_REVIEWS_SQL),
    "rating_histogram": (tables.rating_histogram_job, tables.RATING_HISTOGRAM_SQL),
    "category_rating_profile": (tables.category_rating_profile_job, tables.CATEGORY_RATING_PROFILE_SQL),
    "class_counts": (tables.class_counts_job, tables.CLASS_COUNTS_SQL),
    "select_review_columns": (tables.select_review_columns_job, tables.SELECT_REVIEW_COLUMNS_SQL),
    "filter_valid_ratings": (tables.filter_valid_ratings_job, tables.FILTER_VALID_RATINGS_SQL),
    "filter_verified": (tables.filter_verified_job, tables.FILTER_VERIFIED_SQL),
    "drop_null_reviews": (tables.drop_null_reviews_job, tables.DROP_NULL_REVIEWS_SQL),
    "label_three_class": (tables.label_three_class_job, tables.LABEL_THREE_CLASS_SQL),
    "label_binary": (tables.label_binary_job, tables.LABEL_BINARY_SQL),
    "label_signed_sentiment": (tables.label_signed_sentiment_job, tables.LABEL_SIGNED_SENTIMENT_SQL),
    "filter_by_class": (tables.filter_by_class_job, tables.FILTER_BY_CLASS_SQL),
    "lookup_examples": (tables.lookup_examples_job, tables.LOOKUP_EXAMPLES_SQL),
    "table_shape": (tables.table_shape_job, tables.TABLE_SHAPE_SQL),
    "head_tail_rows": (tables.head_tail_rows_job, tables.HEAD_TAIL_ROWS_SQL),
    "union_classes": (tables.union_classes_job, tables.UNION_CLASSES_SQL),
    "helpful_votes_by_rating": (tables.helpful_votes_by_rating_job, tables.HELPFUL_VOTES_BY_RATING_SQL),
    "regex_tokenize": (text.regex_tokenize_job, text.REGEX_TOKENIZE_SQL),
    "remove_stopwords": (text.remove_stopwords_job, text.REMOVE_STOPWORDS_SQL),
    "word_ngrams": (text.word_ngrams_job, text.WORD_NGRAMS_SQL),
    "class_term_frequencies": (text.class_term_frequencies_job, text.CLASS_TERM_FREQUENCIES_SQL),
    "class_cosine_similarity": (text.class_cosine_similarity_job, text.CLASS_COSINE_SIMILARITY_SQL),
    "class_euclidean_distance": (text.class_euclidean_distance_job, text.CLASS_EUCLIDEAN_DISTANCE_SQL),
    "top_k_terms": (text.top_k_terms_job, text.TOP_K_TERMS_SQL),
}
CASES.update(features.SQL_CASES)
CASES.update(evaluation.SQL_CASES)
CASES.update(cluster.SQL_CASES)
CASES.update(growth.SQL_CASES)
CASES.update(terms.SQL_CASES)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.fixture(scope="module")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    import os

    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    candidates = [os.path.join(data_root, "odd"), path]
    found = [p for p in candidates if os.path.isdir(p)]
    if not found:
        pytest.skip("no odd tables next to the test data")
    return found[0]


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd_con, sql)
