import pytest


@pytest.fixture
def documents(spark):
    """Build a table of documents; texts are made up for the tests."""

    def build(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema)

    return build
