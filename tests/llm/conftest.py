import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) rows."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return make
