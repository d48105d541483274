import pytest


@pytest.fixture
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs, with extra columns whose names clash easily."""

    def build(rows):
        data = [(i, t, "x", 7, None) for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, version string, pos int, keep string")

    return build
