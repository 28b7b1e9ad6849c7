import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small table of documents (id, text) with two further columns whose names the operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, score string, spans int")

    return build
