import pytest

TEXTS = "doc_id long, text string, lang string, source string, n_chars long, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with a column
    whose name clashes with ones that operators use inside."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], TEXTS)
