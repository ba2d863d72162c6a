import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with columns whose names clash with internal ones."""
    def make(rows):
        wide = [(i, t, "en", "s", 1, "x", "y") for i, t in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string, n_chars long, id string, block string")
    return make
