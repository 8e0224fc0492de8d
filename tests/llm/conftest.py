import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, with a clashing extra column, from (doc_id, text) pairs."""
    def make(rows):
        full = [(i, t, None, "s", None if t is None else len(t), 7) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS + ", length int").repartition(3)
    return make
