import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """A function that makes a documents table from texts; IDs count from 0."""
    def make(*texts, lang="en"):
        return spark.createDataFrame([(k, t, lang, f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)], DOCS)
    return make
