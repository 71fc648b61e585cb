import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); other columns are null."""
    def make(*rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, None) for r in rows], SCHEMA)
    return make
