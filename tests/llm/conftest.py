"""Small document tables with odd rows, made up for the tests."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, digest string"


@pytest.fixture()
def documents(spark):
    """Builds a documents table whose extra columns clash with names the operators use."""

    def build(texts):
        rows = [(i, text, None, "s", None, "x", "y") for i, text in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, SCHEMA)

    return build
