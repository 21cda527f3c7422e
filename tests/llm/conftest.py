"""Small tables of documents for the text operations."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, score double"


@pytest.fixture
def docs(spark):
    """Makes a table of documents from (id, text) pairs, with columns that clash with results."""

    def make(*rows):
        return spark.createDataFrame([(i, text, "en", 0.5) for i, text in rows], DOCUMENTS)

    return make
