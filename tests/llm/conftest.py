"""Sample tables for the corpus operators."""

import pytest


@pytest.fixture
def docs(spark):
    """Make documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, with columns that could clash."""
    def make(rows):
        table = [(r[0], r[1], r[2] if len(r) > 2 else "a", "x", 1, 0.5) for r in rows]
        return spark.createDataFrame(table, "doc_id long, text string, source string, row string, shard int, score double")

    return make
