"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a documents DataFrame from texts (ids start at 0) or (id, text) pairs."""

    def make_documents(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(table):
    return table(EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Sample texts keyed by ``doc_id``, in ascending id order."""
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}
