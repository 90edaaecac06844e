import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge cases: nulls in every column, empty and long texts, ties, duplicates and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def texts(tables):
    """Map each generated document's id to its text."""
    table = pq.read_table(f"{tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
