import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(small_data) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs from the smallest `documents` table."""
    table = pq.read_table(f"{small_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
