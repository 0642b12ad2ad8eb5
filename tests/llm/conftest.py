import pyarrow.parquet as pq
import pytest

from tracecost.operators import lookups


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[str]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def large_table_plans(monkeypatch, tiny_slices):
    """Force the large-table plans on small inputs: shuffle joins with hot-key skew handling."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
