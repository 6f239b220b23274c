import pyarrow.parquet as pq
import pytest

from tests.helpers import HOT_KEY_SPLIT_SETTINGS, create_session


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return [(document["doc_id"], document["text"]) for document in sample_documents]


@pytest.fixture
def small_batches(spark):
    """Return a session with automatic broadcast joins disabled and Arrow batches so small that groups span them."""
    return create_session(
        spark,
        HOT_KEY_SPLIT_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    )
