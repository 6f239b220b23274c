"""Fixtures that run the registered queries for tests parametrized by ``query`` and ``dataset``."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from reelpulse.plans.registry import discover_queries
from reelpulse.schemas import TABLE_SCHEMAS
from reelpulse.streaming.replay import REPLAY_SLICES_SETTING
from tests.helpers import HOT_KEY_SPLIT_SETTINGS, create_session
from tests.queries.odd_tables import generate_edge_case_tables, write_tables

# The edge-case dataset also covers all hot-key code paths, different micro-batch splits and a half-hour UTC offset.
_DATASET_SETTINGS = {
    "sample": {},
    "empty": {},
    "odd": HOT_KEY_SPLIT_SETTINGS
    | {REPLAY_SLICES_SETTING: "3", "spark.sql.session.timeZone": "America/St_Johns"},
}
_MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    generated_dirs = {name: tmp_path_factory.mktemp(name) for name in ("odd", "empty")}
    write_tables(generated_dirs["odd"], generate_edge_case_tables())
    write_tables(generated_dirs["empty"], {})
    return {"sample": data_root / "sf0.01", **generated_dirs}


@pytest.fixture(scope="session")
def runs(request, spark, folders):
    """Submit all selected queries up front. Small queries mostly wait, so running them concurrently is faster."""
    queries = discover_queries()

    def run_query(query, dataset):
        return queries[query](
            create_session(spark, _DATASET_SETTINGS[dataset]), str(folders[dataset])
        ).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["query"], params["dataset"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, query, dataset):
    """Return the query result as an Arrow table."""
    return runs[query, dataset].result()


@pytest.fixture
def sql(folders, dataset):
    """Yield a function that runs DuckDB SQL against the dataset's tables and returns an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                str(folders[dataset] / f"{name}.parquet")
            ).create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table()
