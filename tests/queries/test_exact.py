"""Check that every query with an exact result matches its reference SQL."""

import pytest

from reelpulse.plans.registry import discover_queries, has_sql, build_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", sorted(filter(has_sql, discover_queries())))
def test_query_matches_reference_sql(query, dataset, result, sql):
    expected = sql(build_sql(query))
    assert result.column_names == expected.column_names
    assert expected.num_rows or dataset == "empty"
    assert_same_rows(result, expected)
