"""Test that query results match their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridheat.plans import sql
from tests.support import QUERIES, assert_same_rows, get_expected_result

# Queries whose execution plan depends on the input size.
SIZE_DEPENDENT_QUERIES = [
    "apply_trip_corrections",
    "dropoff_waits",
    "hot_cells_monthly",
    "hot_sites",
    "hot_zones",
    "hot_zones_monthly",
    "join_zone_points",
    "nearest_site",
    "rank_cells",
    "site_overlaps",
    "sort_zones",
    "sql_hot_zones",
    "stream_cell_alerts",
    "stream_hot_zones",
    "stream_zone_windows",
    "trip_smallest_zone",
    "validate_zones",
    "zone_counts_restated",
    "zone_coverage",
    "zone_density",
    "zone_distinct_points",
    "zone_flows",
    "zone_gi_star",
    "zone_peak_hour",
    "zone_week_profile",
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Yield a data directory and a dict mapping each selected query to a future for its result.

    On datasets this small a query uses only one core, so queries run concurrently in separate sessions.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    queries = [
        params["query"] for params in selected_params if params["runs"] == request.param
    ]

    def run_query(query):
        return QUERIES[query](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


def assert_matches_sql_definition(actual, data_dir, query):
    expected = get_expected_result(data_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", sql.list_queries())
def test_query_matches_sql_definition(runs, query):
    data_dir, futures = runs
    assert_matches_sql_definition(futures[query].result(), data_dir, query)


@pytest.mark.parametrize("query", sorted(QUERIES.keys() - set(sql.list_queries())))
def test_query_without_sql_definition_handles_empty_tables(spark, empty_dir, query):
    result = QUERIES[query](spark, empty_dir)
    if query == "hot_cell_forecast":
        assert (
            result.filter("NOT is_hot AND probability BETWEEN 0 AND 0.001").count()
            == 3321 * 12
        )
    else:
        assert result.collect() == []
