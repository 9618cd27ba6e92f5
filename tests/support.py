"""Helpers for building test input and comparing results."""

import inspect
import math
from collections import Counter
from itertools import count, product
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gridheat.plans import (
    cells,
    loading,
    maps,
    reports,
    sql,
    stages,
    streams,
    summaries,
    trends,
    zones,
)
from gridheat.sources.store import Journal
from gridheat.sources.tables import SCHEMAS

QUERIES = {
    name: function
    for module in (
        cells,
        loading,
        maps,
        reports,
        stages,
        streams,
        summaries,
        trends,
        zones,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table_name, records):
    """Build an Arrow table from dicts using the named input table's schema. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_input_tables(data_dir, **tables):
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in `data_dir`, expanding any shared `$` fragments."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql.expand_includes(statement)).to_arrow_table()


def get_expected_result(data_dir, query):
    """Compute a query's expected result from its SQL definition."""
    return run_duckdb(data_dir, sql.load_query_sql(query))


def to_tuples(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, ignoring order and small floating-point differences."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-18)
            if both_doubles
            else left == right
        )

    actual, expected = Counter(to_tuples(actual)), Counter(to_tuples(expected))
    unexpected, missing = (
        sorted(rows.elements(), key=sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected rows {unexpected[:5]}, missing rows {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(commit_number):
    """Return a context manager that fails the given commit (1-based) after its data has been written."""
    original_append = Journal.append
    commit_counter = count(1)

    def append_or_fail(journal, entry):
        if next(commit_counter) == commit_number:
            raise Stopped
        original_append(journal, entry)

    return patch.object(Journal, "append", append_or_fail)


def around(cell, reach=1):
    """Return the cells within Chebyshev distance `reach` of `cell`, including the cell itself."""
    return product(*(range(index - reach, index + reach + 1) for index in cell))


def find_connected_components(nodes, get_neighbors=around):
    """Group nodes into connected components using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = unvisited.intersection(get_neighbors(node))
            unvisited -= neighbors
            component += neighbors
        components.append(component)
    return components
