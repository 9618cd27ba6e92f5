"""Test the functions and views exposed through Spark SQL."""

import pytest

from gridheat import Axis, Grid, create_zone_pickups_view, register_functions
from gridheat.jobs.sql_analyses import create_stage_views
from gridheat.sources.tables import create_local_df, read_table
from tests.support import to_tuples

EXPECTED_BY_EXPRESSION = {
    "strip_parens(' ((1,2) ')": " 1,2 ",
    "trim(' (a) ')": "(a)",
    "rect_contains('0,0,2,2', '(2,0)')": True,
    "rect_contains('2,2,0,0', '(1,1)')": False,
    "rect_contains('0,0,2', '(1,1)')": None,
    "cell_x('(-73.985,40.76)')": -7399,
    "cell_y('(-73.985,40.76)')": 4075,
    "cell_y('(NaN,40.76)')": None,
    "cell_z('2009-02-15 13:05:00')": 15,
    "cell_z('2009-02-30 13:05:00')": None,
    "cells_adjacent(0, 0, 1, 1, -1, 2)": True,
    "cells_adjacent(0, 0, 1, 0, 0, 3)": False,
    "neighborhood_size(-7450, 4050, 1)": 8,
    "neighborhood_size(-7400, 4090, 31)": 12,
    "neighborhood_size(-7400, 4070, 15)": 27,
    "gi_star(4115, 27, 0.9713358782333343, 9.911833856090206, 102951)": 79.39845481859541,
    "gi_star(5, 27, 1, 0, 102951)": 0.0,
}


def test_function_registration_is_idempotent(spark):
    session = spark.newSession()
    assert register_functions(session) == register_functions(session)
    assert (
        dict(
            zip(
                EXPECTED_BY_EXPRESSION,
                session.sql(f"SELECT {', '.join(EXPECTED_BY_EXPRESSION)}").first(),
            )
        )
        == EXPECTED_BY_EXPRESSION
    )


def test_reregistration_succeeds_after_config_reset(spark):
    session = spark.newSession()
    register_functions(session)
    session.sql("RESET")
    assert "gi_star" in register_functions(session)


def test_reregistration_uses_new_grid_and_restores_dropped_function(spark):
    session = spark.newSession()
    register_functions(session)
    register_functions(session, Grid(0.5, Axis(0, 9), Axis(0, 9)))
    session.sql("DROP TEMPORARY FUNCTION cell_x")
    register_functions(session, Grid(0.5, Axis(0, 9), Axis(0, 9)))
    assert session.sql("SELECT cell_x('(2,0)')").first()[0] == 4


def test_name_conflict_raises_and_preserves_existing_function(spark):
    session = spark.newSession()
    session.sql("CREATE TEMPORARY FUNCTION cell_z(n INT) RETURNS INT RETURN n + 1")
    with pytest.raises(ValueError, match="cell_z"):
        register_functions(session)
    assert session.sql("SELECT cell_z(1)").first()[0] == 2


def test_join_view_avoids_partition_skew_without_broadcast(
    spark, sample_dir, as_if_large
):
    global_zone = create_local_df(spark, [("-180,-90,180,90",)], "rectangle string")
    create_zone_pickups_view(read_table(spark, sample_dir, "trips"), global_zone)
    counts = spark.sql(
        "SELECT count(*) FROM zone_pickups GROUP BY spark_partition_id()"
    )
    partition_counts = [count for (count,) in to_tuples(counts)]
    # An even split is 1/8. The taxi stand hotspot adds 1/10, as identical points from one input partition stay colocated.
    assert max(partition_counts) < sum(partition_counts) / 3
