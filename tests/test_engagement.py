"""Test that the engagement cube counts distinct actors exactly without shuffling them once per grouping set."""

import random
import re

from pyspark.sql.functions import col, count, count_distinct

from reelpulse.functions.times import utc_date
from reelpulse.operators.engagement import build_surface_cube
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    create_dataframe,
)

INTERACTIONS_SCHEMA = "publish_time timestamp, surface string, event_type string, actor_id string, watch_time_ms long"


def test_cube_counts_distinct_actors_exactly_without_shuffling_per_cell(spark):
    rng = random.Random(0)
    publish_times = [
        None,
        *(timestamp_at(day * 86_400) for day in (-30_000, *range(70))),
    ]
    column_values = (
        publish_times,
        ["", "explore", None],
        ["like", "view"],
        ["ann", "bob", "cy", None],
        [5],
    )
    interactions = create_dataframe(
        spark,
        [tuple(map(rng.choice, column_values)) for _ in range(900)],
        INTERACTIONS_SCHEMA,
    )
    interactions_with_date = interactions.withColumn(
        "publish_date", utc_date(col("publish_time"))
    )
    dimensions = ["publish_date", "surface", "event_type"]
    cube = build_surface_cube(interactions)
    assert not re.search(
        r"Exchange (?=.*actor_id)(?=.*(publish_date|summed))", get_physical_plan(cube)
    )
    expected = interactions_with_date.cube(*dimensions).agg(
        count("*"), count_distinct("actor_id")
    )
    assert_same_rows(cube.select(*dimensions, "interactions", "actors"), expected)
