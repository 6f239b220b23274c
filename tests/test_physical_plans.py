"""Physical plan regression tests for the core transformations of the buzz and toxicity jobs."""

import re

import pytest

from reelpulse.functions.times import MINUTE_MS
from reelpulse.operators import buzz, toxicity
from reelpulse.operators.messages import decode
from reelpulse.operators.scoring import filter_toxic
from reelpulse.rules import BUZZ
from reelpulse.scaling.ordered import top_n_per_key
from reelpulse.scaling.sizes import TASK_ROWS_SETTING
from reelpulse.schemas import INTERACTION_SCHEMA
from reelpulse.sources import datasets
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    create_dataframe,
    create_session,
)


@pytest.fixture
def tables(spark, data_root):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    return create_session(spark, untruncated_plan_conf), str(data_root / "sf0.001")


def test_quality_filter_is_pushed_down_to_scan(tables):
    plan = get_physical_plan(
        buzz.notifications(
            datasets.read_quality_events(*tables), datasets.read_stored_links(*tables)
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(watch_time_ms,2000\)", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_non_skewed_pairs_are_shuffled_once_after_fan_out(tables):
    plan = get_physical_plan(
        buzz.notifications(
            datasets.read_quality_events(*tables), datasets.read_stored_links(*tables)
        )
    )
    assert plan.partition("Join")[0].count("Exchange") == 1


def test_toxicity_windows_are_partially_aggregated_before_single_shuffle(tables):
    plan = get_physical_plan(
        toxicity.to_alerts(
            toxicity.aggregate_event_time_windows(
                datasets.read_scored_comments(*tables)
            )
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle and "comment_text" not in after_shuffle


def test_filter_on_decoded_fields_does_not_reparse_json(tables):
    events_df = decode(
        datasets.read_table(*tables, "interaction_messages"), INTERACTION_SCHEMA
    )
    assert (
        get_physical_plan(events_df.filter(BUZZ.is_quality())).count("from_json(") == 2
    )


def test_toxicity_filter_evaluates_score_once(tables):
    plan = get_physical_plan(
        filter_toxic(datasets.read_scored_comments(*tables)).select("user_id")
    )
    assert plan.count("lower(") == 1


def test_top_n_per_key_applies_limit_before_shuffle(tables):
    plan = get_physical_plan(
        top_n_per_key(
            datasets.read_comments(*tables), ["post_id"], ["publish_time"], 5, "rank"
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize("viewers", [3, 6])
def test_sliding_windows_explode_after_shuffle_and_partitions_scale_with_fan_out(
    spark, viewers
):
    session = create_session(spark, {TASK_ROWS_SETTING: "12"})
    rows = [
        (actor, "r", minute * MINUTE_MS)
        for actor, minute in [("ann", 0), ("ann", 1), ("ann", 30), ("bob", 45)]
    ]
    events_df = create_dataframe(
        session, rows, "actor_id string, reel_id string, event_timestamp long"
    )
    edges = [
        (actor, f"v{viewer}") for actor in ("ann", "bob") for viewer in range(viewers)
    ]
    windows_df = buzz.sliding_windows(
        events_df, create_dataframe(session, edges, "actor_id string, viewer_id string")
    )
    after_shuffle, _, shuffle = get_physical_plan(windows_df).partition("Exchange ")
    assert "explode" in after_shuffle
    assert re.match(
        rf"hashpartitioning\(viewer_id#\d+, reel_id#\d+, {viewers}\)", shuffle
    )
    counts = [(0, 2, 4), (15 * MINUTE_MS, 2, 2), (30 * MINUTE_MS, 2, 2)]
    assert_same_rows(
        windows_df,
        [
            (f"v{viewer}", "r", *window)
            for viewer in range(viewers)
            for window in counts
        ],
    )
