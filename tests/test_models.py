"""Tests that the models have no temporal data leakage and that rankings match a brute-force search over all reels."""

import math
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelpulse.functions.times import DAY_MS, epoch_ms
from reelpulse.models.recommendations import recommend
from reelpulse.plans.learned.archive import buzz_response_model, toxicity_classifier
from tests.helpers import assert_same_rows, get_physical_plan, create_dataframe


def test_future_labels_do_not_leak_into_classifier(spark, data_root, tmp_path):
    reviews = pq.read_table(data_root / "sf0.01/comment_reviews.parquet")
    is_future = pc.greater_equal(
        reviews["reviewed_at"], datetime(2025, 3, 13, tzinfo=UTC)
    )
    flipped_reviews = reviews.drop("is_toxic").append_column(
        "is_toxic", pc.xor(reviews["is_toxic"], is_future)
    )
    pq.write_table(flipped_reviews, tmp_path / "comment_reviews.parquet")
    baseline, perturbed = (
        dict(
            toxicity_classifier(spark, str(data_dir))
            .select("review_id", "toxicity_probability")
            .collect()
        )
        for data_dir in (data_root / "sf0.01", tmp_path)
    )
    assert baseline and perturbed == pytest.approx(baseline, abs=1e-6)


def test_future_events_do_not_leak_into_response_model(spark, data_root, tmp_path):
    cutoff_ms = epoch_ms("2025-03-14T12:00Z")
    events = pq.read_table(data_root / "sf0.01/reel_interactions.parquet")
    pq.write_table(
        events.filter(pc.field("event_timestamp") < cutoff_ms),
        tmp_path / "reel_interactions.parquet",
    )
    pq.write_table(
        pq.read_table(data_root / "sf0.01/friend_edges.parquet"),
        tmp_path / "friend_edges.parquet",
    )
    runs = (
        buzz_response_model(spark, str(data_dir)).collect()
        for data_dir in (data_root / "sf0.01", tmp_path)
    )
    baseline, perturbed = (
        {row[:2]: row.response_probability for row in run if row.alert_ms < cutoff_ms}
        for run in runs
    )
    assert baseline and perturbed == pytest.approx(baseline, abs=1e-6)


def test_recommends_best_unseen_reels_when_user_has_seen_daily_top_reels(spark):
    rng = random.Random(0)
    rows = [
        (f"f{i}", f"new{reel:02d}", 9 * DAY_MS)
        for reel in range(40)
        for i in range(50 - reel)
    ]
    rows += [
        (f"g{i}", f"new{reel:02d}", 0)
        for reel in range(40)
        for i in range(rng.randrange(150))
    ]
    rows += [(f"g{i}", f"old{reel:02d}", 0) for reel in range(40) for i in range(300)]
    rows += [("user", f"new{reel:02d}", 9 * DAY_MS) for reel in range(20)]
    total_counts = Counter(reel for _, reel, _ in rows)
    recent_counts = Counter(reel for _, reel, ms in rows if ms)
    unseen = set(total_counts) - {reel for user, reel, _ in rows if user == "user"}
    top_reels = sorted(
        (-math.log(recent_counts[reel] + 0.02 * total_counts[reel]), reel)
        for reel in unseen
    )[:10]
    engagements_df = create_dataframe(
        spark, rows, "user_id string, reel_id string, first_ms long"
    )
    links_df = create_dataframe(spark, [], "actor_id string, viewer_id string")
    users_df = create_dataframe(spark, [("user",)], "user_id string")
    expected = [
        ("user", rank, reel, -negated_score)
        for rank, (negated_score, reel) in enumerate(top_reels, start=1)
    ]
    assert_same_rows(recommend(engagements_df, links_df, users_df), expected)


def test_ranking_user_and_reel_tables_are_not_broadcast(spark):
    rows = [
        ("user", "seen", 0),
        ("ann", "liked", 9 * DAY_MS),
        ("bob", "fresh", 0),
        ("bob", "later", 9 * DAY_MS),
    ]
    engagements_df = create_dataframe(
        spark, rows, "user_id string, reel_id string, first_ms long"
    )
    links_df = create_dataframe(
        spark, [("ann", "user"), ("ann", "bob")], "actor_id string, viewer_id string"
    )
    recommendations_df = recommend(
        engagements_df, links_df, create_dataframe(spark, [("user",)], "user_id string")
    )
    assert re.findall(
        r"BroadcastHashJoin \[(\w+)", get_physical_plan(recommendations_df)
    ) == ["actor_id"]
    scores = [
        ("fresh", math.log(1.02)),
        ("liked", math.log(0.02) + 3 * math.log(2.5)),
        ("later", math.log(0.02)),
    ]
    assert_same_rows(
        recommendations_df,
        [
            ("user", rank, *scored_reel)
            for rank, scored_reel in enumerate(scores, start=1)
        ],
    )
