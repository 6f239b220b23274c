"""Check that approximate or loosely specified query results stay within bounds computed by brute force."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import numpy as np
import pytest

from reelpulse.plans.registry import build_sql
from tests.helpers import assert_same_rows, to_multiset

pytestmark = pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])

INTERACTIONS_SUBQUERY = f"({build_sql('archived_interactions')})"
COMMENTS_SUBQUERY = f"({build_sql('archived_comments')})"
SCORED_COMMENTS_SUBQUERY = f"({build_sql('scored_comments')})"


def group_values_by_key(table):
    """Group the last column's values into lists, keyed by the remaining columns."""
    values_by_key = defaultdict(list)
    for *key, value in to_multiset(table).elements():
        values_by_key[tuple(key)].append(value)
    return values_by_key


def assert_approx_percentiles(estimates, values):
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
            values
        )


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


@pytest.mark.parametrize("query", ["buzz_detection_job"])
def test_buzz_job_emits_all_notifications_with_iso_timestamps(result, sql):
    assert_same_rows(
        result.drop("buzz_session_ended_at"),
        sql(build_sql("live_notifications")).drop("alert_time"),
    )
    for timestamp in set(result["buzz_session_ended_at"].to_pylist()):
        assert f"{np.datetime64(timestamp.removesuffix('Z'), 'ms')}Z" == timestamp


@pytest.mark.parametrize("query", ["export_comments_json"])
def test_exported_comments_round_trip_through_json(result, sql):
    fields = ["event_id", "event_timestamp", "user_id", "post_id", "comment_text"]
    decoded = []
    for event_id, publish_time, payload in to_multiset(result).elements():
        assert "\n" not in payload and "\r" not in payload
        assert list(json.loads(payload)) == fields
        decoded.append((event_id, publish_time, *json.loads(payload).values()))
    assert_same_rows(
        decoded,
        sql(
            f"SELECT event_id AS id, publish_time, {', '.join(fields)} FROM {COMMENTS_SUBQUERY}"
        ),
    )


@pytest.mark.parametrize("query", ["watch_time_percentiles"])
def test_watch_time_percentiles(result, sql):
    watch_times = group_values_by_key(
        sql(
            f"SELECT reel_id, event_type, watch_time_ms FROM {INTERACTIONS_SUBQUERY} WHERE watch_time_ms >= 0"
        )
    )
    for reel, event_type, count, count_above_threshold, *estimates in to_multiset(
        result
    ).elements():
        values = watch_times.pop((reel, event_type))
        assert (count, count_above_threshold) == (
            len(values),
            sum(value > 2000 for value in values),
        )
        assert_approx_percentiles(estimates, values)
    assert not watch_times


@pytest.mark.parametrize("query", ["delivery_lag_percentiles"])
def test_delivery_lag_percentiles(result, sql):
    columns = "date_trunc('hour', publish_time), epoch_us(publish_time) // 1000 - event_timestamp"
    feeds = {"interactions": INTERACTIONS_SUBQUERY, "comments": COMMENTS_SUBQUERY}
    lags = group_values_by_key(
        sql(
            " UNION ALL ".join(
                f"SELECT '{feed}', {columns} FROM {subquery}"
                for feed, subquery in feeds.items()
            )
        )
    )
    for feed, hour, count, negative_lag_count, *estimates in to_multiset(
        result
    ).elements():
        values = lags.pop((feed, hour))
        assert (count, negative_lag_count) == (
            len(values),
            sum(value < 0 for value in values),
        )
        assert_approx_percentiles(estimates, values)
    assert not lags


@pytest.mark.parametrize("query", ["reel_friend_reach_approx"])
def test_friend_reach(result, sql):
    actors = group_values_by_key(
        sql(f"SELECT reel_id, actor_id FROM {INTERACTIONS_SUBQUERY} WHERE quality")
    )
    viewers = group_values_by_key(
        sql(f"SELECT DISTINCT reel_id, viewer_id FROM ({build_sql('heard_events')})")
    )
    for reel, count, engaged_count, reach in to_multiset(result).elements():
        reel_actors = actors.pop((reel,))
        assert (count, engaged_count, reach) == (
            len(reel_actors),
            len(set(reel_actors)),
            approx_count(len(viewers[(reel,)])),
        )
    assert not actors


@pytest.mark.parametrize("query", ["rolling_active_users_approx"])
def test_rolling_active_users(result, sql):
    users = dict(
        group_values_by_key(
            sql(
                f"SELECT surface, publish_time::DATE, actor_id FROM {INTERACTIONS_SUBQUERY}"
            )
        )
    )
    assert result.num_rows == len(users)
    for surface, day, count, dau, wau in to_multiset(result):
        weekly_users = {
            user
            for days_ago in range(7)
            for user in users.get((surface, day - timedelta(days_ago)), [])
        }
        daily_users = users[surface, day]
        assert (count, dau, wau) == (
            len(daily_users),
            approx_count(len(set(daily_users))),
            approx_count(len(weekly_users)),
        )


@pytest.mark.parametrize("query", ["hot_reels_stream_approx"])
def test_hot_reels(result, sql):
    reported = {
        (day, reel): (total, estimate)
        for day, reel, total, estimate in to_multiset(result)
    }
    assert len(reported) == result.num_rows
    for (day,), reels in group_values_by_key(
        sql(f"SELECT publish_time::DATE, reel_id FROM {INTERACTIONS_SUBQUERY}")
    ).items():
        for reel, count in Counter(reels).items():
            if (day, reel) in reported:
                assert count >= 0.005 * len(reels)
                assert reported.pop((day, reel)) == (
                    len(reels),
                    pytest.approx(count, abs=0.005 * len(reels)),
                )
            else:
                assert count <= 0.01 * len(reels)
    assert not reported


@pytest.mark.parametrize("query", ["comment_scores_noisy"])
def test_noise_is_gaussian_and_deterministic_per_event_id(result, sql):
    assert_same_rows(
        result.select(["event_id", "base_score"]),
        sql(f"SELECT event_id, base_score FROM {SCORED_COMMENTS_SUBQUERY}"),
    )
    noise_by_event = {}
    for row in result.to_pylist():
        assert noise_by_event.setdefault(row["event_id"], row["noise"]) == row["noise"]
        score = (
            None
            if row["base_score"] is None
            else min(max(row["base_score"] + row["noise"], 0), 1)
        )
        assert (row["toxicity_score"], row["toxic"]) == (
            score,
            score is not None and score > 0.5,
        )
    if noise_by_event:
        noise = np.array(list(noise_by_event.values()))
        error_scale = 1 / math.sqrt(len(noise_by_event))
        assert noise.mean() == pytest.approx(0, abs=0.5 * error_scale)
        assert noise.std() == pytest.approx(0.1, abs=0.4 * error_scale)
        assert (abs(noise) <= 0.1).mean() == pytest.approx(
            0.6827, abs=2.5 * error_scale
        )


@pytest.mark.parametrize("query", ["flag_chance_under_noise"])
def test_flag_probability(result, sql):
    scores = group_values_by_key(
        sql(f"SELECT post_id, bucket_start, base_score FROM {SCORED_COMMENTS_SUBQUERY}")
    )
    for row in result.to_pylist():
        bucket_scores = scores.pop(
            (row["post_id"], row["bucket_start"].astimezone(UTC).replace(tzinfo=None))
        )
        toxic_count_pmf = np.ones(1)
        for score in bucket_scores:
            toxic_prob = (
                0 if score is None else statistics.NormalDist(0.5, 0.1).cdf(score)
            )
            toxic_count_pmf = np.convolve(toxic_count_pmf, [1 - toxic_prob, toxic_prob])
        is_flagged = np.arange(len(bucket_scores) + 1) / len(bucket_scores) > 0.3
        assert row["total_comments"] == len(bucket_scores)
        assert (
            row["flagged"]
            == is_flagged[sum((score or 0) > 0.5 for score in bucket_scores)]
        )
        assert row["flag_chance"] == pytest.approx(
            toxic_count_pmf[is_flagged].sum(), abs=0.002
        )
    assert not scores
