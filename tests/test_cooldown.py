import random

import pytest

from reelpulse.operators.cooldown import apply_cooldown
from reelpulse.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from tests.helpers import assert_same_rows, create_dataframe

STEPS_SCHEMA = (
    "viewer_id string, event_timestamp long, reel_id string, total long, weight long"
)


@pytest.mark.parametrize("hot_key_rows", [1000, 2], ids=["walking", "leaping"])
def test_cooldown_emits_at_most_one_notification_per_period(splitting, hot_key_rows):
    splitting.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
    splitting.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(9)
    viewers = ["busy"] * 150 + ["quiet", "calm", ""] * 6
    steps = [
        (viewer, rng.randrange(120), f"r{i}", 3, i % 3 + 1)
        for i, viewer in enumerate(viewers)
    ]
    steps += [
        ("busy", -(2**63), "r", 2, 1),
        ("busy", 2**63 - 1, "r", 3, 1),
        ("below the threshold", 0, "r", 1, 1),
    ]

    expected = []
    for viewer, timestamp_ms, reel, total, weight in sorted(steps):
        for count in range(max(total - weight + 1, 2), total + 1):
            if (
                expected
                and expected[-1][0] == viewer
                and timestamp_ms - expected[-1][1] < 10
            ):
                expected[-1][-1] += 1
            else:
                expected.append([viewer, timestamp_ms, reel, count, 0])
    assert_same_rows(
        apply_cooldown(
            create_dataframe(splitting, steps, STEPS_SCHEMA), cooldown_ms=10
        ),
        expected,
    )
