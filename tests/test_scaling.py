"""Tests that the skew-handling utilities match brute-force results and split hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    md5,
    spark_partition_id,
    when,
)

from reelpulse.scaling import hot_keys
from reelpulse.scaling.hot_keys import HOT_KEY_ROWS_SETTING, HotKeys
from reelpulse.scaling.joins import KeySalter, salted_join, skew_join
from reelpulse.scaling.ordered import as_of_join, running_totals, sessionize
from reelpulse.scaling.side_table import SideTable
from reelpulse.storage import scratch
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    create_dataframe,
)


def generate_skewed_times(seed, span=400):
    rng = random.Random(seed)
    keys = ["hot"] * 120 + ["warm"] * 30 + [f"k{i}" for i in range(30)] * 3
    return [(key, rng.randrange(-span, span)) for key in keys]


def get_route_by_key(df):
    def tag_with_route(route):
        return lambda subset_df: subset_df.select(
            "key", lit(route).alias("route")
        ).distinct()

    return dict(
        to_multiset(
            HotKeys(df, ["key"]).split(
                df, ordinary=tag_with_route("ordinary"), hot=tag_with_route("hot")
            )
        ).elements()
    )


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in to_multiset(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_sampling_detects_hot_key(splitting):
    splitting.conf.set(HOT_KEY_ROWS_SETTING, "3000")
    df = splitting.range(30_000).select(
        when(col("id") < 10_000, -1).otherwise(col("id") % 100).alias("key")
    )
    assert get_route_by_key(df) == dict.fromkeys(range(100), "ordinary") | {-1: "hot"}


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    spark.range(3_000_000).select(lit("one actor").alias("key")).write.parquet(
        str(tmp_path / "tiny")
    )
    assert get_route_by_key(spark.read.parquet(str(tmp_path / "tiny"))) == {
        "one actor": "hot"
    }


def test_all_keys_are_treated_as_hot_when_max_listed_keys_is_exceeded(
    splitting, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", 1)
    assert set(
        get_route_by_key(
            create_dataframe(
                splitting, generate_skewed_times(0), "key string, time bigint"
            )
        ).values()
    ) == {"hot"}


def test_running_totals(splitting):
    rows = [
        (key, time, time % 3) for key, time in sorted(set(generate_skewed_times(1)))
    ]
    totals, expected = Counter(), []
    for key, time, weight in rows:
        totals[key] += weight
        expected.append((key, time, weight, totals[key]))
    df = create_dataframe(
        splitting, rows[::-1], "key string, time bigint, weight bigint"
    )
    assert_same_rows(
        running_totals(df, ["key"], ["time"], {"total": "weight"}), expected
    )


def test_running_totals_splits_hot_key_across_partitions(splitting):
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = splitting.range(5000).select(
        lit("hot").alias("key"), "id", lit(1).alias("weight")
    )
    totals_df = running_totals(df, ["key"], ["id"], {"total": "weight"})
    assert get_max_partition_fraction(totals_df.filter("total = id + 1")) < 0.7


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(splitting, forward):
    rows = [*generate_skewed_times(2, span=40), ("unlisted", 0)]
    history = [
        (key, since, i)
        for i, (key, since) in enumerate(generate_skewed_times(3, span=30))
    ]
    sign = -1 if forward else 1

    def get_value_as_of(key, time):
        candidates = [
            (sign * since, value)
            for history_key, since, value in history
            if history_key == key and sign * since <= sign * time
        ]
        return max(candidates, default=(0, None))[1]

    joined_df = as_of_join(
        create_dataframe(splitting, rows, "key string, time bigint"),
        create_dataframe(splitting, history, "key string, since bigint, value int"),
        ["key"],
        at=col("time"),
        since=col("since"),
        values=["value"],
        forward=forward,
    )
    assert_same_rows(joined_df, [(*row, get_value_as_of(*row)) for row in rows])


def test_sessionize(splitting):
    rows = sorted(
        [
            *generate_skewed_times(4),
            ("hot", -(2**63)),
            ("hot", 2**63 - 1),
            ("k0", -(2**63)),
            ("k0", 2**63 - 1),
        ]
    )
    expected = []
    for key, time in rows:
        is_same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= 7
        )
        expected.append((key, time, expected[-1][2] if is_same_session else time))
    sessionized_df = sessionize(
        create_dataframe(splitting, rows, "key string, time bigint"), ["key"], "time", 7
    )
    assert_same_rows(sessionized_df.select("key", "time", "session_start"), expected)


def test_salted_join_matches_regular_join(splitting):
    left = generate_skewed_times(5)
    right = generate_skewed_times(6)
    input_dfs = create_dataframe(
        splitting, left, "key string, a int"
    ), create_dataframe(splitting, right, "key string, b int")
    joined_df = salted_join(*input_dfs, ["key"])
    assert_same_rows(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


def test_salted_join_splits_hot_key_across_partitions(splitting):
    splitting.conf.set("spark.sql.shuffle.partitions", "16")
    splitting.conf.set(HOT_KEY_ROWS_SETTING, "5000")
    friends_df = splitting.range(9000).select(
        greatest(col("id") - 3000, lit(0)).alias("key"), "id"
    )
    events_df = splitting.range(300).select(
        greatest(col("id") - 100, lit(0)).alias("key")
    )
    assert get_max_partition_fraction(events_df.join(friends_df, "key")) > 0.9
    assert get_max_partition_fraction(salted_join(events_df, friends_df, ["key"])) < 0.2


def test_all_hot_keys_are_salted_when_max_listed_keys_is_exceeded(
    splitting, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", 2)
    rows = [*((key, i) for key in "abcde" for i in range(40)), ("small", 0)]
    lookup_df = create_dataframe(splitting, rows, "key string, value int")
    is_salted_df = (
        KeySalter(lookup_df, ["key"])
        .divide(lookup_df)
        .groupBy("key")
        .agg(count_distinct(KeySalter.COLUMN) > 1)
    )
    assert_same_rows(is_salted_df, {(key, key != "small") for key, _ in rows})

    side_table = SideTable(lookup_df, ["key"])
    batch_df = create_dataframe(
        splitting, [("a",), ("e",), ("e",), ("small",)], "key string"
    )
    for _ in range(2):
        with scratch():
            assert_same_rows(side_table.join(batch_df), batch_df.join(lookup_df, "key"))
    side_table.release()


def test_skew_join_lets_aqe_split_skewed_partition(splitting):
    splitting.conf.set("spark.sql.shuffle.partitions", "32")
    splitting.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    splitting.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = splitting.range(30_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("text")
    )
    joined_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_limit",
    ["-1", "10k", "10m"],
    ids=["both large", "small batch", "both small"],
)
def test_side_table_join_matches_regular_join(splitting, how, broadcast_limit):
    splitting.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    lookup_df = splitting.range(0, 10_000, 2).withColumn("value", -col("id"))
    batch_df = splitting.range(60).select(
        when(col("id") < 30, col("id") % 2).otherwise(col("id")).alias("id")
    )
    side_table = SideTable(lookup_df, ["id"])
    for _ in range(2):
        assert_same_rows(
            side_table.join(batch_df, how), batch_df.join(lookup_df, "id", how)
        )
    side_table.release()


def test_subsequent_batches_do_not_reshuffle_side_table(splitting):
    side_table = SideTable(
        splitting.range(1000).select((col("id") % 100).alias("key"), "id"), ["key"]
    )
    side_table.join(splitting.range(1).toDF("key"))
    joined_df = side_table.join(splitting.range(50).toDF("key"))
    assert len(joined_df.collect()) == 500
    plan_above_cache_scan = get_physical_plan(joined_df).partition("InMemoryTableScan")[
        0
    ]
    assert plan_above_cache_scan.count("Exchange") == 1
    side_table.release()
