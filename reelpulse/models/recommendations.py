"""Reel recommendations using social collaborative filtering.

A reel's score for a user is its global popularity (``pull``), boosted by votes from the user's friends who
engaged with it. Popularity is the number of users who first engaged with the reel around the user's last
active day, plus a small all-time term. Votes from friends with larger audiences are down-weighted.

Only three candidate sets are scored per user: their friends' reels, trending reels and the all-time most
popular reels. Each popularity ranking supplies enough candidates to fill the top N with unseen reels,
so no reel outside the candidate sets can outrank the results.

The user and reel tables grow with the data, so they use shuffle joins rather than broadcast joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    sqrt,
    struct,
)

from reelpulse.functions.times import DAY_MS, period_index
from reelpulse.operators.fan_out import fan_out, count_fan_out_rows
from reelpulse.operators.rows import explode_parameter_grid, union_all
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import force_shuffle_join, skew_join
from reelpulse.scaling.ordered import running_totals, top_n_per_key
from reelpulse.scaling.ranges import explode_range
from reelpulse.scaling.sizes import choose_partition_count
from reelpulse.storage import snapshot

_USER_REEL_KEY = ["user_id", "reel_id"]

_DAYS_AROUND = (0, 1, 2)
_ALL_TIME_WEIGHT = 0.02
_FRIEND_WEIGHT = 3.0

# All-time popularity is stored under a sentinel day that no real timestamp can produce.
_ALL_TIME_SENTINEL = 2**62


def first_engagements(events: DataFrame) -> DataFrame:
    """Return the earliest quality event time, as ``first_ms``, for each ``user_id`` and ``reel_id``."""
    return events.groupBy(col("actor_id").alias("user_id"), "reel_id").agg(
        F.min("event_timestamp").alias("first_ms")
    )


def hold_out_latest(
    engagements: DataFrame, min_reels: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Hold out the latest reel of each user with at least ``min_reels``; return the training set and held-out pairs."""
    engagements = snapshot(engagements, "engagements")
    latest = (
        engagements.groupBy("user_id")
        .agg(
            F.max(struct("first_ms", "reel_id"))["reel_id"].alias("reel_id"),
            count("*").alias("reels"),
        )
        .filter(col("reels") >= min_reels)
    )
    held_out = snapshot(latest.select(*_USER_REEL_KEY), "held-out")
    return (
        engagements.join(force_shuffle_join(held_out), _USER_REEL_KEY, "left_anti"),
        held_out,
    )


def recommend(
    engagements: DataFrame, links: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` unseen reels for each of ``users`` with at least one engagement."""
    history = snapshot(
        engagements.select(
            *_USER_REEL_KEY, period_index(col("first_ms"), DAY_MS).alias("day")
        ),
        "history",
    )
    profiles = snapshot(
        history.groupBy("user_id")
        .agg(F.max("day").alias("day"), count("*").alias("seen"))
        .join(force_shuffle_join(users), "user_id", "left_semi"),
        "user-profiles",
    )
    all_time = history.groupBy("reel_id").agg(
        (_ALL_TIME_WEIGHT * count("*")).alias("pull")
    )
    rolling_counts = (
        history.select("reel_id", "day", explode_parameter_grid(ahead=_DAYS_AROUND))
        .groupBy("reel_id", (col("day") - col("ahead")).alias("day"))
        .agg(count("*").alias("uptake"))
    )
    daily_score = col("uptake") + col("pull")
    daily = skew_join(rolling_counts, force_shuffle_join(all_time), ["reel_id"]).select(
        "day", "reel_id", daily_score.alias("pull")
    )
    popularity = snapshot(
        daily.unionByName(all_time.withColumn("day", lit(_ALL_TIME_SENTINEL))),
        "reel-charts",
    )
    user_links = links.select("actor_id", col("viewer_id").alias("user_id"))
    audience = snapshot(
        skew_join(user_links, force_shuffle_join(profiles.drop("seen")), ["user_id"]),
        "audience",
    )
    actor_reels = history.select(col("user_id").alias("actor_id"), "reel_id")
    candidate_dfs = [
        _friend_votes(actor_reels, links, audience, popularity),
        _popular_candidates(profiles, popularity, top_n),
        history.select(*_USER_REEL_KEY, lit(True).alias("seen")),
    ]
    estimated_rows = (
        count_fan_out_rows(actor_reels, audience)
        + 3 * history.count()
        + 2 * top_n * profiles.count()
    )
    num_partitions = choose_partition_count(history.sparkSession, estimated_rows)
    hot_users = HotKeys(
        actor_reels,
        ["user_id"],
        lambda sample: skew_join(sample, force_shuffle_join(audience), ["actor_id"]),
    )
    return hot_users.split(
        union_all(candidate_dfs),
        ordinary=lambda candidates: _rank_unseen_reels(
            candidates.repartition(num_partitions, "user_id"), top_n
        ),
        hot=lambda candidates: _rank_unseen_reels(candidates, top_n),
    )


def _rank_unseen_reels(candidates: DataFrame, top_n: int) -> DataFrame:
    # All-time popularity excludes ``uptake``. This only affects reels that are in no other candidate set,
    # and those are too low in the daily ranking to reach the top N.
    votes = coalesce(F.sum("vote").cast("double"), lit(0.0))
    score = log(F.max("pull")) + _FRIEND_WEIGHT * log1p(votes)
    scored = candidates.groupBy(*_USER_REEL_KEY).agg(
        score.alias("score"), count("seen").alias("times_seen")
    )
    unseen = scored.filter(col("times_seen") == 0)
    top_reels = top_n_per_key(
        unseen, ["user_id"], [desc("score"), "reel_id"], top_n, "reel_rank"
    )
    return top_reels.select("user_id", "reel_rank", "reel_id", "score")


def _friend_votes(
    actor_reels: DataFrame, links: DataFrame, audience: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return each friend's ``vote`` for a reel, with the reel's ``pull`` on the target user's last active day."""
    # Decimal sums are order-independent, which keeps ties and ranks deterministic.
    weights = links.groupBy("actor_id").agg(
        (3.0 / sqrt(count("*") + 2)).cast("decimal(8, 6)").alias("vote")
    )
    all_time = popularity.filter(col("day") == _ALL_TIME_SENTINEL).select(
        "reel_id", col("pull").alias("least_pull")
    )
    votes = skew_join(
        skew_join(actor_reels, force_shuffle_join(weights), ["actor_id"]),
        force_shuffle_join(all_time),
        ["reel_id"],
    )
    user_votes = skew_join(
        fan_out(votes, audience),
        force_shuffle_join(popularity),
        ["reel_id", "day"],
        "left",
    )
    return user_votes.select(
        *_USER_REEL_KEY, "vote", coalesce("pull", "least_pull").alias("pull")
    )


def _popular_candidates(
    profiles: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Select enough top daily and all-time reels per user for each ranking to supply ``top_n`` unseen reels."""
    rank_input = popularity.withColumns({"weaker": -col("pull"), "one": lit(1)})
    ranked = running_totals(
        rank_input, ["day"], ["weaker", "reel_id"], {"place": "one"}
    )
    user_days = profiles.select(
        "user_id", "seen", explode(array("day", lit(_ALL_TIME_SENTINEL))).alias("day")
    )
    user_ranks = explode_range(user_days, "place", lit(1), col("seen") + top_n)
    return skew_join(user_ranks, force_shuffle_join(ranked), ["place", "day"]).select(
        *_USER_REEL_KEY, (-col("weaker")).alias("pull")
    )
