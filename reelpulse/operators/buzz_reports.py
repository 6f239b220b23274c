"""Buzz reports: recommendations, alert conversion, threshold tuning and reel reach."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline_outer,
    lit,
    struct,
    try_divide,
)

from reelpulse.functions.sketches import distinct_sketch, estimate_union
from reelpulse.functions.times import DAY_MS, follows_within
from reelpulse.operators.buzz import first_alerts
from reelpulse.operators.fan_out import VIEWER_REEL_KEYS, fan_out, pre_aggregate_events
from reelpulse.operators.graph_algorithms import resolve_roots
from reelpulse.operators.rows import explode_parameter_grid, fill_missing_settings
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import first_per_key, top_n_per_key
from reelpulse.storage import snapshot


def first_visits(interactions: DataFrame) -> DataFrame:
    """Return the earliest interaction time (``visit_ms``) per user (``viewer_id``) and reel."""
    return interactions.groupBy(col("actor_id").alias("viewer_id"), "reel_id").agg(
        F.min("event_timestamp").alias("visit_ms")
    )


def alert_outcomes(
    interactions: DataFrame,
    links: DataFrame,
    rules: BuzzRules = BUZZ,
    within_ms: int = DAY_MS,
) -> DataFrame:
    """Return each first alert with flags for whether the viewer had ``already_seen`` the reel or ``responded`` in time."""
    alerts = first_alerts(interactions.filter(rules.is_quality()), links, rules)
    alert_ms = col("alert_ms")
    visit_ms = col("visit_ms")
    outcome_columns = {
        "already_seen": coalesce(visit_ms <= alert_ms, lit(False)),
        "responded": follows_within(alert_ms, visit_ms, within_ms),
    }
    return (
        alerts.join(first_visits(interactions), list(VIEWER_REEL_KEYS), "left")
        .withColumns(outcome_columns)
        .drop("visit_ms")
    )


def conversion_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the first-alert conversion rate per reel, among viewers who had not already seen it."""
    eligible_count = col("alerted") - col("already_seen")
    return (
        outcomes.groupBy("reel_id")
        .agg(
            count("*").alias("alerted"),
            count_if("already_seen").alias("already_seen"),
            count_if("responded").alias("converted"),
        )
        .withColumn("conversion_rate", try_divide("converted", eligible_count))
    )


def top_unseen_reels(
    interactions: DataFrame, links: DataFrame, rules: BuzzRules = BUZZ, limit: int = 5
) -> DataFrame:
    """Return each viewer's top unseen reels, ranked by the number of friends who engaged with them."""
    latest_engagements = (
        interactions.filter(rules.is_quality())
        .groupBy("actor_id", "reel_id")
        .agg(F.max("event_timestamp").alias("latest_ms"))
    )
    unseen_reels = (
        fan_out(latest_engagements, links)
        .groupBy(*VIEWER_REEL_KEYS)
        .agg(count("*").alias("friends"), F.max("latest_ms").alias("latest_ms"))
        .filter(col("friends") >= rules.min_count)
        .join(first_visits(interactions), list(VIEWER_REEL_KEYS), "left_anti")
    )
    top_reels = top_n_per_key(
        unseen_reels,
        ["viewer_id"],
        [desc("friends"), desc("latest_ms"), "reel_id"],
        limit,
        "reel_rank",
    )
    return top_reels.select("viewer_id", "reel_rank", "reel_id", "friends", "latest_ms")


def threshold_sweep(
    interactions: DataFrame,
    links: DataFrame,
    watch_thresholds_ms: Sequence[int] = (0, 1000, 2000, 5000, 10000),
    min_counts: Sequence[int] = (2, 3, 5, 10),
) -> DataFrame:
    """Compute alert volume for each threshold pair, using one fan-out with a count per watch-time threshold.

    ``inflated_pairs`` counts the viewer-reel pairs that reach ``min_count`` only through repeated events or
    duplicate edges, with too few distinct friends.
    """
    count_columns = {
        threshold_ms: f"events_{index}"
        for index, threshold_ms in enumerate(watch_thresholds_ms)
    }
    actor_counts = (
        interactions.filter(BuzzRules(min(watch_thresholds_ms)).is_quality())
        .groupBy("actor_id", "reel_id")
        .agg(
            *(
                count_if(BuzzRules(threshold_ms).is_quality()).alias(name)
                for threshold_ms, name in count_columns.items()
            )
        )
    )
    threshold_aggs = (
        struct(
            lit(threshold_ms).alias("watch_cut_ms"),
            F.sum(col(name) * col("copies")).alias("total"),
            count_if(col(name) > 0).alias("friends"),
        )
        for threshold_ms, name in count_columns.items()
    )
    total = col("total")
    min_count = col("min_count")
    alert_volumes = (
        fan_out(actor_counts, links)
        .groupBy(*VIEWER_REEL_KEYS)
        .agg(array(*threshold_aggs).alias("outcomes"))
        .select("viewer_id", inline_outer("outcomes"))
        .filter(total >= min(min_counts))
        .select("*", explode_parameter_grid(min_count=min_counts))
        .filter(total >= min_count)
        .groupBy("watch_cut_ms", "min_count")
        .agg(
            count("*").alias("pairs"),
            F.sum(total - min_count + 1).alias("notifications"),
            count_distinct("viewer_id").alias("viewers"),
            count_if(col("friends") < min_count).alias("inflated_pairs"),
        )
    )
    return fill_missing_settings(
        alert_volumes,
        explode_parameter_grid(watch_cut_ms=watch_thresholds_ms, min_count=min_counts),
    )


def friend_reach(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Count engaged users and estimate the distinct viewers reached, per reel.

    Each actor's friends are aggregated into a bounded-size sketch, which avoids a fan-out.
    """
    audience_sketches = edges.groupBy("actor_id").agg(
        distinct_sketch("friend_id").alias("audience")
    )
    return (
        skew_join(pre_aggregate_events(events), audience_sketches, ["actor_id"], "left")
        .groupBy("reel_id")
        .agg(
            F.sum("weight").alias("quality_interactions"),
            count("*").alias("engaged_users"),
            estimate_union(col("audience")).alias("reached_viewers"),
        )
    )


def cascades(events: DataFrame, links: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Return each user's parent, root and depth in each reel's engagement cascade.

    A user's parent is the friend whose first engagement most recently preceded theirs, within ``within_ms``.
    """
    first_engagements = snapshot(
        events.groupBy("reel_id", col("actor_id").alias("user_id")).agg(
            F.min("event_timestamp").alias("first_ms")
        ),
        "first-engagements",
    )
    engagement_keys = ["reel_id", "user_id"]
    exposures = fan_out(
        first_engagements.toDF("reel_id", "actor_id", "parent_ms"), links
    ).select(
        "reel_id",
        col("viewer_id").alias("user_id"),
        col("actor_id").alias("parent_id"),
        "parent_ms",
    )
    candidate_parents = skew_join(exposures, first_engagements, engagement_keys).filter(
        follows_within(col("parent_ms"), col("first_ms"), within_ms)
    )
    parents = first_per_key(
        candidate_parents, engagement_keys, [desc("parent_ms"), "parent_id"]
    )
    roots = resolve_roots(parents.select(*engagement_keys, "parent_id"), ["reel_id"])
    return first_engagements.join(roots, engagement_keys, "left").select(
        *engagement_keys,
        "first_ms",
        "parent_id",
        coalesce("root_id", "user_id").alias("root_id"),
        coalesce("depth", lit(0)).alias("depth"),
    )
