"""Detection of raids: coordinated toxic commenting by groups of users.

A *scene* is a (post, window) pair, and two users *co-occur* when both write a toxic comment in it. A self-join
on scene would be quadratic in the number of users on a viral post, although almost none of those
pairs co-occur on a second post. Each user is therefore matched by whichever exact strategy produces fewer rows:

- Join on *scene pairs*, two of a user's scenes on different posts. Users who share a scene pair
  co-occur on two posts, so this join produces no false positives.
- Join on individual scenes. This is cheaper for a user with many small scenes, and for a
  group that shares so many scenes that its members would match on every scene pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from reelpulse.operators.graph_algorithms import (
    symmetrize_links,
    connected_components,
    assign_group_ids,
    compute_two_core,
)
from reelpulse.operators.scoring import filter_toxic
from reelpulse.operators.toxicity import publish_window_start_ms
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.joins import salted_join, skew_join
from reelpulse.scaling.ordered import top_n_per_key
from reelpulse.storage import snapshot

_USER_KEYS = ["user_id"]
_SCENE_PAIR_KEYS = ["one", "two"]

# Enough users per scene set for them, and any partner of theirs, to meet the two-partner minimum.
_MAX_REPRESENTATIVES = 3


def partners(scored: DataFrame, rules: ToxicityRules = TOXICITY) -> DataFrame:
    """Find pairs ``user_a`` < ``user_b`` that co-occur on two or more posts, with shared post and scene counts."""
    return _find_partner_pairs(_build_scene_membership(scored, rules))


def with_connected_flag(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``connected`` flag indicating whether the two users share an edge in either direction."""
    friends = edges.select(
        least("actor_id", "friend_id").alias("user_a"),
        greatest("actor_id", "friend_id").alias("user_b"),
        lit(True).alias("connected"),
    )
    return pairs.join(friends.distinct(), ["user_a", "user_b"], "left").fillna(
        False, ["connected"]
    )


def find_raid_groups(scored: DataFrame, rules: ToxicityRules = TOXICITY) -> DataFrame:
    """Find connected groups in which every user has at least two partners within the group.

    Users with the same scene set (``squad``) are partners of each other and share all other partners. Only a few
    representatives per set are paired, and the first is weighted to account for the omitted users. Scenes in which
    a user has no partner are filtered out first, so that a raider's unrelated activity does not change their set.
    """
    membership = snapshot(
        _filter_candidate_scenes(_build_scene_membership(scored, rules)), "raid-scenes"
    )
    scene_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "scene")) for seed in range(2))
    )
    user_scene_sets = snapshot(
        membership.groupBy("user_id").agg(scene_set_hash.alias("squad")), "raid-squads"
    )
    ranked = top_n_per_key(
        user_scene_sets, ["squad"], _USER_KEYS, _MAX_REPRESENTATIVES, "rank"
    ).join(user_scene_sets.groupBy("squad").count(), "squad")
    omitted_count = when(
        col("rank") == 1, greatest(col("count") - _MAX_REPRESENTATIVES, lit(0))
    ).otherwise(0)
    representatives = snapshot(
        ranked.withColumn("absent", omitted_count), "raid-stand-ins"
    )

    pairs = _find_partner_pairs(
        snapshot(
            skew_join(membership, representatives, _USER_KEYS, "left_semi"),
            "raid-suspects",
        )
    )
    core = compute_two_core(
        pairs.select(col("user_a").alias("user_id"), col("user_b").alias("other_id"))
    )
    weights = representatives.select(
        col("user_id").alias("other_id"), (col("absent") + 1).alias("weight")
    )
    weighted_degrees = (
        skew_join(symmetrize_links(core), weights, ["other_id"])
        .groupBy("user_id")
        .agg(F.sum("weight").alias("met"))
    )
    labeled_sets = (
        representatives.filter("rank = 1")
        .join(weighted_degrees, "user_id")
        .join(connected_components(core), "user_id")
    )
    labeled_sets = labeled_sets.select(
        "squad", (col("met") + col("absent")).alias("partners"), "label"
    )
    raiders = snapshot(
        skew_join(user_scene_sets, labeled_sets, ["squad"]).drop("squad"), "raiders"
    )
    return assign_group_ids(raiders, "group_id", "group_size")


def _find_partner_pairs(membership: DataFrame) -> DataFrame:
    scene_pairs = _find_shared_scene_pairs(membership.filter("few_trails"))
    high_cost_users = (
        scene_pairs.groupBy("user_id", "company")
        .agg(F.sum("walkers").alias("cost"))
        .filter("cost > company")
    )
    by_scene = membership.filter(~col("few_trails")).unionByName(
        skew_join(membership, high_cost_users, _USER_KEYS, "left_semi")
    )
    by_scene_pair = skew_join(scene_pairs, high_cost_users, _USER_KEYS, "left_anti")
    return (
        _match_users_by_scene_pair(by_scene_pair)
        .unionByName(_match_users_by_scene(by_scene, membership))
        .distinct()
        .groupBy("user_a", "user_b")
        .agg(
            count_distinct("scene.post_id").alias("shared_posts"),
            count("*").alias("shared_windows"),
        )
        .filter(col("shared_posts") >= 2)
    )


def _build_scene_membership(scored: DataFrame, rules: ToxicityRules) -> DataFrame:
    """Return one row per user and shared scene, excluding users whose shared scenes are all on one post.

    ``company`` is the sum of the user's scene sizes, which is the row cost of joining that user by scene.
    """
    scene = struct("post_id", publish_window_start_ms(rules)).alias("scene")
    user_scenes = snapshot(
        filter_toxic(scored).select("user_id", scene).distinct(), "toxic-scenes"
    )
    scene_sizes = (
        user_scenes.groupBy("scene")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    shared_scenes = skew_join(user_scenes, scene_sizes, ["scene"])
    scene_count = count("*")
    scene_join_cost = F.sum("crowd")
    user_stats = shared_scenes.groupBy("user_id").agg(
        (F.min("scene.post_id") < F.max("scene.post_id")).alias("several_posts"),
        scene_join_cost.alias("company"),
        (scene_count * (scene_count - 1.0) / 2 < scene_join_cost).alias("few_trails"),
    )
    membership = skew_join(
        shared_scenes, user_stats.filter("several_posts"), _USER_KEYS
    )
    return snapshot(
        membership.select("user_id", "scene", "company", "few_trails"), "raid-suspects"
    )


def _filter_candidate_scenes(membership: DataFrame) -> DataFrame:
    """Keep scenes that are in one of the user's shared scene pairs or include a user with too many pairs to list."""
    scene_pairs = _find_shared_scene_pairs(membership.filter("few_trails"))
    paired_membership = scene_pairs.select(
        "user_id", explode(array(*_SCENE_PAIR_KEYS)).alias("scene")
    )
    unchecked_scenes = membership.filter(~col("few_trails")).select("scene").distinct()
    unchecked_membership = skew_join(
        membership, unchecked_scenes, ["scene"], "left_semi"
    ).select("user_id", "scene")
    return membership.join(
        paired_membership.union(unchecked_membership).distinct(),
        ["user_id", "scene"],
        "left_semi",
    )


def _find_shared_scene_pairs(membership: DataFrame) -> DataFrame:
    """Return each user's scene pairs that other users share, with the user count per pair in ``walkers``."""
    left = membership.select("user_id", "company", col("scene").alias("one"))
    right = membership.select("user_id", col("scene").alias("two"))
    scene_pairs = salted_join(left, right, _USER_KEYS).filter(
        col("one.post_id") < col("two.post_id")
    )
    shared_pairs = (
        scene_pairs.groupBy(*_SCENE_PAIR_KEYS)
        .agg(count("*").alias("walkers"))
        .filter(col("walkers") > 1)
    )
    return snapshot(
        skew_join(scene_pairs, shared_pairs, _SCENE_PAIR_KEYS), "raid-trails"
    )


def _match_users_by_scene_pair(scene_pairs: DataFrame) -> DataFrame:
    left, right = (
        scene_pairs.select(*_SCENE_PAIR_KEYS, col("user_id").alias(name))
        for name in ("user_a", "user_b")
    )
    return (
        salted_join(left, right, _SCENE_PAIR_KEYS)
        .filter(col("user_a") < col("user_b"))
        .select("user_a", "user_b", explode(array(*_SCENE_PAIR_KEYS)).alias("scene"))
    )


def _match_users_by_scene(user_scenes: DataFrame, membership: DataFrame) -> DataFrame:
    other_users = membership.select("scene", col("user_id").alias("other_id"))
    return (
        salted_join(user_scenes, other_users, ["scene"])
        .filter(col("user_id") != col("other_id"))
        .select(least("user_id", "other_id"), greatest("user_id", "other_id"), "scene")
        .toDF("user_a", "user_b", "scene")
    )
