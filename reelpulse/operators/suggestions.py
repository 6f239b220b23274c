"""Friend suggestions based on two-hop paths (friends of friends) in the directed friend graph.

Enumerating all two-hop paths is quadratic at a *hub*, a user who follows many others. Paths through
each viewer's largest hubs are therefore not expanded, but the result is still exact:

- Candidates found through other friends are looked up in those hubs' adjacency lists to complete their counts.
- Candidates reachable only through hubs rank the same for all viewers with the same hub set. That
  ranking is computed once per set, and each viewer takes only enough top rows to fill their suggestions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from reelpulse.operators.friends import hears_from
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import running_totals, top_n_per_key
from reelpulse.scaling.ranges import explode_range
from reelpulse.storage import snapshot

_MIN_SHARED_FRIENDS = 2
_MAX_DEFERRED_HUBS = 16
_SUGGESTION_KEYS = ["viewer_id", "suggested_id"]


def suggest_friends(edges: DataFrame, limit: int = 5, hub_size: int = 500) -> DataFrame:
    """Return the top ``limit`` users each viewer does not yet follow, ranked by how many of their friends do."""
    follows = snapshot(hears_from(edges), "hears-from")
    first_hops = follows.toDF("viewer_id", "via_id")
    second_hops = follows.toDF("via_id", "suggested_id")
    degrees = second_hops.groupBy("via_id").agg(count("*").alias("size"))
    hubs = degrees.filter(col("size") > hub_size)
    if hubs.isEmpty():
        counts = _count(_join_two_hop_paths(first_hops, second_hops), _SUGGESTION_KEYS)
    else:
        counts = _count_paths_with_hub_pruning(first_hops, second_hops, hubs, limit)

    eligible = counts.filter(
        (col("shared_friends") >= _MIN_SHARED_FRIENDS)
        & (col("viewer_id") != col("suggested_id"))
    )
    not_followed = eligible.join(
        follows.toDF(*_SUGGESTION_KEYS), _SUGGESTION_KEYS, "left_anti"
    )
    suggestions = top_n_per_key(
        not_followed,
        ["viewer_id"],
        [desc("shared_friends"), "suggested_id"],
        limit,
        "suggestion_rank",
    )
    return suggestions.select(
        "viewer_id", "suggestion_rank", "suggested_id", "shared_friends"
    )


def _count_paths_with_hub_pruning(
    first_hops: DataFrame, second_hops: DataFrame, hubs: DataFrame, limit: int
) -> DataFrame:
    hub_hops = skew_join(first_hops, hubs, ["via_id"])
    deferred_hubs = snapshot(
        top_n_per_key(
            hub_hops,
            ["viewer_id"],
            [desc("size"), "via_id"],
            _MAX_DEFERRED_HUBS,
            "place",
        ),
        "hubs-set-aside",
    )
    expanded_paths = _join_two_hop_paths(
        first_hops.join(deferred_hubs, ["viewer_id", "via_id"], "left_anti"),
        second_hops,
    )
    hub_candidates = _top_candidates_by_hub_set(
        deferred_hubs, first_hops, second_hops, limit
    ).withColumn("shared_friends", lit(0))
    candidates = snapshot(
        _count(expanded_paths.unionByName(hub_candidates), _SUGGESTION_KEYS),
        "suggestion-candidates",
    )
    return _add_skipped_path_counts(
        candidates,
        deferred_hubs.select("viewer_id", "via_id"),
        second_hops,
        "viewer_id",
    )


def _top_candidates_by_hub_set(
    deferred_hubs: DataFrame, first_hops: DataFrame, second_hops: DataFrame, limit: int
) -> DataFrame:
    """Return the top candidates for viewers with multiple deferred hubs, counting only paths through those hubs."""
    hub_set = sort_array(collect_list(struct("place", "via_id")))["via_id"].alias(
        "hub_set"
    )
    viewers = (
        deferred_hubs.groupBy("viewer_id")
        .agg(hub_set)
        .filter(size("hub_set") >= _MIN_SHARED_FRIENDS)
    )
    members = (
        viewers.select("hub_set")
        .distinct()
        .select("hub_set", posexplode("hub_set").alias("place", "via_id"))
    )
    # A candidate shared by two hubs appears under at least one besides the largest, so the largest only needs a lookup.
    largest_hub, other_hubs = (
        members.filter(condition).drop("place")
        for condition in ("place = 0", "place > 0")
    )
    partial_counts = _count(
        _join_two_hop_paths(other_hubs, second_hops), ["hub_set", "suggested_id"]
    )
    candidates = _add_skipped_path_counts(
        partial_counts, largest_hub, second_hops, "hub_set"
    ).filter(col("shared_friends") >= _MIN_SHARED_FRIENDS)
    ranking = running_totals(
        snapshot(candidates, "hub-set-candidates").withColumns(
            {"fewer": -col("shared_friends"), "one": lit(1)}
        ),
        ["hub_set"],
        ["fewer", "suggested_id"],
        {"position": "one"},
    )
    # Over-fetch, since the viewer and everyone they already follow may outrank the first eligible candidate.
    depths = first_hops.groupBy("viewer_id").agg(
        (count("*") + 1 + limit).alias("depth")
    )
    required_positions = explode_range(
        viewers.join(depths, "viewer_id"), "position", lit(1), col("depth")
    )
    return skew_join(required_positions, ranking, ["hub_set", "position"]).select(
        *_SUGGESTION_KEYS
    )


def _join_two_hop_paths(first_hops: DataFrame, second_hops: DataFrame) -> DataFrame:
    return (
        skew_join(first_hops, second_hops, ["via_id"])
        .drop("via_id")
        .withColumn("shared_friends", lit(1))
    )


def _add_skipped_path_counts(
    counts: DataFrame, skipped_hops: DataFrame, second_hops: DataFrame, key_col: str
) -> DataFrame:
    """Increment ``counts`` with the paths that reach existing candidates through ``skipped_hops``, per ``key_col``."""
    candidate_paths = skew_join(
        counts.select(key_col, "suggested_id"), skipped_hops, [key_col]
    )
    matched_paths = skew_join(
        candidate_paths, second_hops, ["via_id", "suggested_id"], "left_semi"
    )
    increments = matched_paths.select(
        key_col, "suggested_id", lit(1).alias("shared_friends")
    )
    return _count(counts.unionByName(increments), [key_col, "suggested_id"])


def _count(paths: DataFrame, keys: list[str]) -> DataFrame:
    return paths.groupBy(*keys).agg(F.sum("shared_friends").alias("shared_friends"))
