"""Test graph operators on worst cases for naive algorithms: long chains, hubs and large cliques."""

import itertools
import random
from collections import Counter

import pytest

from reelpulse.operators import buzz_reports, friends, raids
from reelpulse.operators.fan_out import friend_links
from reelpulse.operators.graph_algorithms import compute_two_core
from reelpulse.operators.suggestions import suggest_friends
from reelpulse.storage import Snapshots
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    to_multiset,
    get_physical_plan,
    create_dataframe,
)

EDGES_SCHEMA = "actor_id string, friend_id string"
SCORED_COMMENTS_SCHEMA = (
    "user_id string, post_id string, publish_time timestamp, toxic boolean"
)


def chain(prefix, length):
    return list(itertools.pairwise(f"{prefix}{i:04d}" for i in range(length)))


def test_connected_components_handle_long_chain(spark):
    edges = [*chain("a", 1000), ("self", "self")]
    components = friends.components(create_dataframe(spark, edges, EDGES_SCHEMA)).drop(
        "user_id"
    )
    assert to_multiset(components) == {("a0000", 1000): 1000, ("self", 1): 1}


def test_two_core_prunes_dangling_trees_and_keeps_path_between_cycles(spark):
    triangles = [
        ("b0000", "x"),
        ("x", "y"),
        ("y", "b0000"),
        ("b0049", "v"),
        ("v", "w"),
        ("w", "b0049"),
    ]
    core_edges = [*triangles, *chain("b", 50)]
    dangling_edges = [
        ("x", "t0000"),
        *chain("t", 300),
        ("t0100", "s0000"),
        *chain("s", 40),
        ("lone", "pair"),
    ]
    assert_same_rows(
        compute_two_core(
            create_dataframe(
                spark, core_edges + dangling_edges, "user_id string, other_id string"
            )
        ),
        core_edges,
    )


def test_cascades_resolve_root_of_long_chain(spark):
    users = [f"a{i:04d}" for i in range(200)]
    rows = [(user, "r", timestamp_ms) for timestamp_ms, user in enumerate(users)]
    events = create_dataframe(
        spark, rows, "actor_id string, reel_id string, event_timestamp long"
    )
    links = friend_links(create_dataframe(spark, chain("a", 200), EDGES_SCHEMA))
    cascades = buzz_reports.cascades(events, links)
    parents = [None, *users]
    assert_same_rows(
        cascades,
        [
            ("r", user, depth, parents[depth], "a0000", depth)
            for depth, user in enumerate(users)
        ],
    )


def test_friend_suggestions_are_exact_with_hubs(spark):
    rng = random.Random(7)
    users = [f"u{i}" for i in range(70)]
    in_neighbors = {
        user: set(rng.sample(users, 45 if i < 30 else rng.randint(0, 6))) - {user}
        for i, user in enumerate(users)
    }
    expected = []
    for viewer, neighbors in in_neighbors.items():
        mutual_counts = Counter(
            candidate
            for neighbor in neighbors
            for candidate in in_neighbors[neighbor] - neighbors - {viewer}
        )
        top_candidates = sorted(
            (-count, user) for user, count in mutual_counts.items() if count >= 2
        )[:5]
        expected += [
            (viewer, rank, user, -negated_count)
            for rank, (negated_count, user) in enumerate(top_candidates, start=1)
        ]
    edges = create_dataframe(
        spark,
        [
            (actor, viewer)
            for viewer, neighbors in in_neighbors.items()
            for actor in neighbors
        ],
        EDGES_SCHEMA,
    )
    assert_same_rows(suggest_friends(edges, hub_size=10), expected)


def test_detects_planted_communities_regardless_of_partitioning(spark, splitting):
    cliques = [[f"{prefix}{i}" for i in range(7)] for prefix in "abcdef"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += itertools.pairwise(clique[0] for clique in cliques)
    expected = [(user, clique[0]) for clique in cliques for user in clique]
    for session, rows in ((spark, edges), (splitting, edges[::-1])):
        assert_same_rows(
            friends.communities(create_dataframe(session, rows, EDGES_SCHEMA)).select(
                "user_id", "community_id"
            ),
            expected,
        )


def test_raid_partners_are_exact_when_users_share_many_windows(spark):
    rng = random.Random(8)
    windows_by_user = {
        f"g{i:03d}": set(rng.sample(range(120), 90 if i < 100 else 2))
        for i in range(130)
    }
    rows = [
        (user, f"p{window // 3}", timestamp_at(300 * window), True)
        for user, windows in windows_by_user.items()
        for window in windows
    ]
    windows_by_pair = {
        (a, b): windows_by_user[a] & windows_by_user[b]
        for a, b in itertools.combinations(windows_by_user, 2)
    }
    expected = [
        (*pair, len({window // 3 for window in shared_windows}), len(shared_windows))
        for pair, shared_windows in windows_by_pair.items()
    ]
    assert_same_rows(
        raids.partners(create_dataframe(spark, rows, SCORED_COMMENTS_SCHEMA)),
        [row for row in expected if row[2] >= 2],
    )


def test_raid_partners_avoid_pair_explosion_on_hot_post(spark):
    hot_post_comments = [(f"c{i}", "viral") for i in range(40_000)]
    other_comments = [
        (f"{prefix}{i}", f"quiet{i}") for i in range(40_000) for prefix in "cd"
    ]
    rows = [
        (*user_post, timestamp_at(0), True)
        for user_post in [
            *hot_post_comments,
            *other_comments,
            ("c1", "target"),
            ("c2", "target"),
        ]
    ]
    assert_same_rows(
        raids.partners(create_dataframe(spark, rows, SCORED_COMMENTS_SCHEMA)),
        [("c1", "c2", 2, 2)],
    )


def test_large_raid_is_grouped_without_enumerating_pairs(spark):
    posts_by_user = {f"r{i:05d}": "ab" for i in range(50_000)} | {
        "bridge": "abcd",
        "tail": "cd",
    }
    posts_by_user |= {"twin1": "ef", "twin2": "ef", "x1": "gh", "x2": "gh", "x3": "ghe"}
    rows = [
        (user, post, timestamp_at(0), True)
        for user, posts in posts_by_user.items()
        for post in posts
    ]
    raid_groups = raids.find_raid_groups(
        create_dataframe(spark, rows, SCORED_COMMENTS_SCHEMA)
    ).drop("user_id")
    assert to_multiset(raid_groups) == {
        (50_000, "bridge", 50_001): 50_001,
        (2, "x1", 3): 3,
    }


def test_raid_grouping_avoids_pair_explosion_with_unrelated_toxic_comments(spark):
    raider_comments = [
        (f"r{i:05d}", post) for i in range(30_000) for post in ("a", "b", f"own{i}")
    ]
    other_comments = [(f"b{i}", f"own{i}") for i in range(30_000)]
    raid_groups = raids.find_raid_groups(
        create_dataframe(
            spark,
            [
                (*user_post, timestamp_at(0), True)
                for user_post in raider_comments + other_comments
            ],
            SCORED_COMMENTS_SCHEMA,
        )
    )
    assert to_multiset(raid_groups.drop("user_id")) == {
        (29_999, "r00000", 30_000): 30_000
    }


@pytest.mark.parametrize(
    ("circles", "size", "edges_each"), [(10, 500, 5), (20, 100, 3)]
)
def test_detects_large_sparse_communities(spark, circles, size, edges_each):
    rng = random.Random(0)
    users = range(circles * size)

    def sample_friend(user):
        return (
            rng.choice(users)
            if rng.random() < 0.05
            else user - user % size + rng.randrange(size)
        )

    edges = [
        (f"u{user}", f"u{sample_friend(user)}")
        for user in users
        for _ in range(edges_each)
    ]
    community_by_user = dict(
        friends.communities(create_dataframe(spark, edges, EDGES_SCHEMA))
        .select("user_id", "community_id")
        .collect()
    )
    edge_communities = [
        [community_by_user[user] for user in edge]
        for edge in set(map(frozenset, edges))
        if len(edge) == 2
    ]
    volumes = Counter(itertools.chain(*edge_communities)).values()
    internal_edge_count = sum(left == right for left, right in edge_communities)
    assert (
        internal_edge_count / len(edge_communities)
        - sum((volume / (2 * len(edge_communities))) ** 2 for volume in volumes)
        > 0.8
    )


def test_community_selection_reuses_aggregation_partitioning(spark, monkeypatch):
    plans, original_save = [], Snapshots.save

    def capture_plan_and_save(snapshots, df):
        if "prospect" in df.columns:
            plans.append(get_physical_plan(df))
        return original_save(snapshots, df)

    monkeypatch.setattr(Snapshots, "save", capture_plan_and_save)
    communities = friends.communities(
        create_dataframe(spark, [("a", "b"), ("c", "d")], EDGES_SCHEMA)
    )
    assert_same_rows(communities.select("user_id", "community_id"), zip("abcd", "aacc"))
    assert {plan.partition("Join")[0].count("Exchange") for plan in plans} == {1}
