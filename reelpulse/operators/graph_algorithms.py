"""Iterative algorithms on user graphs, implemented with joins and aggregations.

Undirected graphs are edge lists of ``user_id`` and ``other_id``. Every iteration is checkpointed to shared
storage, so losing an executor requires recomputing at most one iteration.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from reelpulse.scaling.joins import KeySalter, skew_join
from reelpulse.session import cached
from reelpulse.storage import Snapshots, snapshot

ENDPOINT_COLUMNS = ("user_id", "other_id")

# The 2-core converges quickly unless there are long dangling paths, so prune those in full at this interval.
_TAIL_PRUNE_INTERVAL = 8


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    reversed_link = struct(
        col("other_id").alias("user_id"), col("user_id").alias("other_id")
    )
    return links.select(inline(array(struct(*ENDPOINT_COLUMNS), reversed_link)))


def iteration_seed(iteration: int) -> Column:
    """Return a string hash seed. Codegen inlines numbers but not strings, so iterations reuse generated code."""
    return lit(str(iteration))


def assign_group_ids(members: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Replace ``label`` with each group's minimum ``user_id`` and its size."""
    groups = members.groupBy("label").agg(
        F.min("user_id").alias(id_col), count("*").alias(size_col)
    )
    return skew_join(members, groups, ["label"]).drop("label")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``user_id`` with a ``label`` identifying its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every user merges into the
    member of their neighbourhood with the smallest hash. The graph shrinks by a constant factor in each
    iteration, regardless of path length. Merging by minimum ID instead collapses a star centred on that ID in
    one step, so it is used first, and again whenever an iteration has at least halved the link count.
    """
    label_maps, link_snapshots, merge_by_id, link_count = (
        [],
        Snapshots("component-links"),
        True,
        math.inf,
    )
    for iteration in itertools.count():
        user_key, neighbor_key = (
            _merge_order(endpoint, None if merge_by_id else iteration)
            for endpoint in ENDPOINT_COLUMNS
        )
        label_map = (
            symmetrize_links(links)
            .groupBy("user_id")
            .agg(least(user_key, F.min(neighbor_key))["id"].alias("label"))
        )
        label_maps.append(snapshot(label_map, "component-merges"))
        links = link_snapshots.save(_contract_links(links, label_maps[-1]))
        previous_count = link_count
        link_count = links.count()
        if not link_count:
            break
        merge_by_id = 2 * link_count <= previous_count
    link_snapshots.free()
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = skew_join(label_map, labels.toDF("label", "final"), ["label"], "left")
        labels = joined.select("user_id", coalesce("final", "label").alias("label"))
    return snapshot(labels, "components") if label_maps else labels


def _merge_order(endpoint: str, seed: int | None) -> Column:
    hash_value = lit(0) if seed is None else xxhash64(iteration_seed(seed), endpoint)
    return struct(hash_value.alias("hash"), col(endpoint).alias("id"))


def _contract_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate links."""
    for endpoint in ENDPOINT_COLUMNS:
        links = (
            skew_join(links, labels.toDF(endpoint, "label"), [endpoint])
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    cross_links = links.filter(col("user_id") != col("other_id"))
    return (
        cross_links.select(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )


def compute_two_core(links: DataFrame) -> DataFrame:
    """Compute the 2-core of distinct ``links`` by repeatedly removing users with degree less than two."""
    link_snapshots = Snapshots("core-links")
    for iteration in itertools.count(1):
        links = link_snapshots.save(links)
        degrees = (
            symmetrize_links(links).groupBy("user_id").agg(count("*").alias("degree"))
        )
        leaves = degrees.filter(col("degree") < 2).select("user_id")
        if leaves.isEmpty():
            break
        links = _remove_incident_links(
            links,
            (
                _find_dangling_path_users(links, degrees)
                if iteration % _TAIL_PRUNE_INTERVAL == 0
                else leaves
            ),
        )
    return links


def _find_dangling_path_users(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the users on unbranched paths that end in a leaf."""
    paths = connected_components(
        _remove_incident_links(
            links, degrees.filter(col("degree") > 2).select("user_id")
        )
    )
    dangling_paths = paths.join(degrees.filter(col("degree") < 2), "user_id").select(
        "label"
    )
    return skew_join(paths, dangling_paths, ["label"], "left_semi").select("user_id")


def _remove_incident_links(links: DataFrame, users: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        links = skew_join(links, users.toDF(endpoint), [endpoint], "left_anti")
    return links.select(*ENDPOINT_COLUMNS)


def resolve_roots(parents: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``root_id`` and ``depth`` to a forest of ``user_id`` and ``parent_id`` rows per ``group_keys``.

    Pointer jumping doubles the distance covered in each iteration, so the iteration count is logarithmic in depth.
    """
    chains = parents.withColumns(
        {"root_id": col("parent_id"), "depth": lit(1), "moved": lit(True)}
    )
    chain_snapshots = Snapshots("chains")
    while not (chains := chain_snapshots.save(chains)).filter("moved").isEmpty():
        ancestors = chains.select(
            *group_keys,
            col("user_id").alias("root_id"),
            col("root_id").alias("beyond"),
            col("depth").alias("steps"),
        )
        advanced = skew_join(
            chains.filter("moved"), ancestors, [*group_keys, "root_id"], "left"
        ).select(
            *parents.columns,
            coalesce("beyond", "root_id").alias("root_id"),
            (col("depth") + coalesce("steps", lit(0))).alias("depth"),
            col("beyond").isNotNull().alias("moved"),
        )
        chains = chains.filter(~col("moved")).unionByName(advanced)
    return chains.drop("moved")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each user's PageRank as ``rank``, over distinct ``edges`` from ``user_id`` to ``other_id``.

    Dangling nodes distribute their rank uniformly. Only contributions from incoming edges are stored per user;
    the uniform term is a single scalar, derived from the ranks summing to 1.
    The edges are partitioned once, so each iteration shuffles only ranks.
    """
    edges = snapshot(edges, "rank-arcs")
    users = symmetrize_links(edges).select("user_id").distinct()
    user_count = max(users.count(), 1)
    edge_weights = edges.groupBy("user_id").agg((damping / count("*")).alias("share"))
    salter = KeySalter(edges, ["user_id"])

    inflow = users.limit(0).withColumn("inflow", lit(0.0))
    inflow_snapshots = Snapshots("rank-inflow")
    rank = lit(1.0 / user_count)
    with cached(
        salter.partition(skew_join(edges, edge_weights, ["user_id"]))
    ) as partitioned:
        for _ in range(iterations):
            contributions = partitioned.join(
                salter.repeat(inflow), salter.keys, "left"
            ).withColumn("gift", rank * col("share"))
            inflow = inflow_snapshots.save(
                contributions.groupBy("other_id")
                .agg(F.sum("gift"))
                .toDF("user_id", "inflow")
            )
            (total_inflow,) = inflow.select(F.sum("inflow")).fillna(0.0).first()
            rank = (1.0 - total_inflow) / user_count + coalesce("inflow", lit(0.0))
    return users.join(inflow, "user_id", "left").select("user_id", rank.alias("rank"))
