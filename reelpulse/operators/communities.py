"""Community detection using the Louvain method with synchronous node moves.

Each node moves to the neighbouring community with the highest modularity gain. When progress stalls, each
community is contracted into one node and the process repeats until modularity stops improving. A final
refinement pass on the original graph reassigns users who were misplaced by early merges.

A graph is represented by its ``edges``: ``user_id``, ``other_id`` and ``weight``, in both directions. Every node
has a self-loop, which holds its internal degree and lets the neighbour join return the node's own community.
"""

import itertools
import math
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from reelpulse.operators.graph_algorithms import (
    ENDPOINT_COLUMNS,
    symmetrize_links,
    iteration_seed,
)
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import KeySalter, skew_join
from reelpulse.scaling.sizes import choose_partition_count
from reelpulse.session import cached
from reelpulse.storage import Snapshots, snapshot

# Synchronous moves can make neighbours swap communities indefinitely. To prevent this, iterations alternate
# between allowing moves only to larger communities and skipping one in this many nodes.
_SKIP_MOVE_ONE_IN = 4

# The search has converged when the total modularity gain of all nodes' best moves is below this value.
_TOLERANCE = 0.001

# Stop local moves after this many consecutive iterations fail to improve on the initial assignment.
_MAX_STALLED_ITERATIONS = 4

_EXACT_DECIMAL_TYPE = "decimal(28, 20)"


def detect_communities(links: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``user_id`` of an undirected graph with its degree (``links``) and community ``label``.

    ``min_gain`` is the modularity gain below which an iteration has stalled; it controls when to contract,
    not when to stop. Labels propagate only along links, and all random choices are hash-based, so the result is
    deterministic.
    """
    neighbours = (
        symmetrize_links(links).distinct().withColumn("weight", lit(1).cast("long"))
    )
    self_loops = neighbours.select("user_id", "user_id", lit(0)).distinct()
    user_edges = snapshot(neighbours.union(self_loops), "community-links")
    link_ends = user_edges.select(F.sum("weight")).first()[0] or 1

    edges = user_edges
    graph_snapshots = Snapshots("community-graph")
    levels = []
    while True:
        singletons = edges.filter(col("user_id") == col("other_id")).select(
            "user_id", col("user_id").alias("label")
        )
        assignments, improved = _run_local_moves(edges, singletons, link_ends, min_gain)
        if not improved:
            break
        levels.append(assignments)
        edges = graph_snapshots.save(_contract_graph(edges, assignments))
    for fine_labels in reversed(levels):
        coarse_labels = assignments.select(col("user_id").alias("node"), "label")
        assignments = skew_join(
            fine_labels.withColumnRenamed("label", "node"), coarse_labels, ["node"]
        ).drop("node")
    return _run_local_moves(
        user_edges, snapshot(assignments, "communities"), link_ends, min_gain
    )[0]


def _run_local_moves(
    edges: DataFrame, assignments: DataFrame, link_ends: int, min_gain: float
) -> tuple[DataFrame, bool]:
    """Run the local moving phase, returning the best labels found and whether they improve on ``assignments``.

    Each iteration also computes the modularity of its input labels. The edges are partitioned once, and each
    iteration shuffles the candidate communities once, by node. Only hot nodes use multi-stage aggregation.
    """
    salter = KeySalter(edges, ["other_id"])
    degrees = edges.groupBy("user_id").agg(F.sum("weight").alias("links"))
    assignments = assignments.select("user_id", "label").join(degrees, "user_id")
    hot_nodes = HotKeys(edges, ["user_id"])
    num_partitions = choose_partition_count(edges.sparkSession, edges.count())
    is_self_loop = (col("user_id") == col("other_id")).alias("is_self")
    current_snapshots = Snapshots("communities")
    best_snapshots = Snapshots("communities")
    best_assignments = assignments
    best_modularity = Decimal(-math.inf)
    best_iteration = 0
    with cached(
        salter.partition(skew_join(edges, degrees, ["user_id"]))
    ) as partitioned_edges:
        for iteration in itertools.count():
            volumes = assignments.groupBy("label").agg(F.sum("links").alias("volume"))
            neighbour_labels = skew_join(
                assignments.select(col("user_id").alias("other_id"), "label"),
                volumes,
                ["label"],
            )
            candidates = partitioned_edges.join(
                salter.repeat(neighbour_labels), salter.keys
            )
            select_moves = partial(
                _best_moves, link_ends=link_ends, iteration=iteration
            )
            moves = hot_nodes.split(
                candidates.select(
                    "user_id", "links", "label", "volume", "weight", is_self_loop
                ),
                ordinary=lambda df: select_moves(
                    df.repartition(num_partitions, "user_id")
                ),
                hot=select_moves,
            )
            assignments = current_snapshots.save(moves)
            modularity, potential_gain = (
                assignments.select(F.sum("modularity"), F.sum("prospect"))
                .fillna(0)
                .first()
            )
            if (gain := modularity - best_modularity) > 0:
                best_assignments = assignments.select(
                    "user_id", "links", col("home").alias("label")
                )
                best_modularity, best_iteration, current_snapshots, best_snapshots = (
                    modularity,
                    iteration,
                    best_snapshots,
                    current_snapshots,
                )
            if potential_gain < _TOLERANCE or (
                gain < min_gain
                if best_iteration
                else iteration == _MAX_STALLED_ITERATIONS
            ):
                current_snapshots.free()
                return best_assignments, best_iteration > 0


def _best_moves(offered: DataFrame, link_ends: int, iteration: int) -> DataFrame:
    """Select each node's next community ``label`` from the candidates in ``offered``.

    Also returns the node's current community (``home``), its contribution to the ``modularity`` and the gain of
    its best move (``prospect``). ``link_ends`` is the total degree of the graph.
    """
    seed = iteration_seed(iteration)
    is_self_loop = col("is_self")
    candidates = offered.groupBy("user_id", "links", "label", "volume").agg(
        F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("ties"),
        F.sum(when(is_self_loop, col("weight"))).alias("inner"),
    )
    is_current = col("inner").isNotNull()
    edge_weight = col("ties")
    volume = col("volume")
    degree_fraction = col("links") / link_ends
    gain = edge_weight - degree_fraction * when(
        is_current, volume - col("links")
    ).otherwise(volume)
    candidate = struct(
        gain.alias("gain"),
        is_current,
        struct(volume, xxhash64(seed, "label")).alias("size"),
        "label",
    )
    best = F.max(candidate)
    current = F.max(when(is_current, candidate))
    is_skipped = pmod(xxhash64("user_id", seed), lit(_SKIP_MOVE_ONE_IN)) == 0
    keep_label = is_skipped if iteration % 2 else best["size"] < current["size"]
    # Decimal sums are order-independent, so every run stops at the same iteration.
    return candidates.groupBy("user_id", "links").agg(
        current["label"].alias("home"),
        (F.max(edge_weight + col("inner") - degree_fraction * volume) / link_ends)
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("modularity"),
        (2 * (best["gain"] - current["gain"]) / link_ends)
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("prospect"),
        when(keep_label, current["label"]).otherwise(best["label"]).alias("label"),
    )


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        labels = assignments.select(col("user_id").alias(endpoint), "label")
        edges = (
            skew_join(edges, labels, [endpoint])
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight"))
