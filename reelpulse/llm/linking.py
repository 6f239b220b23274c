"""Linking of matching group members into connected components, without materializing all pairs in a group."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelpulse.llm.tasks import Columns, map_groups, store
from reelpulse.operators.graph_algorithms import (
    ENDPOINT_COLUMNS,
    connected_components,
    assign_group_ids,
)
from reelpulse.scaling.joins import skew_join

# Takes a row index and candidate indices, and returns the matching candidates. A Matcher builds one from the payloads.
MatchFunction = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], MatchFunction]

# Row roles within a tile, in sort order.
_PANEL, _PROBE, _TARGET = range(3)
_PANEL_SIZE = 32


def least_reachable(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the two-column edge list ``links`` to ``component_id``, the minimum id in its component."""
    components = assign_group_ids(
        connected_components(links.toDF(*ENDPOINT_COLUMNS)), "component_id", "size"
    )
    return components.select(col(ENDPOINT_COLUMNS[0]).alias("id"), "component_id")


def find_spanning_links(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return links ``(id, other)`` that give the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``id`` and ``weight``, and ``payloads`` has ``id`` and ``payload``. Each group is
    hash-partitioned into blocks of about ``block_weight``. Blocks are linked independently, each together with a
    small sample (the panel) replicated to all of them. The panel merges most of a large near-duplicate cluster into
    one component in linear time. Only the rows outside that component are then compared with every block.
    """
    members = members.withColumns(
        {name: col(name).cast("long") for name in ("group", "id")}
    )
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), _block_count(block_weight).alias("blocks")
    )
    candidates = skew_join(members, group_stats.filter(col("size") > 1), ["group"])
    with_payloads = store(
        skew_join(candidates, payloads, ["id"]).distinct(), "group-members"
    )

    sample_modulus = greatest(expr(f"size div {_PANEL_SIZE}"), 4 * col("blocks"))
    in_panel = pmod(xxhash64("id", "group"), sample_modulus) == 0
    blocks = when(in_panel, _all_buckets("blocks")).otherwise(_hash_bucket("blocks"))
    role = when(in_panel, _PANEL).otherwise(_PROBE)
    links = store(
        _link_tiles(_assign_tiles(with_payloads, role, blocks, array(lit(0))), matcher),
        "block-links",
    )

    multi_block_members = with_payloads.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        links = links.unionByName(
            _link_unmatched(multi_block_members, links, matcher, block_weight)
        )
    return links.select("id", "other")


def _link_unmatched(
    members: DataFrame, links: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    links = links.filter(col("blocks") > 1)
    component_sizes = links.groupBy("group", "other").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "other"))["other"].alias("other")
    )
    matched = (
        skew_join(links, largest_components, ["group", "other"])
        .select("group", "id")
        .union(largest_components)
    )
    unmatched = store(
        skew_join(members, matched, ["group", "id"], "left_anti"), "group-strays"
    )
    batch_counts = unmatched.groupBy("group").agg(
        _block_count(block_weight).alias("batches")
    )
    probes = _assign_tiles(
        skew_join(unmatched, batch_counts, ["group"]),
        lit(_PROBE),
        _all_buckets("blocks"),
        _hash_bucket("batches"),
    )
    targets = _assign_tiles(
        skew_join(members, batch_counts, ["group"]),
        lit(_TARGET),
        _hash_bucket("blocks"),
        _all_buckets("batches"),
    )
    return store(_link_tiles(probes.unionByName(targets), matcher), "stray-links")


def _block_count(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), count("*")).cast("int")


def _hash_bucket(count_col: str) -> Column:
    return array(pmod(F.hash("id"), count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_tiles(
    members: DataFrame, role: Column, blocks: Column, batches: Column
) -> DataFrame:
    tiled = members.withColumn("block", explode(blocks)).withColumn(
        "batch", explode(batches)
    )
    return tiled.select(
        "group", "block", "batch", role.alias("role"), "blocks", "id", "payload"
    )


def _link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    schema = "group long, blocks int, id long, other long"
    return map_groups(
        tiles,
        ["group", "block", "batch"],
        ["role", "id"],
        partial(_star_links, matcher),
        schema,
    )


def _star_links(
    matcher: Matcher, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    """Link each row to the first row of its component within its tile."""
    match_fn = matcher(tiles["payload"])
    roles = tiles["role"].to_numpy()
    roots = np.concatenate(
        [
            start + _connect_probes(match_fn, start, roles[start:end])
            for start, end in pairwise(offsets)
        ]
    )
    linked_rows = np.flatnonzero(roots != np.arange(len(tiles)))
    columns = {
        name: tiles[name].take(linked_rows) for name in ("group", "blocks", "id")
    }
    return columns | {"other": tiles["id"].take(roots[linked_rows])}


def _connect_probes(
    match_fn: MatchFunction, start: int, roles: np.ndarray
) -> np.ndarray:
    """Return component roots after matching each probe against the targets, or later probes if there are none.

    Rows already in the probe's component are skipped.
    """
    roots = np.arange(len(roles))
    n_probes = roles.searchsorted(_TARGET)
    for row in range(min(n_probes, len(roles) - 1)):
        first_candidate = n_probes if n_probes < len(roles) else row + 1
        candidates = first_candidate + np.flatnonzero(
            roots[first_candidate:] != roots[row]
        )
        if len(candidates) and len(
            matches := match_fn(start + row, start + candidates) - start
        ):
            merge_mask = np.zeros(len(roles), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots
