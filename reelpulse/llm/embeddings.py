"""Near-duplicate detection for embeddings, using an exact range join on the normalized vectors.

Pivots partition the vectors of each label into Voronoi cells. A vector is also replicated to each cell whose
boundary may be within the join radius, and the cells are then joined independently. No pair is missed, and pairs
are never materialized: a task returns a count and one link per vector.

The vectors within half the radius of their pivot, the cell's *core*, are all within the radius of each other. They
are counted instead of compared, so a dense cluster of near-duplicates takes linear time.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from reelpulse.llm.arrays import list_column, lengths_to_offsets
from reelpulse.llm.linking import least_reachable
from reelpulse.llm.tasks import Columns, map_groups, store
from reelpulse.scaling.joins import skew_join

_COSINES_PER_BATCH = 1 << 20

# Margin for floating-point error in distances, so that rounding can only replicate a vector to extra cells.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RangeJoinConfig:
    """Range join settings. Vectors are linked if their cosine similarity is at least ``min_cosine``.

    The other settings never affect the result. A label gets one pivot per ``cell_rows`` vectors, up to about
    ``max_pivots``. A cell with more than ``block_rows`` vectors is split into blocks, and a task joins one pair
    of blocks (a tile).
    """

    min_cosine: float = 0.93
    cell_rows: int = 1024
    max_pivots: int = 1024
    block_rows: int = 8192

    @property
    def radius(self) -> float:
        """The maximum Euclidean distance between linked unit vectors."""
        return math.sqrt(max(2 - 2 * self.min_cosine, 0))

    def assign(self, shards: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Compute each vector's ``home`` cell, its ``in_core`` flag and the cells it is replicated to (``visits``).

        Pivots come first in each shard. A pivot within the radius of an earlier one is skipped, because it would
        only split a dense cluster.
        """
        is_vector = shards["is_vector"].to_numpy(zero_copy_only=False)
        home_cells = []
        in_core = []
        replica_cells = []
        replica_counts = []
        for start, end in pairwise(offsets):
            normalized = _unit_vectors(shards["vector"][start:end])
            pivots = normalized[~is_vector[start:end]]
            vectors = normalized[is_vector[start:end]]
            inter_pivot_distances = _distances(pivots, pivots)
            is_redundant = np.triu(inter_pivot_distances <= self.radius, 1).any(axis=0)
            for chunk in _row_slices(len(vectors), len(pivots)):
                distances = np.where(
                    is_redundant, math.inf, _distances(vectors[chunk], pivots)
                )
                home, replica_mask = self._cells(distances, inter_pivot_distances)
                home_cells.append(home)
                in_core.append(distances.min(axis=1) <= self.radius / 2 - _TOLERANCE)
                replica_cells.append(np.nonzero(replica_mask)[1])
                replica_counts.append(replica_mask.sum(axis=1))
        return {
            name: shards[name].filter(is_vector)
            for name in ("space", "id", "copies", "vector")
        } | {
            "home": np.concatenate(home_cells),
            "in_core": np.concatenate(in_core),
            "visits": list_column(
                np.concatenate(replica_cells),
                lengths_to_offsets(np.concatenate(replica_counts)),
            ),
        }

    def _cells(
        self, distances: np.ndarray, inter_pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        home = distances.argmin(axis=1)
        cell = np.arange(len(inter_pivot_distances))
        home_distance = distances.min(axis=1, keepdims=True)
        # By the triangle inequality, half the difference of the two pivot distances is a lower bound on the distance
        # to another cell. The boundary is a hyperplane, so the bound can be scaled by the sum of those distances
        # divided by the distance between the pivots.
        lower_bound = (distances - home_distance - _TOLERANCE) / 2
        scale = np.maximum(
            (distances + home_distance) / (inter_pivot_distances[home] + _TOLERANCE), 1
        )
        # Replicate in only one direction between any two cells, so each pair is compared once.
        is_destination = (cell != home[:, None]) & (
            (cell > home[:, None]) == ((cell + home[:, None]) % 2 == 1)
        )
        return home, is_destination & (lower_bound * scale <= self.radius + _TOLERANCE)

    def compare(self, tiles: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Return, per tile, each linked vector's ``n_links`` and the minimum id in its component (``other``)."""
        ids = tiles["id"].to_numpy()
        copy_counts = tiles["copies"].to_numpy()
        is_probe, on_both_sides = (
            tiles[name].to_numpy(zero_copy_only=False)
            for name in ("is_probe", "on_both_sides")
        )
        n_links = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        for start, end in pairwise(offsets):
            normalized = _unit_vectors(tiles["vector"][start:end])
            probes = np.flatnonzero(is_probe[start:end])
            targets = np.flatnonzero(~is_probe[start:end])
            target_vectors = normalized[targets].T
            tile_roots = ids[start:end].searchsorted(ids[start:end])
            for chunk in _row_slices(len(probes), len(targets)):
                matches = np.nonzero(
                    normalized[probes[chunk]] @ target_vectors >= self.min_cosine
                )
                left = start + probes[chunk][matches[0]]
                right = start + targets[matches[1]]
                is_unique_pair = ~(on_both_sides[left] & on_both_sides[right]) | (
                    ids[left] < ids[right]
                )
                left = left[is_unique_pair]
                right = right[is_unique_pair]
                np.add.at(n_links, left, copy_counts[right])
                np.add.at(n_links, right, copy_counts[left])
                tile_roots = _merge_components(tile_roots, left - start, right - start)
            roots[start:end] = start + tile_roots
        is_linked = n_links > 0
        return {
            "id": ids[is_linked],
            "other": ids[roots[is_linked]],
            "n_links": n_links[is_linked],
        }


def cluster_embedding_duplicates(
    df: DataFrame,
    config: RangeJoinConfig = RangeJoinConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each integer ``vec_id``.

    Vectors with the same length and ``label`` are compared in double precision; ``label=None`` ignores labels.
    ``n_links`` is the number of other vectors linked directly. ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true for the vector with that id.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Rows are deduplicated by id, keeping the minimum by label and vector. Rows with a null id are
    dropped, and other columns are ignored.
    """
    content = struct(
        (col(label) if label else lit(0)).alias("label"), col(vector).alias("vector")
    )
    keyed = df.select(
        col(vec_id).cast("long").alias("id"), content.alias("content")
    ).dropna(subset="id")
    vectors = (
        keyed.groupBy("id")
        .agg(F.min("content").alias("content"))
        .select("id", "content.*")
    )
    valid = vectors.filter(col("label").isNotNull() & _is_finite_nonzero(col("vector")))
    valid = valid.select(
        xxhash64("label", size("vector")).alias("space"), "vector", "id"
    )
    distinct = valid.groupBy("space", "vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct = store(distinct, "distinct-vectors")

    assignments = store(_assign_cells(distinct, config), "vector-cells")
    links = store(
        _join_cells(assignments, config).union(_link_cores(assignments)), "vector-links"
    )
    duplicate_groups = distinct.filter(col("copies") > 1).withColumnRenamed(
        "id", "original"
    )
    duplicates = skew_join(valid, duplicate_groups, ["space", "vector"]).select(
        "id", "original", "copies"
    )
    members = (
        vectors.select("id")
        .join(duplicates, "id", "left")
        .withColumn("original", coalesce("original", "id"))
    )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = link_counts.join(least_reachable(links.drop("n_links")), "id")
    component_id = coalesce("component_id", "original")
    return skew_join(
        members, linked.withColumnRenamed("id", "original"), ["original"], "left"
    ).select(
        col("id").alias(vec_id),
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _assign_cells(vectors: DataFrame, config: RangeJoinConfig) -> DataFrame:
    """Assign cells using hash-sampled pivots, replicated to each shard of their space instead of broadcast."""
    space_stats = vectors.groupBy("space").agg(
        count("*").alias("size"), F.min("id").alias("least")
    )
    with_stats = skew_join(vectors, space_stats.filter(col("size") > 1), ["space"])
    n_pivots = least(ceil(col("size") / config.cell_rows), lit(config.max_pivots))
    pivots = with_stats.filter(
        (pmod(xxhash64("id"), "size") < n_pivots) | (col("id") == col("least"))
    )
    n_shards = ceil(col("size") / config.block_rows)
    sharded = with_stats.select(
        *vectors.columns,
        _hash_bucket(n_shards).alias("shard"),
        lit(True).alias("is_vector"),
    ).union(pivots.select(*vectors.columns, _explode_buckets(n_shards), lit(False)))
    schema = f"{vectors.schema.toNullable().toDDL()}, home int, in_core boolean, visits array<int>"
    return map_groups(
        sharded, ["space", "shard"], ["is_vector", "id"], config.assign, schema
    )


def _link_cores(assignments: DataFrame) -> DataFrame:
    members = assignments.filter("in_core").select("space", "home", "id", "copies")
    cores = members.groupBy("space", "home").agg(
        F.min("id").alias("other"), F.sum("copies").alias("size")
    )
    linked = skew_join(members, cores, ["space", "home"]).filter(
        col("size") > col("copies")
    )
    return linked.select("id", "other", (col("size") - col("copies")).alias("n_links"))


def _join_cells(assignments: DataFrame, config: RangeJoinConfig) -> DataFrame:
    """Compare each cell's non-core and replicated vectors with its home vectors, block by block."""
    is_home_cell = col("cell") == col("home")
    is_probe = ~(is_home_cell & col("in_core"))
    replicated = assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    cells = replicated.groupBy("space", "cell").agg(
        ceil(count_if(is_probe) / config.block_rows).alias("probe_blocks"),
        ceil(count_if(is_home_cell) / config.block_rows).alias("target_blocks"),
    )
    probe_blocks = col("probe_blocks")
    target_blocks = col("target_blocks")
    active_cells = cells.filter((probe_blocks > 0) & (target_blocks > 0))
    candidates = skew_join(replicated, active_cells, ["space", "cell"]).withColumn(
        "on_both_sides", is_probe & is_home_cell
    )
    columns = ["space", "cell", "id", "copies", "vector", "on_both_sides"]
    probes = candidates.filter(is_probe).select(
        *columns, _hash_bucket(probe_blocks), _explode_buckets(target_blocks), lit(True)
    )
    targets = candidates.filter(is_home_cell).select(
        *columns,
        _explode_buckets(probe_blocks),
        _hash_bucket(target_blocks),
        lit(False),
    )
    tiles = probes.union(targets).toDF(
        *columns, "probe_block", "target_block", "is_probe"
    )
    keys = ["space", "cell", "probe_block", "target_block"]
    return map_groups(
        tiles, keys, ["id"], config.compare, "id long, other long, n_links long"
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(F.hash("id"), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(unit_vectors: np.ndarray, other_unit_vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_unit_vectors.T, 0))


def _row_slices(n_rows: int, n_columns: int) -> list[slice]:
    chunk_size = max(_COSINES_PER_BATCH // max(n_columns, 1), 1)
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(n_rows, 1), chunk_size)
    ]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges ``(left, right)`` into the union-find ``roots`` and return each node's minimum connected node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
