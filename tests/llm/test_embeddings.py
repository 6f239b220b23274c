import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, rand

from reelpulse.llm.embeddings import RangeJoinConfig, cluster_embedding_duplicates
from reelpulse.llm.inputs import read_table
from reelpulse.llm.queries import embedding_duplicates, load_reference_sql
from tests.helpers import assert_same_rows, create_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def find_duplicates_brute_force(vectors):
    conn = duckdb.connect()
    conn.register("embeddings", vectors.toArrow())
    return conn.sql(load_reference_sql("embedding_duplicates")).fetchall()


def test_query_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        embedding_duplicates(spark, sample_dir),
        find_duplicates_brute_force(read_table(spark, sample_dir, "embeddings")),
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_finds_all_pairs_across_cells_and_split_blocks(splitting, dimensions):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(300, dimensions))
    loose_cluster = scattered[0] + rng.normal(scale=0.28, size=(200, dimensions))
    dense_cluster = scattered[1] + rng.normal(size=(200, dimensions)) * rng.uniform(
        0, 0.3, size=(200, 1)
    )
    points = np.vstack(
        [
            scattered,
            loose_cluster,
            dense_cluster,
            dense_cluster[:20],
            loose_cluster[:20],
            2 * loose_cluster[:20],
            np.tile(loose_cluster[0], (60, 1)),
        ]
    )
    vectors = create_dataframe(
        splitting,
        [(index, point.tolist(), index % 2) for index, point in enumerate(points)],
        VECTORS_SCHEMA,
    )
    clusters = cluster_embedding_duplicates(
        vectors, RangeJoinConfig(cell_rows=20, block_rows=16)
    )
    assert_same_rows(clusters, find_duplicates_brute_force(vectors))


def test_counts_dense_cluster_without_pairwise_comparison(spark):
    vector = array(*(1 + rand(seed) / 50 for seed in range(8)))
    dense_cluster = spark.range(200_000).select(
        col("id").alias("vec_id"), vector.alias("embedding")
    )
    clusters = cluster_embedding_duplicates(dense_cluster, label=None)
    assert_same_rows(
        clusters.groupBy("n_links", "component_id").count(), [(199_999, 0, 200_000)]
    )


def test_vectors_probe_only_nearby_cells():
    points = np.random.default_rng(0).normal(size=(1100, 3))
    columns = {name: [0] * len(points) for name in ("space", "id", "copies")}
    shard = pa.record_batch(
        columns
        | {"vector": points.tolist(), "is_vector": np.arange(len(points)) >= 100}
    )
    probed_cells = RangeJoinConfig().assign(shard, np.array([0, len(points)]))["visits"]
    assert 0 < len(probed_cells.flatten()) / len(probed_cells) < 12


def test_handles_edge_case_vectors_duplicates_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [
        (index, vector, 1) for index, vector in enumerate(2 * invalid_vectors)
    ]
    singleton_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    near_duplicates = [
        (30, [1.0, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (32, [1e-300, 1e-301], 1),
    ]
    all_rows = [
        (*row, "x", 1)
        for row in [
            *singleton_rows,
            *near_duplicates,
            near_duplicates[0],
            (None, [1.0, 0.0], 1),
        ]
    ]
    vectors = create_dataframe(
        spark,
        all_rows,
        "vec_id long, embedding array<double>, label int, id string, n_links int",
    )
    expected = [(row[0], 0, row[0], True) for row in singleton_rows] + [
        (row[0], 2, 30, row[0] == 30) for row in near_duplicates
    ]
    assert_same_rows(cluster_embedding_duplicates(vectors), expected)


def test_labels_can_be_ignored(spark):
    vectors = create_dataframe(
        spark, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)], VECTORS_SCHEMA
    )
    assert_same_rows(
        cluster_embedding_duplicates(vectors, label=None),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input(spark):
    assert (
        cluster_embedding_duplicates(
            create_dataframe(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
