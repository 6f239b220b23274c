import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from reelpulse.llm.linking import least_reachable, find_spanning_links
from reelpulse.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from reelpulse.llm.queries import near_duplicate_documents, load_reference_sql
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA, prose, generate_random_words


def find_near_duplicates_brute_force(rows):
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table(dict(zip(["doc_id", "text"], zip(*rows))))
    )
    return connection.sql(load_reference_sql("near_duplicate_documents")).fetchall()


def edited(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        near_duplicate_documents(spark, sample_dir),
        find_near_duplicates_brute_force(sample_texts),
    )


def test_handles_edge_cases_transitive_matches_and_pairs_at_threshold(spark):
    chain_words = generate_random_words(400, "chain")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "b a", "É", "é"]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for seed in range(40):
        words = generate_random_words(104, seed)
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    rows = list(enumerate(texts))
    assert_same_rows(
        cluster_near_duplicates(create_dataframe(spark, rows, TEXTS_SCHEMA)),
        find_near_duplicates_brute_force(rows),
    )


def test_splitting_large_bucket_into_blocks_preserves_clusters(small_batches):
    words = generate_random_words(120, "crowd")
    texts = [edited(words, seed % 7, seed) for seed in range(240)]
    texts += [
        f"{' '.join(words[:80])} {prose(25, seed // 2)} {seed}" for seed in range(60)
    ]
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        create_dataframe(small_batches, rows, TEXTS_SCHEMA),
        MinHashConfig(block_bytes=24 << 10),
    )
    assert_same_rows(clusters_df, find_near_duplicates_brute_force(rows))


def test_comparison_count_is_linear_for_large_cluster(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(row, candidates):
        comparisons.add(len(candidates))
        return candidates

    members_df = spark.range(20_000).withColumns({"group": lit(1), "weight": lit(1)})
    payloads_df = spark.range(20_000).withColumn("payload", lit(0))
    links_df = find_spanning_links(members_df, payloads_df, lambda _: match_all, 500)
    assert_same_rows(
        least_reachable(links_df).groupBy("component_id").count(), [(0, 20_000)]
    )
    assert comparisons.value < 25_000


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHashConfig(bits=bits)
    for num_shared, similarity in ((0, 0.0), (104, 0.5), (204, 1.0)):
        estimates = []
        for seed in range(100):
            words = generate_random_words(204, seed)
            sketches = minhash.sketch(
                pa.array([" ".join(words), " ".join(words[:num_shared]) or "other"])
            )
            signatures = minhash.unpacked(sketches.field("signature"))
            estimates.append(minhash.similarity(signatures[0], signatures[1:]))
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.025)


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    text, other_text = prose(50, 1), prose(50, 2)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (None, text),
        (7, other_text),
        (8, None),
    ]
    schema = "id string, doc_id int, text string, kept int, count string, _tag int"
    docs_df = create_dataframe(spark, [("x", *row, 1, "y", 2) for row in rows], schema)
    expected = 2 * [(5, 46, 5, True), (None, 46, None, True)] + [
        (9, 47, 5, False),
        (7, 46, 7, True),
        (8, 0, 8, True),
    ]
    assert_same_rows(cluster_near_duplicates(docs_df), expected)
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [("x", *row, 1, "y", 2) for row in rows[1:] if row[0] != 9],
    )


@pytest.mark.parametrize("wordless", [None, " \t"])
def test_blank_rows_with_duplicate_ids_do_not_merge_clusters(spark, wordless):
    words = generate_random_words(104, "shared")
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:78])),
        (1, wordless),
        (2, wordless),
    ]
    expected = [(1, 100, 1, True), (2, 74, 2, True), (1, 0, 1, True), (2, 0, 2, True)]
    assert_same_rows(
        cluster_near_duplicates(create_dataframe(spark, rows, TEXTS_SCHEMA)), expected
    )


def test_rows_are_deduplicated_before_comparison(spark):
    rows_seen = spark.sparkContext.accumulator(0)

    def build_matcher(payloads):
        rows_seen.add(len(payloads))
        return lambda row, candidates: candidates

    members_df = spark.range(2).withColumns({"group": lit(1), "weight": lit(1)})
    payloads_df = spark.range(10_000).select(
        (col("id") % 2).alias("id"), lit("text").alias("payload")
    )
    assert_same_rows(
        least_reachable(
            find_spanning_links(members_df, payloads_df, build_matcher, 500)
        ),
        [(0, 0), (1, 0)],
    )
    assert rows_seen.value == 2


def test_handles_empty_input(spark):
    assert (
        drop_near_duplicates(create_dataframe(spark, [], TEXTS_SCHEMA)).collect() == []
    )
