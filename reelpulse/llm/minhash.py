"""Near-duplicate detection with b-bit MinHash (Li and König, WWW 2010), verified against the full shingle sets.

1. Compute one sketch per text and deduplicate texts with identical shingle sets.
2. Treat documents that share an LSH band as candidates. Estimate their similarity from the packed b-bit
   signatures, and cluster the candidates that could reach the threshold.
3. Verify matches by comparing shingle sets. Only the texts of clustered documents are shuffled, once per cluster.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelpulse.llm.arrays import (
    binary_column,
    list_column,
    mixed,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
    to_python_values,
    raw_bytes,
    struct_column,
)
from reelpulse.llm.linking import MatchFunction, least_reachable, find_spanning_links
from reelpulse.llm.tasks import store, with_computed_columns
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import first_per_key

_SKETCH_SCHEMA = "n_shingles long, set_hash binary, bands array<long>, signature binary"
_SHINGLES_PER_BATCH = 1024
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Prune a candidate if its estimated similarity is more than this many standard deviations below the threshold.
_MARGIN = 5

# Minimum size counted for each row, so that a block's byte limit also caps its row count.
_ROW_BYTES = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` words per shingle) is at
    least ``percent``. Texts are split on ASCII whitespace, and only A to Z are lowercased. With the defaults,
    the false negative rate is about 1 in 100,000 at the threshold and 1 in 10 million at 80% similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4
    bits: int = 2
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be between 1 and 100")
        if self.permutations % 64:
            raise ValueError("bands times rows_per_band must be a multiple of 64")

    @property
    def permutations(self) -> int:
        return self.bands * self.rows_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        return [
            self._shingles(text)
            for text in to_python_values(texts.cast(pa.large_binary()))
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        min_hashes = self._minima(sets)
        row_offsets = np.arange(len(sets) + 1)
        band_hashes = min_hashes.reshape(len(sets), self.bands, self.rows_per_band).sum(
            axis=2
        )
        signatures = self._packed(min_hashes)
        return struct_column(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            set_hash=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            bands=list_column(
                band_hashes.view(np.int64).ravel(), row_offsets * self.bands
            ),
            signature=binary_column(
                signatures, row_offsets * (self.bits * self.permutations // 8)
            ),
        )

    def unpacked(self, signatures: pa.Array) -> np.ndarray:
        """View a signature column as 64-bit words, indexed by document and bit plane."""
        return (
            raw_bytes(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )

    def similarity(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities, correcting for chance collisions in the low bits of the MinHash values."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def likely_matches(self, signatures: pa.Array) -> MatchFunction:
        planes = self.unpacked(signatures)
        return lambda row, others: others[
            self.similarity(planes[row], planes[others]) >= self._least_estimate
        ]

    def exact_matches(self, texts: pa.Array) -> MatchFunction:
        sets = self.shingle_sets(texts)
        signatures = self._packed(self._minima(sets))
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        last_row_by_code = np.full(len(encoded.dictionary), -1, np.int32)
        # A shingle unique to one text cannot be in an intersection. This bound prunes most outliers in a large cluster.
        max_overlap = np.add.reduceat(
            np.bincount(codes)[codes] > 1, offsets[:-1], dtype=np.int64
        )

        def meets_threshold(
            overlap: np.ndarray, row: int, others: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[row] + sizes[others] - overlap
            )

        def find_matches(row: int, others: np.ndarray) -> np.ndarray:
            others = others[
                meets_threshold(
                    np.minimum(max_overlap[row], max_overlap[others]), row, others
                )
            ]
            others = others[
                self.similarity(signatures[row], signatures[others])
                >= self._least_estimate
            ]
            last_row_by_code[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_row_by_code[codes[expand_ranges(offsets[others], sizes[others])]]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            return others[meets_threshold(overlap, row, others)]

        return find_matches

    @cached_property
    def _least_estimate(self) -> float:
        correction = 1 - 0.5**self.bits
        p_mismatch = (1 - self.percent / 100) * correction
        return (
            self.percent / 100
            - _MARGIN
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.permutations)
            / correction
        )

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mixed(np.arange(1, self.permutations + 1, dtype=np.uint64))

    def _shingles(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            shingles = mixed(shingles) + word_hashes[shift : shift + len(shingles)]
        shingles.sort()
        return shingles[run_start_mask(shingles)]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum under every permutation, rehashed so that the low bits are independent."""
        multipliers = self._seeds.astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for running_min, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return mixed(min_hashes + self._seeds)

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.stack(planes, axis=1).view(np.uint64)


def cluster_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each row's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Null or blank texts have no shingles and match nothing. Rows that share an id are treated as one document with
    all of their matches. Rows with a null id match nothing and are kept. Other columns are ignored.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("id"), col(text).alias("payload")
    )
    weighted = texts.withColumn(
        "weight", greatest(octet_length("payload"), lit(_ROW_BYTES))
    )
    sketches = store(
        with_computed_columns(weighted, config.sketch, _SKETCH_SCHEMA, "payload").drop(
            "payload"
        ),
        "sketches",
    )

    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = store(
        first_per_key(valid_sketches, ["set_hash"], ["id"]), "distinct-sets"
    )
    same_set_edges = skew_join(
        valid_sketches,
        distinct_sets.select("set_hash", col("id").alias("other")),
        ["set_hash"],
    )
    same_set_edges = store(
        same_set_edges.filter(col("id") != col("other")).select("id", "other"),
        "same-sets",
    )

    lsh_buckets = distinct_sets.select(
        explode("bands").alias("group"), "id", lit(_ROW_BYTES).alias("weight")
    )
    signatures = distinct_sets.select("id", col("signature").alias("payload"))
    candidate_edges = find_spanning_links(
        lsh_buckets, signatures, config.likely_matches, config.block_bytes
    )

    clusters = (
        least_reachable(candidate_edges)
        .toDF("id", "group")
        .join(distinct_sets.select("id", "weight"), "id")
    )
    non_blank_texts = texts.filter(col("payload").rlike(_WORD_CHARACTER))
    verified_edges = find_spanning_links(
        clusters, non_blank_texts, config.exact_matches, config.block_bytes
    )

    components = least_reachable(verified_edges.unionByName(same_set_edges))
    component_id = coalesce("component_id", "id")
    return skew_join(sketches, components, ["id"], "left").select(
        col("id").alias(doc_id),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(
        docs.select(doc_id, text).toDF("doc_id", "text"), config
    )
    id_counts = clusters.dropna(subset="doc_id").groupBy("doc_id", "kept").count()
    affected_ids = store(
        id_counts.filter(~col("kept") | (col("count") > 1)), "near-duplicates"
    )
    typed_id = col("doc_id").cast(docs.schema[doc_id].dataType).alias(doc_id)
    deduped = skew_join(docs, affected_ids.select(typed_id), [doc_id], "left_anti")
    repeated_ids = affected_ids.filter("kept").select(typed_id)
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            skew_join(docs, repeated_ids, [doc_id], "left_semi").dropDuplicates(
                [doc_id, text]
            )
        )
    return deduped.to(docs.schema)
