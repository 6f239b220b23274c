"""Exact substring deduplication: remove passages that occur earlier in the corpus (Lee et al., ACL 2022).

A corpus-wide suffix array is not needed. Identical windows have the same minimizer, so texts are split into
overlapping pieces whose windows share a minimizer, and suffixes are sorted only within each minimizer's bucket.

Hot buckets that are too large for one task are salted into sub-buckets. Duplicates within a sub-bucket are final.
First occurrences are re-bucketed with a longer, more selective anchor, until no bucket needs to be split.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    struct,
    when,
)

from reelpulse.llm.arrays import (
    binary_column,
    list_column,
    mixed,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
    raw_bytes,
    offsets_to_row_indices,
    run_offsets,
    struct_column,
)
from reelpulse.llm.suffixes import group_equal_windows, minimizers
from reelpulse.llm.tasks import Columns, map_batches, store, with_computed_columns
from reelpulse.scaling.hot_keys import collect_top_heavy_keys, is_listed_key
from reelpulse.scaling.joins import skew_join

# ``variant`` distinguishes different texts that share an id.
_POSITION_KEY = ("id", "variant", "start")
_PIECES_SCHEMA = "bucket long, id long, variant int, start int, piece binary"
_FINDINGS_SCHEMA = "id long, variant int, start int, end int, piece binary"
_REMAINDER_SCHEMA = "kept binary, removed_spans array<struct<start: int, end: int>>"
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``window`` is the minimum repeat length in bytes; the others only affect performance.

    The pieces total over three times the size of the text. They are shuffled in ``sweeps`` sequential passes, so
    more sweeps use less disk but need more scans. Buckets with roughly ``hot_pieces`` pieces or more are split.
    """

    window: int = 100
    sweeps: int = 3
    hot_pieces: int = 4000

    def __post_init__(self) -> None:
        if self.window < 1 or self.sweeps < 1 or self.hot_pieces < 4:
            raise ValueError(
                "window and sweeps must be positive, and hot_pieces at least 4"
            )

    def anchor(self, level: int) -> int:
        """Return the anchor length: 1/5 of the window at level 0, growing by 2/3 of the remainder at each level."""
        return self.window - self.window * 4 // (5 * 3**level)


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeats, returning each row's integer ``doc_id``, ``n_bytes``, ``kept`` bytes and ``removed_spans``.

    A byte of UTF-8 text is removed if it lies in a window that also occurs earlier, either in a document with a
    smaller id or at a lower offset in the same one. Windows may overlap and are matched against the original input.
    Spans are maximal, end-exclusive byte ranges. They can split a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty. Duplicate rows are not repeats of each other, so they get the same result;
    different texts with the same id are ordered by hash. Rows with a null id are left intact and never count
    as an earlier occurrence. Other columns are ignored.
    """
    content = coalesce(text, lit("")).cast("binary")
    texts = docs.select(col(doc_id).cast("long"), F.hash(content), content).toDF(
        "id", "variant", "piece"
    )
    spans = _find_repeated_spans(
        texts.dropna(subset="id").withColumn("start", lit(0)), config
    )
    spans_by_text = spans.groupBy("id", "variant").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    texts_with_spans = skew_join(texts, spans_by_text, ["id", "variant"], "left")
    deduped = with_computed_columns(
        texts_with_spans, _remove_spans, _REMAINDER_SCHEMA, "piece", "spans"
    )
    return deduped.select(
        col("id").alias(doc_id),
        length("piece").cast("long").alias("n_bytes"),
        "kept",
        "removed_spans",
    )


def _find_repeated_spans(pending: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    span_dfs = []
    for level in itertools.count():
        split_texts = partial(
            _split_into_pieces, window=config.window, anchor=config.anchor(level)
        )
        hot_buckets = collect_top_heavy_keys(
            pending, ["bucket"], config.hot_pieces, split_texts
        )
        is_hot = is_listed_key(["bucket"], hot_buckets) if hot_buckets else lit(False)
        sweeps = 1 if level else config.sweeps
        sweep_inputs = (
            split_texts(pending, sweep=sweep, sweeps=sweeps) for sweep in range(sweeps)
        )
        sweep_results = [
            store(_find_repeats_in_buckets(df, is_hot, level, config), "repeats")
            for df in sweep_inputs
        ]
        findings = reduce(DataFrame.union, sweep_results)
        span_dfs.append(findings.filter(col("piece").isNull()))
        pending = findings.filter(col("piece").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def _split_into_pieces(
    texts: DataFrame, window: int, anchor: int, sweep: int = 0, sweeps: int = 1
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = raw_bytes(batch["piece"])
            if len(data) < window:
                continue
            run_starts, buckets = _find_bucket_runs(data, window, anchor)
            boundaries = np.sort(
                np.concatenate(
                    [run_starts, offsets, np.maximum(offsets - window + 1, 0)]
                )
            )
            boundaries = boundaries[run_start_mask(boundaries)]
            starts = boundaries[:-1]
            lengths = np.diff(boundaries) + window - 1
            rows = offsets.searchsorted(starts, "right") - 1
            buckets = buckets[run_starts.searchsorted(starts, "right") - 1]
            is_selected = (starts + window <= offsets[rows + 1]) & (
                buckets % sweeps == sweep
            )
            yield _places(batch, offsets, starts[is_selected]) | {
                "bucket": buckets[is_selected],
                "piece": _slices(data, starts[is_selected], lengths[is_selected]),
            }

    return map_batches(
        texts.select(*_POSITION_KEY, "piece"), split_batches, _PIECES_SCHEMA
    )


def _find_bucket_runs(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and bucket of each run of same-bucket windows, capped at ``_WINDOWS_PER_BATCH`` each."""
    run_starts, buckets = [], []
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        batch_minimizers = minimizers(
            data[start : start + _WINDOWS_PER_BATCH + window - 1], window, anchor
        )
        runs = run_offsets(batch_minimizers)[:-1]
        run_starts.append(start + runs)
        buckets.append(batch_minimizers[runs])
    return np.concatenate(run_starts), mixed(np.concatenate(buckets)).view(np.int64)


def _find_repeats_in_buckets(
    pieces: DataFrame, is_hot: Column, level: int, config: RepeatSearchConfig
) -> DataFrame:
    """Return spans of repeated windows (with a null ``piece``) and the unresolved pieces from split buckets."""
    n_salts = min(
        int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        config.hot_pieces // 2,
    )
    salt = when(col("is_split"), pmod(F.hash(*_POSITION_KEY, lit(level)), lit(n_salts)))
    sorted_pieces = (
        pieces.withColumn("is_split", is_hot)
        .repartition("bucket", salt)
        .sortWithinPartitions("bucket", *_POSITION_KEY)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, is_split in _rebatch_by_bucket(
            batches, 4 * config.hot_pieces * config.window
        ):
            yield from _classify_windows(batch, is_split, config.window)

    return map_batches(sorted_pieces, classify_batches, _FINDINGS_SCHEMA)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted pieces at bucket boundaries, or mid-bucket past ``max_bytes``, and flag rows in split buckets."""
    carryover, oversized_buckets = [], []

    def with_split_mask(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, batch["is_split"].to_numpy(zero_copy_only=False) | np.isin(
            batch["bucket"], oversized_buckets[-2:]
        )

    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        end = buckets.searchsorted(buckets[-1])
        carryover = [batch.slice(end)]
        if len(raw_bytes(batch["piece"][end:])[0]) > max_bytes:
            carryover, end = [], len(batch)
            oversized_buckets.append(buckets[-1])
        if end:
            yield with_split_mask(batch.slice(0, end))
    yield from map(with_split_mask, carryover)


def _find_duplicate_windows(
    pieces: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate windows in the sorted ``pieces``, and of their first occurrences.

    A piece that exactly duplicates an earlier one skips the suffix sort and is paired directly with that piece.
    """
    data, offsets = raw_bytes(pieces["piece"])
    starts = offsets[:-1]
    counts = np.diff(offsets) - window + 1
    codes = pieces["piece"].dictionary_encode().indices.to_numpy()
    first_rows = np.unique(codes, return_index=True)[1]
    dup_rows = np.flatnonzero(first_rows[codes] != np.arange(len(codes)))

    buckets = np.repeat(
        offsets_to_row_indices(run_offsets(pieces["bucket"].to_numpy()[first_rows])),
        counts[first_rows],
    )
    suffixes, groups = group_equal_windows(
        data, expand_ranges(starts[first_rows], counts[first_rows]), buckets, window
    )
    group_offsets = run_offsets(groups)
    first_pos = np.repeat(suffixes[group_offsets[:-1]], np.diff(group_offsets))
    return (
        np.append(
            suffixes[suffixes != first_pos],
            expand_ranges(starts[dup_rows], counts[dup_rows]),
        ),
        np.append(
            first_pos[suffixes != first_pos],
            expand_ranges(starts[first_rows[codes[dup_rows]]], counts[dup_rows]),
        ),
    )


def _classify_windows(
    pieces: pa.RecordBatch, is_split: np.ndarray, window: int
) -> Iterator[Columns]:
    data, offsets = raw_bytes(pieces["piece"])
    counts = np.diff(offsets) - window + 1
    row_by_pos = offsets_to_row_indices(offsets)
    dup_pos, first_pos = _find_duplicate_windows(pieces, window)
    dup_rows = row_by_pos[dup_pos]
    first_rows = row_by_pos[first_pos]
    text_ids = offsets_to_row_indices(
        run_offsets(pieces["id"].to_numpy(), pieces["variant"].to_numpy())
    )
    shifts = pieces["start"].to_numpy() - offsets[:-1]
    location_differs = (text_ids[dup_rows] != text_ids[first_rows]) | (
        dup_pos + shifts[dup_rows] != first_pos + shifts[first_rows]
    )

    is_repeated, is_unresolved = np.zeros((2, len(data)), bool)
    is_repeated[dup_pos[location_differs]] = True
    is_unresolved[expand_ranges(offsets[:-1][is_split], counts[is_split])] = True
    is_unresolved[dup_pos] = False
    for mask in (is_repeated, is_unresolved):
        runs = run_offsets(mask, row_by_pos)
        starts = runs[:-1][mask[runs[:-1]]]
        lengths = np.diff(runs)[mask[runs[:-1]]] + window - 1
        locations = _places(pieces, offsets, starts)
        content = (
            _slices(data, starts, lengths)
            if mask is is_unresolved
            else pa.nulls(len(starts), pa.binary())
        )
        yield locations | {"end": locations["start"] + lengths, "piece": content}


def _places(
    pieces: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map ``positions`` in the concatenated ``pieces`` to the id, variant and byte offset of their source texts."""
    rows = offsets.searchsorted(positions, "right") - 1
    locations = {name: pieces[name].to_numpy()[rows] for name in _POSITION_KEY}
    return locations | {"start": locations["start"] + positions - offsets[rows]}


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[start:end] for start, end in bounds], pa.binary())


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = raw_bytes(texts)
    rows = offsets_to_row_indices(
        lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        offsets[rows] + bounds.to_numpy() for bounds in span_lists.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    runs = run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows, starts, ends = rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]

    keep_mask = np.ones(len(data), bool)
    keep_mask[expand_ranges(starts, ends - starts)] = False
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return struct_column(
        kept=binary_column(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        removed_spans=list_column(
            struct_column(start=starts - offsets[rows], end=ends - offsets[rows]),
            span_offsets,
        ),
    )
