import random
import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest

from reelpulse.llm.queries import repeated_passages
from reelpulse.llm.repeats import RepeatSearchConfig, remove_repeats
from reelpulse.llm.suffixes import group_equal_windows
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA, prose


def remove_repeats_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                keep_mask[start : start + window] = bytes(window)
            seen.add(data[start : start + window])
        yield doc_id, len(data), bytes(compress(data, keep_mask)), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ]


def test_suffix_sort_groups_duplicate_windows_in_order():
    data = np.random.default_rng(0).choice(np.array([0, 255], np.uint8), 3000)
    starts = np.arange(len(data) - 12)
    suffixes, groups = group_equal_windows(data, starts, np.zeros(len(starts)), 13)
    windows = [data[start : start + 13].tobytes() for start in starts]
    assert suffixes.tolist() == sorted(
        (start for start in starts if windows.count(windows[start]) > 1),
        key=windows.__getitem__,
    )
    sorted_windows = [windows[start] for start in suffixes]
    assert (
        len(set(groups))
        == len(set(sorted_windows))
        == len(set(zip(groups, sorted_windows)))
    )


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in remove_repeats_brute_force(
            sample_texts, 100
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_handles_edge_cases_overlaps_and_passages_at_threshold(spark):
    passage = prose(60, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        passage[:50],
        passage[50:100],
        passage,
        f"#{passage[:99]}#",
        f"%{passage[:100]}%",
        "é" * 80,
    ]
    texts += [
        passage[200:300] + passage[:100],
        "è" + "é" * 60 + "è",
        prose(9000, 1) + passage,
        prose(9000, 1),
    ]
    rows = list(enumerate(texts, -5))
    assert_same_rows(
        remove_repeats(create_dataframe(spark, rows, TEXTS_SCHEMA)).collect(),
        remove_repeats_brute_force(rows, 100),
    )


@pytest.mark.parametrize("window", [1, 20])
def test_hot_and_overflowing_buckets_match_brute_force(small_batches, window):
    rng = random.Random(0)
    shared_line = prose(3, "line")
    texts = [
        f"{prose(4, seed % 50)} {shared_line} {prose(4, -seed)}" for seed in range(120)
    ] + [prose(12, "copy")] * 80
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(10)] + [
        "a" * 2000
    ] * 3
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    deduplicated_df = remove_repeats(
        create_dataframe(small_batches, rows, TEXTS_SCHEMA),
        RepeatSearchConfig(window, sweeps=2, hot_pieces=8),
    )
    assert_same_rows(
        deduplicated_df.collect(), remove_repeats_brute_force(rows, window)
    )


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    text = prose(40, 0)
    size = len(text)
    rows = [(None, text), *[(1, text)] * 40, (2, text)]
    docs_df = create_dataframe(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{TEXTS_SCHEMA}, start string, kept int",
    )
    expected = [(doc_id, size, text.encode(), []) for doc_id, _ in rows[:-1]] + [
        (2, size, b"", [(0, size)])
    ]
    assert_same_rows(
        remove_repeats(docs_df, RepeatSearchConfig(sweeps=1, hot_pieces=8)).collect(),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_repeats(create_dataframe(spark, [], TEXTS_SCHEMA)).collect() == []
