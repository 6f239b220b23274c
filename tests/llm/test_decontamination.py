"""The benchmark questions in these tests are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from reelpulse.llm import decontamination
from reelpulse.llm.decontamination import (
    OverlapConfig,
    benchmark_index,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    join_item_windows,
    find_matching_windows,
)
from reelpulse.llm.queries import benchmark_contamination
from reelpulse.llm.tasks import store
from tests.helpers import assert_same_rows, get_physical_plan, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA, prose

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the lake and meets {}. Then {} gives {} {} shells. How many shells does {} have left?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3.5", "miles", "Anna", "Tom", "Anna", "twelve", "Tom"
)
BENCHMARK = list(
    enumerate(
        [
            QUESTION,
            "Name the largest living bird.",
            "Yes",
            None,
            "",
            "1 2 3 5 8 13 21 34 55",
        ],
        1,
    )
)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of materialized intermediate results, which the final plan does not include."""
    plans = []

    def store_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return store(df, purpose)

    monkeypatch.setattr(decontamination, "store", store_spy)
    return plans


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_matches_only_copies_and_consistent_variants(
    splitting, stored_plans, max_broadcast_bytes
):
    texts = {
        1: f"{prose(30_000, 1)} {QUESTION} {prose(20, 2)}",
        2: QUESTION.upper().replace(" ", "!!\n "),
        3: QUESTION.lower(),
        4: QUESTION_TEMPLATE.format(
            "Émile", "1,200", "km", "Priya", "Émile", "Priya", "7", "Émile"
        ),
        5: "Quiz: name the largest living bird!",
        6: "It starts 1, 2, 3, 5, 8, 13, 21, 34, 55.",
        7: QUESTION_TEMPLATE.format(
            "Lee", "4", "km", "Priya", "Omar", "Sam", "7", "Kim"
        ),
        8: QUESTION_TEMPLATE.format("Lee", "4", "km", "Lee", "Lee", "Lee", "7", "Lee"),
        9: QUESTION_TEMPLATE.format("12", "Tom", "miles", "7", "12", "7", "Anna", "12"),
        10: "Yes, Tom walks 3.5 miles to the lake and swims.",
        11: " ".join(map(str, range(100))),
    }
    docs = create_dataframe(splitting, texts.items(), TEXTS_SCHEMA)
    benchmark = create_dataframe(splitting, 2 * BENCHMARK, ITEMS_SCHEMA)
    matches = find_benchmark_matches(
        docs, benchmark, OverlapConfig(max_broadcast_bytes=max_broadcast_bytes)
    )
    expected = [
        (1, 1, False),
        (2, 1, False),
        (3, 1, False),
        (4, 1, True),
        (5, 2, False),
        (6, 6, False),
    ]
    assert_same_rows(
        matches,
        [
            (doc_id, item_id, 1.0, is_variant)
            for doc_id, item_id, is_variant in expected
        ],
    )
    assert any(
        "Broadcast" in plan for plan in [*stored_plans, get_physical_plan(matches)]
    ) == (max_broadcast_bytes > 0)


def test_matches_number_and_unit_without_space(spark):
    text = QUESTION_TEMPLATE.format(
        "Lee", "5", "km", "Priya", "Lee", "Priya", "7", "Lee"
    ).replace("5 km", "5km")
    matches = find_benchmark_matches(
        create_dataframe(spark, [(1, text)], TEXTS_SCHEMA),
        create_dataframe(spark, BENCHMARK, ITEMS_SCHEMA),
    )
    assert_same_rows(matches, [(1, 1, 1.0, True)])


def test_boilerplate_alone_yields_no_candidate_pairs_but_counts_towards_overlap(
    splitting,
):
    boilerplate = "which of the following statements best describes the main reason"
    items = [(item_id, f"{boilerplate} {prose(30, item_id)}") for item_id in range(200)]
    contaminated = [(None, " ".join(items[7][1].split()[:13])), (-1, items[9][1])]
    docs = create_dataframe(
        splitting,
        [
            *contaminated,
            *((doc_id, f"{boilerplate} {doc_id}") for doc_id in range(1000)),
        ],
        TEXTS_SCHEMA,
    )
    benchmark = create_dataframe(splitting, items, ITEMS_SCHEMA)
    index = benchmark_index(benchmark)
    candidate_pairs = (
        join_item_windows(find_matching_windows(docs, index), index)
        .select("doc.id", "item.id")
        .distinct()
    )
    assert_same_rows(candidate_pairs.toDF("doc_id", "item_id"), [(None, 7), (-1, 9)])
    assert_same_rows(
        find_benchmark_matches(docs, benchmark),
        [(None, 7, 13 / 40, False), (-1, 9, 1.0, False)],
    )


def test_matches_items_that_share_a_template(spark):
    items = [
        (item_id, QUESTION.replace("twelve", str(item_id))) for item_id in range(40)
    ]
    matches = find_benchmark_matches(
        create_dataframe(spark, [(1, items[3][1])], TEXTS_SCHEMA),
        create_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(
        matches, [(1, item_id, 1.0, item_id != 3) for item_id in range(40)]
    )


def test_partial_overlap_with_long_item_matches_even_with_insertion(spark):
    words = prose(100, 0).split()
    texts = [words[10:22], words[10:23], [*words[:10], "inserted", *words[10:20]]]
    docs = create_dataframe(
        spark,
        [(index, " ".join(text)) for index, text in enumerate(texts)],
        TEXTS_SCHEMA,
    )
    matches = find_benchmark_matches(
        docs, create_dataframe(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    )
    assert_same_rows(matches, [(1, 1, 0.13, False), (2, 1, 0.2, False)])


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, sample_dir, sample_texts, stored_plans
):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(*(extract_ngrams(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in sample_texts
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    report = benchmark_contamination(spark, sample_dir)
    rows = report.collect()
    assert len(rows) == len(sample_texts)
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*stored_plans, get_physical_plan(report)])
    )


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (50, "fine")]
    contaminated = [(None, QUESTION), (50, QUESTION), (50, QUESTION)]
    docs = create_dataframe(
        spark,
        [(*row, "x", 1, 2) for row in clean + contaminated],
        f"{TEXTS_SCHEMA}, item_id string, _key int, words int",
    )
    benchmark = create_dataframe(
        spark, [*BENCHMARK, (None, "An item that has no id at all")], ITEMS_SCHEMA
    )
    expected = [(doc_id, False, [], 0.0) for doc_id, _ in clean] + [
        (doc_id, True, [1], 1.0) for doc_id, _ in contaminated
    ]
    assert_same_rows(contamination_report(docs, benchmark), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, "x", 1, 2) for row in clean]
    )


def test_empty_tables(spark):
    assert (
        contamination_report(
            create_dataframe(spark, [], TEXTS_SCHEMA),
            create_dataframe(spark, BENCHMARK, ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            create_dataframe(spark, [(1, QUESTION)], TEXTS_SCHEMA),
            create_dataframe(spark, [], ITEMS_SCHEMA),
        ),
        [(1, QUESTION)],
    )
