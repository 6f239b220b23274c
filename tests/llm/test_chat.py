"""All chat turns in these tests are synthetic."""

import random
from hashlib import sha256

import pytest

from reelpulse.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.helpers import assert_same_rows, get_physical_plan, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        )
        yield conv_id, len(sorted_turns), turns_hash, len(assistant_text), loss_hash


def test_builds_formatted_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é😀 </turn>"), (1, 0, "user", "### a\\b")]
    formatted = format_conversations(create_dataframe(spark, rows, TURNS_SCHEMA))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "### user:\n#\\## a\\\\b</turn>\n### assistant:\né😀 <\\/turn></turn>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "é😀 <\\/turn>"
    ]
    assert (
        get_physical_plan(formatted).partition("Initial Plan")[0].count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>")]
)
def test_round_trip_handles_adversarial_texts_nulls_and_ties(small_batches, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        " ",
        ":",
        "\n",
        "<",
        "</turn>",
        "</turn",
        "<|end|>",
        "<|text|>",
        "$1",
        "é",
        "x",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            *map(
                rng.choice,
                (
                    [1, 2, 3, None],
                    [-1, 0, 1, 2, None],
                    ["assistant", make_adversarial_text(), None],
                ),
            ),
            text,
        )
        for text in [*EDGE_CASE_TEXTS, *(make_adversarial_text() for _ in range(400))]
    ]
    rows += rows[:20]
    turns = create_dataframe(
        small_batches,
        [(*row, 1, "x") for row in rows],
        f"{TURNS_SCHEMA}, part int, formatted string",
    )
    digests = conversation_digests(format_conversations(turns, template), template)
    assert_same_rows(digests.drop("formatted_chars"), compute_expected_digests(rows))


def test_splits_large_conversation_by_max_turns(small_batches):
    turn_numbers = [*range(-20, 200), *[7] * 50, *[None] * 30]
    rows = [
        (1, turn, "assistant", f"say {index}")
        for index, turn in enumerate(turn_numbers)
    ]
    formatted = format_conversations(
        create_dataframe(small_batches, rows, TURNS_SCHEMA), max_turns=16
    )
    assert max(row.n_turns for row in formatted.collect()) == 16
    assert_same_rows(
        conversation_digests(formatted).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_empty_input(spark):
    assert (
        conversation_digests(
            format_conversations(create_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("turn_end", ["\n", "\\end", "==="])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
