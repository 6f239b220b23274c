"""Format conversation turns as training text with a loss mask, and parse the formatted output."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    lit,
    regexp_replace,
    row_number,
)

from reelpulse.llm.arrays import (
    list_column,
    lengths_to_offsets,
    expand_ranges,
    raw_bytes,
    offsets_to_row_indices,
    struct_column,
)
from reelpulse.llm.tasks import Columns, map_batches, map_sorted_groups

_PART_KEY = ("conv_id", "section", "part")
_FORMATTED_SCHEMA = "section long, part long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    any substring that could be parsed as a delimiter. Unescaping restores the original.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>\n"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in (*self._turn_marks, self.role_end)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for terminator in (self.role_end, self.turn_end):
            if any(
                terminator.endswith(terminator[:length])
                for length in range(1, len(terminator))
            ):
                raise ValueError(
                    f"{terminator!r} ends as it starts, so the end of a text could run into it"
                )

    @property
    def _turn_marks(self) -> tuple[str, str]:
        return self.turn_start.strip(), self.turn_end.strip()

    def escaped_role(self, role: Column) -> Column:
        return _escape_column(role, [*self._turn_marks, self.role_end])

    def escaped_text(self, text: Column) -> Column:
        return _escape_column(text, self._turn_marks)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield unescape(role), unescape(text)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each output row has ``n_turns``, the ``formatted`` text and its ``loss_spans``: the half-open code point ranges
    of the trained roles' texts. A row holds at most ``max_turns`` turns. Longer conversations are split across
    tasks; concatenate their rows in ``section`` and ``part`` order to reassemble them.

    Every input row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then by role and
    text. A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    last_section = lit(np.iinfo(np.int64).max)
    sections_df = turns_df.select(
        "conv_id",
        coalesce(expr(f"turn div {max_turns}"), last_section).alias("section"),
        "turn",
        role,
        text,
    )
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "section").orderBy(*sort_cols))
        - 1
    )
    parts_df = sections_df.withColumn(
        "part", floor(row_index / max_turns)
    ).sortWithinPartitions("conv_id", "section", *sort_cols)
    escaped_df = parts_df.select(
        *_PART_KEY,
        template.escaped_role(col("role")).alias("role"),
        template.escaped_text(col("text")).alias("text"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    return map_sorted_groups(
        escaped_df,
        _PART_KEY,
        partial(_assemble_turns, template),
        f"{_id_field_ddl(turns_df)}, {_FORMATTED_SCHEMA}",
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums to audit ``format_conversations`` output against its source. Per ``conv_id``:

    - ``n_turns`` and ``turns_sha256``, over the parsed roles and texts, each followed by a newline;
    - ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans;
    - ``formatted_chars``.

    SHA-256 must be computed sequentially, so a conversation's parts are streamed in order through a single task.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id, **_compute_digest(template, parts)}
            for conv_id, parts in conversations
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    sorted_df = (
        formatted_df.select(*_PART_KEY, "formatted", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    return map_batches(
        sorted_df, digest_partition, f"{_id_field_ddl(formatted_df)}, {_DIGEST_SCHEMA}"
    )


def _assemble_turns(
    template: ChatTemplate, turns: pa.RecordBatch, part_offsets: np.ndarray
) -> Columns:
    """Write the five segments of every turn into a single buffer, using one scatter per segment type."""
    turn_start, role_end, turn_end = (
        pa.repeat(delimiter, len(turns))
        for delimiter in (template.turn_start, template.role_end, template.turn_end)
    )
    segments = [turn_start, turns["role"], role_end, turns["text"], turn_end]
    n_segments, text_segment_idx = len(segments), 3
    contents, content_offsets = zip(*map(raw_bytes, segments))
    lengths = np.column_stack([np.diff(offsets) for offsets in content_offsets])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for segment_idx, content in enumerate(contents):
        buffer_view[
            expand_ranges(
                byte_offsets[segment_idx:-1:n_segments], lengths[:, segment_idx]
            )
        ] = content
    row_offsets = pa.py_buffer(byte_offsets[part_offsets * n_segments])

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    is_trained = turns["trained"].to_numpy(zero_copy_only=False)
    loss_indices = np.flatnonzero(is_trained) * n_segments + text_segment_idx
    part_starts = char_offsets[part_offsets * n_segments][
        offsets_to_row_indices(part_offsets)[is_trained]
    ]
    spans = struct_column(
        start=char_offsets[loss_indices] - part_starts,
        end=char_offsets[loss_indices + 1] - part_starts,
    )
    return {key: turns[key].take(part_offsets[:-1]) for key in _PART_KEY} | {
        "n_turns": np.diff(part_offsets),
        "formatted": pa.LargeStringArray.from_buffers(
            len(part_offsets) - 1, row_offsets, buffer
        ),
        "loss_spans": list_column(spans, lengths_to_offsets(is_trained)[part_offsets]),
    }


def _compute_digest(template: ChatTemplate, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        turns = [f"{role}\n{text}\n" for role, text in template.parse(formatted)]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _escape_column(text: Column, delimiters: Iterable[str]) -> Column:
    first_char_pattern = "|".join(
        rf"\Q{delimiter[0]}\E(?=\Q{delimiter[1:]}\E)" for delimiter in delimiters
    )
    return regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")


def _id_field_ddl(df: DataFrame) -> str:
    return df.select("conv_id").schema.toNullable().toDDL()
