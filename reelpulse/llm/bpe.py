"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file."""

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelpulse.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    to_python_values,
    struct_column,
)
from reelpulse.llm.tasks import (
    BoundedCache,
    make_batch_udf,
    sanitize_utf8,
    with_computed_columns,
)

# Default split pattern for a byte-level pre-tokenizer that does not define its own.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_SYMBOL = -1
_ID_BYTES = 4
_ROUND_TRIP_SCHEMA = "token_ids array<int>, packed_ids binary, decoded string"


class _WordEncoder:
    """Applies the merge rules of a BPE model to one word at a time."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._byte_ids = [vocab[char] for char in _byte_alphabet()]
        self._last_byte_ids = [vocab[char + suffix] for char in _byte_alphabet()]

    def encode(self, word: str) -> bytes:
        """Encode a word as token IDs packed into 32-bit integers."""
        word_bytes = word.encode()
        symbols = [self._byte_ids[byte] for byte in word_bytes]
        symbols[-1] = self._last_byte_ids[word_bytes[-1]]
        return array("i", self._merge(symbols)).tobytes()

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in ascending rank order, breaking ties left to right, in O(n log n).

        The symbols form a doubly linked list. The heap uses lazy deletion: entries invalidated by a
        neighbouring merge stay in place and are skipped when popped.
        """
        get_rank, merges = self._ranks.get, self._merges
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # One sentinel covers both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols.append(_NO_SYMBOL)
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairTokenizer:
    """A byte-level BPE tokenizer that produces the same token IDs as the ``tokenizers`` library.

    It does not add special tokens, truncate or pad. Any other unsupported option in the file raises
    ``ValueError`` rather than silently producing different IDs.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        self._known_words = BoundedCache(_WordEncoder(spec["model"]).encode)

        self._restores_bytes = spec["decoder"] is not None
        char_to_byte = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
            if token not in self._special_ids
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        packed_ids = [
            b"".join(self._encode_parts(text)) for text in to_python_values(texts)
        ]
        offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in packed_ids])
        return list_column(np.frombuffer(b"".join(packed_ids), np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list by concatenating its tokens, separated by spaces if no decoder is configured."""
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_column(tokens.drop_null(), offsets),
            b"" if self._restores_bytes else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_python_values(joined)],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        packed_ids = binary_column(
            ids.values.to_numpy().astype("<u4"),
            ids.offsets.to_numpy().astype(np.int64) * _ID_BYTES,
        )
        return struct_column(
            token_ids=ids, packed_ids=packed_ids, decoded=self.decode(ids)
        )

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield array("i", [self._special_ids[part]]).tobytes()
                continue
            for normalize in self._normalizers:
                part = normalize(part)
            yield b"".join(
                map(
                    self._known_words.__getitem__,
                    self._word.findall(part, concurrent=False),
                )
            )


def encode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text`` without truncation and add the token IDs as ``output``, replacing any existing column.

    Rows are encoded independently, without a shuffle, so duplicates are preserved. Null or empty text yields an
    empty list. Special token strings in the text are encoded as those tokens. Malformed UTF-8 is read as U+FFFD.
    """
    return df.withColumn(
        output,
        make_batch_udf(df.sparkSession, tokenizer.encode, "array<int>")(
            sanitize_utf8(text)
        ),
    )


def decode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode ``ids`` and add the text as ``output``, replacing any existing column.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and special tokens are kept.
    """
    return df.withColumn(
        output, make_batch_udf(df.sparkSession, tokenizer.decode, "string")(ids)
    )


def round_trip(
    df: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker instead of two, with the same edge case handling.

    Adds ``token_ids``, ``decoded`` and ``packed_ids`` (the token IDs as little-endian 32-bit integers).
    """
    return with_computed_columns(
        df, tokenizer.round_trip, _ROUND_TRIP_SCHEMA, sanitize_utf8(text)
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible characters map to themselves, other bytes to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option
            for option in ("single_word", "lstrip", "rstrip", "normalized")
            if token[option]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")


def _get_steps(section: dict | None, key: str) -> list[dict]:
    return section.get(key, [section]) if section else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.sub, pattern, content.replace("\\", "\\\\"), concurrent=False
            )
        case {"type": "Lowercase"}:
            return _lowercase_per_character
    raise ValueError(f"Unsupported normalizer: {step}")


def _lowercase_per_character(text: str) -> str:
    """Lowercase text without the word-final sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
