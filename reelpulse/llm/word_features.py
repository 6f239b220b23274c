"""Script-independent word tokenization and feature extraction for language identification."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from reelpulse.llm.arrays import (
    binary_column,
    mixed,
    lengths_to_offsets,
    to_python_values,
    raw_bytes,
    offsets_to_row_indices,
)

HASHED_FEATURES = 1 << 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_CODE_POINT_BYTES = 4

# Unicode has no letters beyond its first four planes.
_LETTER_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class Words:
    """The lowercased, dictionary-encoded words (runs of letters and their combining marks) in a batch of texts.

    Word ``i`` spans characters ``starts[i]`` to ``ends[i]`` of its text, and ``kinds[i]`` is its word ID.
    ``text_offsets`` delimits the words of each text, and ``letter_offsets`` the ``letters`` of each distinct word.
    """

    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    text_offsets: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        strings = to_python_values(texts)
        lowercase, is_letter = _build_letter_tables()
        code_points = lowercase[
            np.frombuffer(" ".join(strings).encode("utf-32-le"), np.uint32)
        ]
        starts, ends = (
            np.flatnonzero(np.diff(code_points > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        runs = binary_column(
            code_points[code_points > 0],
            lengths_to_offsets(ends - starts) * _CODE_POINT_BYTES,
        )
        is_word = np.logical_or.reduceat(is_letter[code_points], starts)
        starts = starts[is_word]
        ends = ends[is_word]
        encoded = runs.filter(is_word).dictionary_encode()
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        text_offsets = starts.searchsorted(text_starts)
        shift = np.repeat(text_starts[:-1], np.diff(text_offsets))
        letters, offsets = raw_bytes(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        return cls(
            starts - shift,
            ends - shift,
            word_ids,
            text_offsets,
            letters.view(np.uint32),
            offsets // _CODE_POINT_BYTES,
        )

    @property
    def n_kinds(self) -> int:
        return len(self.letter_offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.add.reduceat(
            mixed(self._places().astype(np.uint64) << 32 | self.letters),
            self.letter_offsets[:-1],
        )

    def uses(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a mask of the distinct words that contain any letter of ``alphabet``."""
        return np.logical_or.reduceat(
            np.isin(self.letters, alphabet, kind="table"), self.letter_offsets[:-1]
        )

    def features(self, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word ID, feature ID) pairs for the distinct words as two parallel arrays.

        Character n-grams, prefixes and suffixes are hashed to IDs below ``HASHED_FEATURES``. These are followed by
        one ID per entry of ``lexicon`` (sorted word hashes) and a final ID for out-of-vocabulary words.
        """
        word_ids = np.arange(self.n_kinds)
        row_indices = offsets_to_row_indices(self.letter_offsets)
        positions = self._places()
        lengths = np.diff(self.letter_offsets)
        hashes = self.hashes()
        lexicon_indices = lexicon.searchsorted(hashes)
        lexicon_indices[np.append(lexicon, np.uint64(0))[lexicon_indices] != hashes] = (
            len(lexicon)
        )
        pairs = [(word_ids, HASHED_FEATURES + lexicon_indices)]
        ngram_hashes = np.zeros(len(self.letters), np.uint64)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            # Hash the n-gram ending at each position. Separate 16-bit slices give the n-gram, prefix and suffix IDs.
            ngram_hashes = mixed(np.roll(ngram_hashes, 1) + self.letters)
            ngram_ids, prefix_ids, suffix_ids, _ = (
                ngram_hashes.view(np.uint16).reshape(-1, 4).T
            )
            eligible_words = word_ids[lengths >= size]
            pairs.append(
                (
                    eligible_words,
                    prefix_ids[self.letter_offsets[eligible_words] + size - 1],
                )
            )
            pairs.append(
                (
                    eligible_words,
                    suffix_ids[self.letter_offsets[eligible_words + 1] - 1],
                )
            )
            if size <= _MAX_NGRAM_LENGTH:
                within_word = positions >= size - 1
                pairs.append((row_indices[within_word], ngram_ids[within_word]))
        row_indices, feature_ids = map(np.concatenate, zip(*pairs))
        return row_indices, feature_ids

    def _places(self) -> np.ndarray:
        return np.arange(len(self.letters)) - np.repeat(
            self.letter_offsets[:-1], np.diff(self.letter_offsets)
        )


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase of each letter or mark (0 otherwise), and a letter mask."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in range(_LETTER_CODE_POINT_LIMIT):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter
