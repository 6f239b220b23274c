"""Token counting for unigram tokenizers, without materialising the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from reelpulse.llm.arrays import to_python_values
from reelpulse.llm.tasks import BoundedCache, make_batch_udf, sanitize_utf8

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class _Viterbi:
    """Viterbi search for the best segmentation of a chunk of normalised text."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (-len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (-1, min(scores.values()) - _UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        """Count tokens by tracking the best score and piece count for each prefix, without backpointers.

        Matches are ordered by end position, then longest first, so only a strictly higher score replaces the best.
        """
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (index, self._unknown)
                for index, char in enumerate(text)
                if char not in self._characters
            )
            matches = sorted([*matches, *unknown_matches])
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        last_unknown_end = None
        for last_index, (start_offset, score, is_unknown) in matches:
            end = last_index + 1
            start = end + start_offset
            if (path_score := best_scores[start] + score) > best_scores[end]:
                num_pieces = 1
                if is_unknown:
                    num_pieces = (
                        len(text[last_index].encode())
                        if self._byte_fallback
                        else int(last_unknown_end != start)
                    )
                    last_unknown_end = end
                best_scores[end], counts[end] = path_score, counts[start] + num_pieces
        return counts[-1]


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of a text, given a score for each piece.

    Follows the Unigram model of the ``tokenizers`` library. Ties are broken by the longest final piece.
    An out-of-vocabulary character can be treated as unknown. With ``byte_fallback`` it then counts as one
    token per UTF-8 byte; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        if not scores:
            raise ValueError("The vocabulary is empty")
        self._normalize = normalize
        # If no piece crosses a word boundary, words can be segmented independently and their counts cached.
        spans_words = SPACE_MARKER not in scores or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._stretch = re.compile(
            "(?s).+"
            if spans_words
            else f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
        )
        self._known_words = BoundedCache(_Viterbi(scores, byte_fallback).count)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramCounter:
        """Load the non-reserved pieces, their scores and the text normalisation from a SentencePiece model.

        A non-unigram model supplies only its vocabulary: counts come from the highest-scoring
        segmentation, not from that model's own algorithm.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), partial(_normalize_with_model, model)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        chunked_texts = (
            self._stretch.findall(self._normalize(text))
            for text in to_python_values(texts)
        )
        return pa.array(
            [
                sum(map(self._known_words.__getitem__, chunks))
                for chunks in chunked_texts
            ],
            pa.int64(),
        )


def count_tokens(
    df: DataFrame,
    counter: UnigramCounter,
    text: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full ``text`` value as ``output_col``, replacing any column of that name.

    Rows are processed independently, without a shuffle, so duplicates are preserved. Null or empty text
    has zero tokens. Malformed UTF-8 is read as U+FFFD.
    """
    return df.withColumn(
        output_col,
        make_batch_udf(df.sparkSession, counter.count, "bigint")(sanitize_utf8(text)),
    )


def _normalize_with_model(
    model: sentencepiece.SentencePieceProcessor, text: str
) -> str:
    return model.normalize(text)
