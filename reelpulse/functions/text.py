"""Text features for comments and the formula that combines them into a toxicity score."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    cos,
    encode,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftright,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# Default toxic keywords. They match as substrings, so "skill" is a hit for "kill".
KEYWORDS = (
    "hate",
    "stupid",
    "idiot",
    "moron",
    "kill",
    "die",
    "worst",
    "terrible",
    "awful",
    "disgusting",
    "pathetic",
    "loser",
    "trash",
    "garbage",
)

_CAPITAL = r"[\p{javaUpperCase}&&[\x{0}-\x{FFFF}]]"
_WORD = r"[\p{L}\p{Nd}]+"


@dataclass(frozen=True)
class ScoreWeights:
    """Feature weights for the toxicity score."""

    any_hit: float = 0.3
    per_hit: float = 0.1
    capitals: float = 0.2
    exclamations: float = 0.1

    def base_score(self, hits: Column) -> Column:
        """Compute the unclamped score from ``hits`` and the ``style_signals`` columns; null for empty text.

        Two hits score exactly at the default threshold, so the floating-point addition order affects classification.
        """
        length = col("text_length")
        return (
            when(hits > 0, self.any_hit + hits * self.per_hit).otherwise(0.0)
            + try_divide(col("capitals"), length) * self.capitals
            + try_divide(col("exclamations"), length) * self.exclamations
        )


WEIGHTS = ScoreWeights()


def keyword_hits(lowercase_text: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Count the ``keywords`` that occur in lowercase text. Each keyword counts at most once."""
    return reduce(
        operator.add,
        (contains(lowercase_text, lit(word)).cast("int") for word in keywords),
        lit(0),
    )


def style_signals(text: Column) -> dict[str, Column]:
    """Return the text length, uppercase count and exclamation mark count, all in UTF-16 code units."""
    return {
        "text_length": shiftright(octet_length(encode(text, "UTF-16BE")), 1),
        "capitals": regexp_count(text, lit(_CAPITAL)),
        "exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }


def clamp(value: Column) -> Column:
    """Clamp a value to [0, 1]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value > 1.0, 1.0).when(value < 0.0, 0.0).otherwise(value)


def stable_gaussian(key: Column, seed: int) -> Column:
    """Return a standard normal sample determined only by ``key`` and ``seed`` (Box-Muller over two hashes)."""

    def uniform(stream: int) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), lit(stream), key), 12)
        return (bits + 0.5) / float(2**52)

    return sqrt(-2.0 * log(uniform(0))) * cos(math.tau * uniform(1))


def words(lowercase_text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits, preserving order."""
    return regexp_extract_all(lowercase_text, lit(_WORD), 0)
