"""Regex detection of candidate credentials, and feature extraction for classifying them."""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Substrings of variable and key names that typically hold credentials.
_CREDENTIAL_NAMES = "key|token|secret|passw|pwd|passphrase|credential|auth"

# Candidate regexes by kind, most specific first. Each has a single capture group for the value. The provider
# token formats are those published by AWS, GitHub, GitLab, Slack, Stripe and Google.
PATTERNS = {
    "private_key": r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w+/=\s:,\\]|-\w)+(?:-----END [A-Z ]*PRIVATE KEY-----)?)",
    "provider_token": r"\b((?:AKIA|ASIA)[0-9A-Z]{16}\b|(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,})",
    "web_token": r"\b(eyJ[\w-]{8,500}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@",
    "bearer_token": r"\b(?:Bearer|Basic) +([\w.~+/-]{12,}=*)",
    "assignment": rf"""(?i:{_CREDENTIAL_NAMES})[\w-]{{0,20}}["']?[ \t]*(?:=>|:=|[:=])[ \t]*["']?([^\s"',;]{{8,}})""",
    "random_string": r"\b([\w+/-]{24,}=*)",
}

_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
_CONTEXT_CHARS = 60
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_LENGTHS = range(12, 3, -1)
_CHAR_CLASSES = "aA0-"
_CHAR_CLASS_TABLE = bytes(
    ord(
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "-"
    )
    for char in (bytes([code]) for code in range(256))
)

# Keyword groups, in order: credentials, hashes and identifiers, placeholders.
_WORD_TOPICS = (
    set(
        "key apikey token secret password passwd pwd passphrase credential auth bearer".split()
    ),
    set(
        "sha md hash checksum digest commit revision integrity etag id uuid public cache".split()
    ),
    set(
        "example sample dummy fake placeholder your here changeme redacted todo".split()
    ),
)

# Path keyword groups, in order: configuration, tests and documentation, generated files.
_PATH_TOPICS = (
    set(
        "env config conf settings secrets credentials deploy prod production properties".split()
    ),
    set(
        "test tests spec fixtures mock example examples sample docs readme md template".split()
    ),
    set("lock sum vendor dist build changelog log".split()),
)


class Candidate(NamedTuple):
    """A potential credential, with its surrounding text and document path."""

    kind: str
    value: str
    before: str
    after: str
    path: str


def detect_kinds(texts: pa.Array) -> np.ndarray:
    """Return a text-by-pattern match matrix. This linear-time prefilter lets most texts skip further scanning."""
    masks = (
        pc.match_substring_regex(texts, pattern.replace(r"\s", r"\s\v"))
        for pattern in PATTERNS.values()
    )
    return np.column_stack(
        [mask.fill_null(False).to_numpy(zero_copy_only=False) for mask in masks]
    )


def find_candidates(
    text: str, path: str, kinds: Container[str] = PATTERNS
) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(start, candidate)`` for each match of the given ``kinds``. Matches of different kinds may overlap."""
    for kind, pattern in _COMPILED.items():
        for match in pattern.finditer(text) if kind in kinds else ():
            start, end = match.span(1)
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield start, Candidate(kind, match[1], before, after, path)


def extract_features(candidate: Candidate, dictionary: Container[str]) -> list[float]:
    """Extract length, entropy, character, transition, dictionary coverage, kind, context and path features."""
    kind, value, before, after, path = candidate
    length = max(len(value), 1)
    char_classes = (
        value.encode("ascii", "replace").translate(_CHAR_CLASS_TABLE).decode()
    )
    transitions = Counter(pairwise(char_classes))
    char_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    words_before = _split_words(before)
    context_windows = (
        words_before[-1:],
        words_before[-3:],
        words_before,
        _split_words(value),
        _split_words(after)[:3],
    )
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        sum(map(value.lower().count, "0123456789abcdef")) / length,
        sum(map(value.count, "$<>{}[]().")) / length,
        *(char_classes.count(char_class) / length for char_class in _CHAR_CLASSES),
        *(
            transitions[first, second] / length
            for first in _CHAR_CLASSES
            for second in _CHAR_CLASSES
        ),
        char_deltas[0] / length,
        char_deltas[1] / length,
        _count_dictionary_chars(value.lower(), dictionary) / length,
        *(kind == name for name in PATTERNS),
        *(
            len(keywords.intersection(words))
            for words in context_windows
            for keywords in _WORD_TOPICS
        ),
        *(len(keywords.intersection(_split_words(path))) for keywords in _PATH_TOPICS),
    ]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _count_dictionary_chars(value: str, dictionary: Container[str]) -> int:
    """Count characters covered by dictionary words of 4 to 12 letters, using greedy longest match from the left."""
    covered = pos = 0
    while pos < len(value):
        match_sizes = (
            size
            for size in _WORD_LENGTHS
            if pos + size <= len(value) and value[pos : pos + size] in dictionary
        )
        size = next(match_sizes, 0)
        covered, pos = covered + size, pos + max(size, 1)
    return covered
