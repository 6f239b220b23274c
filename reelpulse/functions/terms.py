"""Single-pass matching of many literal terms, at a cost nearly independent of the number of terms."""

import itertools
import os
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    flatten,
    left,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
)


def find_terms(text: Column, terms: Collection[str]) -> Column:
    """Return a sorted array of the non-empty ``terms`` that are substrings of ``text``, including overlapping matches.

    A single regex finds the longest term at each position. Any other term matching there is a prefix of it.
    """
    if not terms:
        return array().cast("array<string>")
    sorted_terms = sorted(set(terms))
    longest_matches = array_distinct(
        regexp_extract_all(text, lit(f"(?=({_build_trie_pattern(sorted_terms)}))"), 1)
    )
    prefix_terms = [
        term
        for term, next_term in itertools.pairwise(sorted_terms)
        if next_term.startswith(term)
    ]
    if not prefix_terms:
        return sort_array(longest_matches)
    prefixes = flatten(transform(longest_matches, _prefixes))
    prefix_matches = F.filter(
        prefixes,
        lambda prefix: prefix.rlike(rf"\A{_build_trie_pattern(prefix_terms)}\z"),
    )
    return sort_array(array_union(longest_matches, prefix_matches))


def _prefixes(term: Column) -> Column:
    return transform(
        sequence(lit(1), F.length(term)), lambda length: left(term, length)
    )


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a longest-match regex for the sorted ``terms``, factoring out common prefixes as in a trie."""
    common_prefix = os.path.commonprefix(terms)
    escaped_prefix = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in common_prefix
    )
    if len(terms) == 1:
        return escaped_prefix
    suffixes = [
        term.removeprefix(common_prefix) for term in terms if term != common_prefix
    ]
    branches = "|".join(
        _build_trie_pattern(list(group))
        for _, group in itertools.groupby(suffixes, lambda suffix: suffix[0])
    )
    return f"{escaped_prefix}(?:{branches})" + ("?" if common_prefix in terms else "")
