"""Credential detection and redaction: regexes find candidates, and a random forest filters out false positives."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from reelpulse.llm.arrays import struct_column
from reelpulse.llm.forest import RandomForest
from reelpulse.llm.secret_candidates import (
    PATTERNS,
    Candidate,
    find_candidates,
    extract_features,
    detect_kinds,
)
from reelpulse.llm.tasks import make_batch_udf, sanitize_utf8, with_computed_columns

REDACTION = "[REDACTED]"

_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)
_SCAN_SCHEMA = f"n_candidates int, secrets array<{from_arrow_type(_FINDING_TYPE).simpleString()}>, redacted string"


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if ``forest`` predicts a probability of at least ``min_probability``."""

    forest: RandomForest
    dictionary: frozenset[str]
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Collection[str],
        max_findings: int = 50_000,
    ) -> SecretScanner:
        """Train on up to ``max_findings`` distinct labelled ``findings``, sampled by hash.

        The input needs the ``Candidate`` fields, where nulls are treated as empty, and an ``is_secret`` label.
        Unlabelled rows are skipped. If no rows remain, the scanner classifies every candidate as a secret.
        """
        dictionary = frozenset(dictionary)
        fields = [coalesce(name, lit("")).alias(name) for name in Candidate._fields]
        labelled = findings.select(*fields, "is_secret").dropna().distinct()
        sample = labelled.orderBy(xxhash64(*labelled.columns)).take(max_findings) or [
            ("",) * len(fields) + (True,)
        ]
        features = np.array(
            [extract_features(Candidate(*row[:-1]), dictionary) for row in sample]
        )
        return cls(
            RandomForest.fit(features, np.array([row[-1] for row in sample], float)),
            dictionary,
        )

    def scan(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        """Scan a batch of texts and return one struct per text with the fields that ``scan_secrets`` adds."""
        kind_mask = detect_kinds(texts)
        matches = [
            (row, start, candidate)
            for row in np.flatnonzero(kind_mask.any(axis=1))
            for start, candidate in find_candidates(
                texts[row].as_py(),
                paths[row].as_py() or "",
                set(compress(PATTERNS, kind_mask[row])),
            )
        ]
        matches.sort(key=lambda match: (match[0], match[1], -len(match[2].value)))
        features = np.array(
            [
                extract_features(candidate, self.dictionary)
                for _, _, candidate in matches
            ],
            ndmin=2,
        )
        starts = [set() for _ in range(len(texts))]
        secrets = [[] for _ in range(len(texts))]
        for (row, start, candidate), probability in zip(
            matches, self.forest.probabilities(features) if matches else ()
        ):
            starts[row].add(start)
            if probability >= self.min_probability:
                finding = (
                    start,
                    start + len(candidate.value),
                    candidate.kind,
                    probability,
                )
                _append_or_merge_span(
                    secrets[row], dict(zip(_FINDING_TYPE.names, finding))
                )
        redacted = [
            _redact_text(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        return struct_column(
            n_candidates=pa.array(map(len, starts), pa.int32()),
            secrets=pa.array(secrets, pa.list_(_FINDING_TYPE)),
            redacted=pc.coalesce(pa.array(redacted, texts.type), texts),
        )


def scan_secrets(
    df: DataFrame, scanner: SecretScanner, text: str = "text", path: str | None = None
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted`` columns, overwriting any existing ones with those names.

    ``secrets`` holds end-exclusive character spans, never the secret values. Overlapping spans are merged and keep
    the kind of the first. ``path`` optionally names a source path column; null paths are treated as empty.
    Null texts have no candidates and stay null. Malformed UTF-8 becomes U+FFFD. Duplicate rows are preserved.
    """
    return with_computed_columns(
        df, scanner.scan, _SCAN_SCHEMA, *_scan_inputs(text, path)
    )


def redact_secrets(
    df: DataFrame, scanner: SecretScanner, text: str = "text", path: str | None = None
) -> DataFrame:
    """Replace the ``text`` column with its redacted form (see ``scan_secrets``), leaving other columns unchanged."""
    scan_udf = make_batch_udf(df.sparkSession, scanner.scan, _SCAN_SCHEMA)
    return df.withColumn(text, scan_udf(*_scan_inputs(text, path))["redacted"])


def dictionary_from_tokenizer(path: str | Path) -> frozenset[str]:
    """The whole words among the tokens of a ``tokenizer.json`` file that marks the ends of words."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return frozenset(
        word for word in words if len(word) > 3 and word.isascii() and word.isalpha()
    )


def _scan_inputs(text: str, path: str | None) -> tuple[Column, Column]:
    return sanitize_utf8(text), sanitize_utf8(path) if path else lit("")


def _append_or_merge_span(spans: list[dict], span: dict) -> None:
    if spans and span["start"] < (last := spans[-1])["end"]:
        last.update(
            {name: max(last[name], span[name]) for name in ("end", "probability")}
        )
    else:
        spans.append(span)


def _redact_text(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return REDACTION.join(text[start:end] for start, end in zip(starts, ends))
