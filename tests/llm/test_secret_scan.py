"""Tests for secret scanning. All credentials are synthetic test data and grant no access."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm.forest import RandomForest
from reelpulse.llm.queries import secret_findings, train_default_scanner
from reelpulse.llm.secret_candidates import Candidate, find_candidates, extract_features
from reelpulse.llm.secret_scan import (
    REDACTION,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from reelpulse.llm.starter_findings import generate_synthetic_findings
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS

FINDINGS_SCHEMA = "kind string, value string, before string, after string, path string, is_secret boolean"
HEX_DIGITS = "0123456789abcdef"


def generate_random_string(
    length, alphabet=string.ascii_letters + string.digits, seed="test"
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return train_default_scanner(spark)


def redacted(scanner, text, path=""):
    return scanner.scan(pa.array([text]), pa.array([path])).field("redacted")[0].as_py()


@pytest.mark.parametrize(
    ("line", "value"),
    [
        ('é😀 SERVICE_TOKEN = "{}" follows', generate_random_string(40, HEX_DIGITS)),
        (
            "log in with {} today",
            "AKIA" + generate_random_string(16, string.ascii_uppercase + string.digits),
        ),
        ("{}", "ghp_" + generate_random_string(36)),
        ("mysql://root:{}@host.invalid/shop", generate_random_string(14)),
        ("curl -H 'Authorization: Bearer {}'", generate_random_string(44)),
        ("admin_password: {}", "Blue7Whale93!x"),
        (
            "here:\n{}\nthanks",
            f"-----BEGIN RSA PRIVATE KEY-----\n{generate_random_string(1600)}\n-----END RSA PRIVATE KEY-----",
        ),
    ],
    ids=[
        "assignment",
        "access key",
        "provider token",
        "url",
        "header",
        "password",
        "private key",
    ],
)
def test_credentials_are_redacted(scanner, line, value):
    assert redacted(scanner, line.format(value)) == line.format(REDACTION)


@pytest.mark.parametrize(
    "text",
    [
        f"fixed in commit {generate_random_string(40, HEX_DIGITS)} last week",
        f"sha256: {generate_random_string(64, HEX_DIGITS)}",
        'api_key = "YOUR_API_KEY_HERE"',
        "password = request.form.get(name)",
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "see AbstractSingletonProxyFactoryBean for details",
        "die Donaudampfschifffahrtsgesellschaft",
        f'token = "{REDACTION}"',
    ],
)
def test_classifier_filters_out_false_positives(scanner, text):
    assert list(find_candidates(text, ""))
    assert redacted(scanner, text) == text


def test_scanner_is_accurate_on_held_out_findings(spark, scanner):
    training_rows = set(
        generate_synthetic_findings(spark, scanner.dictionary).collect()
    )
    held_out = [
        row
        for row in generate_synthetic_findings(
            spark, scanner.dictionary, 4500
        ).collect()
        if row not in training_rows
    ]
    features = np.array(
        [extract_features(Candidate(*row[:-1]), scanner.dictionary) for row in held_out]
    )
    assert (
        np.mean(
            (scanner.forest.probabilities(features) >= 0.5)
            == [row.is_secret for row in held_out]
        )
        > 0.97
    )


def test_query_finds_all_sample_secrets_without_false_positives(
    spark, sample_dir, sample_texts
):
    secret_pattern = re.compile(r'(?<=token = ")[0-9a-f]{40}', re.IGNORECASE)
    expected = [
        (doc_id, [match.span() for match in secret_pattern.finditer(text)])
        for doc_id, text in sample_texts
    ]
    findings = secret_findings(spark, sample_dir).collect()
    assert any(spans for _, spans in expected)
    assert_same_rows(
        [
            (row.doc_id, [(span.start, span.end) for span in row.secrets])
            for row in findings
        ],
        expected,
    )


def test_scanner_learns_path_features_from_reviewed_findings(spark):
    findings = [
        (*candidate, path == "deploy/prod.env")
        for seed in range(60)
        for path in ("deploy/prod.env", "tests/fixtures.py")
        for _, candidate in find_candidates(
            f"token={generate_random_string(20, seed=f'{path}{seed}')}", path
        )
    ]
    scanner = SecretScanner.fit(
        create_dataframe(
            spark, [*findings, (None,) * 6, (None,) * 5 + (False,)], FINDINGS_SCHEMA
        ),
        (),
    )
    assert (
        redacted(scanner, f"token={generate_random_string(20)}", "deploy/prod.env")
        == f"token={REDACTION}"
    )
    assert (
        redacted(scanner, f"token={generate_random_string(20)}", "tests/fixtures.py")
        == f"token={generate_random_string(20)}"
    )


def test_redacts_all_candidates_without_reviewed_findings(spark):
    assert (
        redacted(
            SecretScanner.fit(create_dataframe(spark, [], FINDINGS_SCHEMA), ()),
            "key = changeme",
        )
        == f"key = {REDACTION}"
    )


def test_random_forest_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0) != (features[:, 1] > 0)
    forest = RandomForest.fit(features[:2000], labels[:2000].astype(float))
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_handles_edge_cases_duplicates_and_column_name_collision(spark, scanner):
    long_text = "plain words " * 50_000 + "secret = {}"
    cases = 2 * [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (long_text.format(generate_random_string(32)), long_text.format(REDACTION)),
    ]
    docs_df = create_dataframe(
        spark,
        [(text, None, 7) for text, _ in cases],
        "text string, source string, redacted int",
    )
    assert_same_rows(
        scan_secrets(docs_df, scanner, path="source").select("text", "redacted"), cases
    )
    assert_same_rows(
        redact_secrets(docs_df, scanner), [(text, None, 7) for _, text in cases]
    )
    assert (
        scan_secrets(create_dataframe(spark, [], "text string"), scanner).collect()
        == []
    )
