"""Tests strict decoding against Python's JSON parser. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reelpulse.functions.strict_json import may_have_non_strings
from reelpulse.operators import messages
from reelpulse.schemas import DOUBLE, LONG, STRING, make_schema
from tests.helpers import assert_same_rows, timestamp_at, create_dataframe, interaction

SCHEMA = make_schema(post_id=STRING, size=LONG)
VALID_PAYLOAD = '{"post_id": "p", "size": 7}'

NUMBER_LITERALS = """7 -7 0 -0 7.0 7.5 1e3 1E+3 1500e-2 1501e-2 0.7e1 0.0 0e99 1e-3 0.5 1e19 1e999 1e-999999999
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 9223372036854775807.0
    9.223372036854775807e18 9007199254740993.0 7.000000000000000000000000000000000000000001
    7.000000000000000000000000000000000000000000 0.99999999999999999999 07 +7 7. .7 0x7 7d 1_0 NaN Infinity
    true null [7] {} ٧""".split()

PAYLOAD_TEMPLATES = [
    " \t\r\n%s\n",
    "%s x",
    "%s,",
    "%s}",
    "%s]",
    "%s,{}",
    "%s]}",
    '%s,{"post_id":"1"}]}',
    '%s],"other":[{}',
    "[%s]",
    "﻿%s",
    "\f%s",
    "%s\0",
    "/* note */%s",
]

OBJECT_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    '""',
    VALID_PAYLOAD.replace('"', "'"),
    '{post_id: "p", "size": 7}',
    '{"post_id": "p", "size": 7,}',
    '{"Post_id": "p", "size": 7}',
    '{"post_id": "", "size": 7}',
    '{"post_id": "p", "size": " 7"}',
    '{"post_id": "p", "size": "7\\n"}',
    '{"post_id": "p", "size": "\\u0037"}',
    '{"post_id": "p", "size": ""}',
    '{"post\\u005fid": "\\ud83d\\ude00 \\"\\\\\\/\\n", "size": 7.0}',
    '{"post_id": "\'quoted\'", "size": "7", "\'size": 8}',
    '{"post_id": "raw\ttab", "size": 7}',
    '{"post_id": "raw\t, "post_id": "p", "size": 7}',
    '{"post_id": "\\q", "size": 7}',
    '{"post_id": 1, "post_id": "last", "size": 7}',
    '{"post_id": "first", "post_id": null, "size": 7}',
    '{"more": {"post_id": "p", "size": 7}}',
    '{"post_id": "p", "size": 7, "more": [1, {"a": 1e999}, "x"]}',
    '{"post_id": "p", "size": 7, "more": [1,]}',
    json.dumps({"post_id": '1"\\' * 30_000, "size": 7}),
]


def parse_strictly(payload):
    """Return whether ``payload`` is a single JSON object, plus its ``post_id`` and ``size`` (``None`` if invalid)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None
    post_id = parsed.get("post_id")
    size = parsed.get("size")
    if isinstance(size, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", size
    ):
        size = Decimal(size)
    is_valid_long = (
        isinstance(size, Decimal)
        and -(2**63) <= size < 2**63
        and size == size.to_integral_value()
    )
    return (
        True,
        post_id if isinstance(post_id, str) else None,
        int(size) if is_valid_long else None,
    )


def create_payload_df(spark, payloads):
    return create_dataframe(
        spark, [(payload,) for payload in payloads], "payload string"
    )


def assert_matches_strict_parser(spark, payloads):
    validated_df = messages.validate(create_payload_df(spark, payloads), SCHEMA)
    parsed_rows = [(payload, *parse_strictly(payload)) for payload in payloads]
    expected = [(*row, None not in row) for row in parsed_rows]
    assert_same_rows(
        validated_df.select("payload", "is_object", "post_id", "size", "accepted"),
        expected,
    )


def test_long_field_accepts_any_integral_value_in_range(spark):
    literals = NUMBER_LITERALS + [f'"{number}"' for number in NUMBER_LITERALS]
    assert_matches_strict_parser(
        spark, [f'{{"post_id": "p", "size": {literal}}}' for literal in literals]
    )


def test_string_field_accepts_only_quoted_literals(spark):
    literals = NUMBER_LITERALS + [f'"{number}"' for number in NUMBER_LITERALS]
    assert_matches_strict_parser(
        spark, [f'{{"post_id": {literal}, "size": 7}}' for literal in literals]
    )


def test_payload_must_be_single_strict_json_object(spark):
    assert_matches_strict_parser(
        spark,
        OBJECT_PAYLOADS + [template % VALID_PAYLOAD for template in PAYLOAD_TEMPLATES],
    )


def test_fuzzed_payloads_match_strict_parser(spark):
    rng, payloads = random.Random(1), []
    for _ in range(5000):
        chars = list('{"post_id":"1a\\n","more":[1.5,{"b":null}],"size":-120.0e-1}')
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"\"'\\{}[],:.-e01 \n"]
            )
        payloads.append("".join(chars))
    assert_matches_strict_parser(spark, payloads)


def test_oversized_extra_fields_are_ignored(spark):
    extra_fields = [f'"deep": {"[" * 1500}{"]" * 1500}', f'"long": {"9" * 1001}']
    extra_fields += [f'"{"n" * 60_000}": 1', f'"{"é" * 30_000}": 1']
    malformed_fields = [
        f'"deep": {"[" * 1500}{"]" * 1499}}}',
        f'"{"n" * 60_000}\\q": 1',
    ]
    payloads = [
        f'{{{field}, "post_id": "p", "size": {size}}}'
        for field in extra_fields + malformed_fields
        for size in ("7", "7.0")
    ]
    assert_matches_strict_parser(spark, payloads)


def test_string_ids_starting_with_digit_do_not_require_reparsing(spark):
    expected_flags = {
        '{"post_id": "123", "size": 7}': False,
        '{"post_id":"0b5c-11","size":7}': False,
        '{"post_id": 123, "size": 7}': True,
        '{"post_id"\n:123, "size": 7}': True,
        '{"post_id":\t\t123, "size": 7}': True,
        '{"post\\u005Fid": 123, "size": 7}': True,
    }
    flags_df = create_payload_df(spark, expected_flags).select(
        "payload", may_have_non_strings(col("payload"), ["post_id"])
    )
    assert_same_rows(flags_df, expected_flags.items())
    assert_matches_strict_parser(spark, list(expected_flags))


def test_pathological_payloads_are_dead_lettered_without_failing_job(spark):
    payloads = [
        "[" * 100_000,
        '{"a":' * 5000,
        '"' + '\\"' * 50_000,
        VALID_PAYLOAD.replace("7", "9" * 5000),
    ]
    assert messages.dead_letters(
        create_payload_df(spark, payloads), SCHEMA
    ).count() == len(payloads)


def test_event_type_filter_matches_unicode_escaped_value(spark):
    escaped = interaction("escaped", "r", "like").replace('"like"', r'"l\u0069ke"')
    payloads = [
        interaction("plain", "r", "like"),
        escaped,
        interaction("like", "r", "view"),
        interaction("x", "r", "save"),
    ]
    likes_df = messages.decode_interactions_by_type(
        create_payload_df(spark, payloads), "like"
    )
    assert_same_rows(likes_df.select("actor_id"), [("plain",), ("escaped",)])


def test_dead_letters_include_rejection_reason(spark):
    expected = [
        (None, None, "payload is missing"),
        (" ", None, "payload is empty"),
        ("[]", None, "payload is not exactly one strict JSON object"),
        ("{}", ["post_id", "size"], "missing, null or mistyped: post_id, size"),
        ('{"post_id": "p", "size": 0.5}', ["size"], "missing, null or mistyped: size"),
    ]
    payload_df = create_payload_df(
        spark, [VALID_PAYLOAD, *(row[0] for row in expected)]
    )
    assert_same_rows(messages.dead_letters(payload_df, SCHEMA), expected)


def test_encode_decode_round_trip(spark):
    events = [("", 0), ('"\\\r\n\0😀', -(2**63)), ("7", 2**63 - 1), ("x" * 100_000, 1)]
    encoded_df = messages.encode(
        create_dataframe(spark, events, SCHEMA), SCHEMA
    ).select("payload")
    assert_same_rows(messages.decode(encoded_df, SCHEMA), events)


def test_repair_only_unwraps_arrays_and_normalizes_field_names(spark):
    expected_by_payload = {
        f" [ {VALID_PAYLOAD} ] ": ("p", 7),
        '[{"PostId": "p", "SI_ZE": 7e0}]': ("p", 7),
        '{"POST_ID": "first", "postid": "last", "size": 7}': ("last", 7),
        '{"post_id": "exact", "PostId": "loose", "Size": 7}': ("exact", 7),
        '{"post_id": null, "PostId": "p", "size": 7}': (None, None),
        '{"poſt_id": "p", "size": 7}': (None, None),
        '{"post-id": "p", "size": 7}': (None, None),
        '{"PostId": 1, "size": 7}': (None, None),
        f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]": (None, None),
        f"[[{VALID_PAYLOAD}]]": (None, None),
        None: (None, None),
    }
    repaired_df = messages.repair(
        create_dataframe(
            spark, list(enumerate(expected_by_payload)), "id int, payload string"
        ),
        SCHEMA,
    )
    assert_same_rows(
        repaired_df,
        [
            (i, None not in row, *row)
            for i, row in enumerate(expected_by_payload.values())
        ],
    )


def test_array_file_elements_are_validated_independently(spark):
    lone_surrogate = '{"post_id": "p", "size": 8, "note": "\\ud83d"}'
    files = {
        "mixed": f'[\n{VALID_PAYLOAD},\n7, null, {json.dumps(VALID_PAYLOAD)}, [{VALID_PAYLOAD}], {{"post_id": 1, "size": 7}}, {lone_surrogate}]',
        "exact": '[{"post_id": "1", "size": 9007199254740993.0}]',
        "empty array": "[]",
        "cut off": f"[{VALID_PAYLOAD},",
        "lone object": VALID_PAYLOAD,
        "two arrays": f"[{VALID_PAYLOAD}] []",
    }
    validated_df = messages.validate_array_files(
        create_dataframe(spark, files.items(), "file_name string, file_text string"),
        SCHEMA,
    )
    assert_same_rows(
        validated_df.filter("accepted").select(
            "file_name", "element_no", *SCHEMA.names
        ),
        [
            ("mixed", 1, "p", 7),
            ("mixed", 7, "p", 8),
            ("exact", 1, "1", 9007199254740993),
        ],
    )
    assert_same_rows(
        validated_df.filter("NOT accepted").select("file_name", "element_no"),
        [("mixed", element_no) for element_no in range(2, 7)]
        + [(name, None) for name in list(files)[3:]],
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    drifted_payload = '{"post_id": 1, "post_id": "1", "": [], "x": {"y": 1}}'
    rows = [
        (timestamp_at(0), drifted_payload),
        (timestamp_at(9), '{"post_id": "true"}'),
        (timestamp_at(5), "{"),
    ]
    assert_same_rows(
        messages.profile_fields(
            {
                "comments": create_dataframe(
                    spark, rows, "publish_time timestamp, payload string"
                )
            }
        ),
        [
            (
                "comments",
                "post_id",
                "string",
                2,
                timestamp_at(0),
                timestamp_at(9),
                True,
            ),
            ("comments", "", "array", 1, timestamp_at(0), timestamp_at(0), False),
            ("comments", "x", "object", 1, timestamp_at(0), timestamp_at(0), False),
        ],
    )


def test_unsupported_field_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="ratio"):
        messages.validate(create_payload_df(spark, []), make_schema(ratio=DOUBLE))
