"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` is too permissive to validate a feed. It ignores trailing text, reads ``7``
and ``"7"`` as the same string, and converts high-precision decimals to doubles. These helpers fix all
three issues and remove the parser's limits on valid JSON, without leaving the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    contains,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from reelpulse.schemas import STRING, make_schema

WHITESPACE = " \t\r\n"

# Prefix that ``mark_strings`` adds to every string.
STRING_MARKER = "'"

_NO_LIMIT_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Field name length in bytes is the only parser limit that is not configurable. A character takes at most six bytes.
_MAX_NAME_LENGTH = 50_000

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NUMBER = r"\A-?((?:0|[1-9][0-9]*)(?:\.[0-9]+)?)(?:[eE][+-]?[0-9]+)?\z"


def read_json(
    text: Column, schema: StructType | MapType | ArrayType, **options: str
) -> Column:
    """Call ``from_json`` with no limit on nesting depth, number length or string length."""
    return from_json(text, schema, _NO_LIMIT_OPTIONS | options)


def blank_oversized_names(text: Column) -> Column:
    """Replace valid JSON field names that could exceed the parser's length limit with empty names."""
    oversized_name_pattern = (
        rf'("){_STRING_CHARACTER}{{{_MAX_NAME_LENGTH // 6},}}+(")(?=\s*+:)'
    )
    sanitized = regexp_replace(
        text, f'{oversized_name_pattern}|("{_STRING_BODY}"?)', "$1$2$3"
    )
    return when(octet_length(text) > _MAX_NAME_LENGTH, sanitized).otherwise(text)


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: StructType | MapType | ArrayType,
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one strict JSON value matching ``schema``.

    The members of ``schema`` must be strings. The text is parsed inside an array, followed by a sentinel
    containing its hash. Any trailing content either makes the array invalid or displaces the sentinel.
    """
    digest = xxhash64(text).cast("string")
    value = get(col(output_col)["items"], 0)
    sentinel = get(col(output_col)["items"], 1)
    if isinstance(schema, ArrayType):
        prefix = '["'
        suffix = '"]'
        parsed_digest = get(sentinel, 0)
    else:
        key = schema.names[0] if isinstance(schema, StructType) else "seal"
        prefix = f'{{"{key}":"'
        suffix = '"}'
        parsed_digest = sentinel[key]
    wrapped_json = concat(
        lit('{"items":['),
        blank_oversized_names(text),
        lit("," + prefix),
        digest,
        lit(suffix + "]}"),
    )
    parsed = df.withColumn(
        output_col,
        read_json(
            wrapped_json,
            make_schema(items=ArrayType(schema), error=STRING),
            **_STRICT_OPTIONS,
        ),
    )
    return parsed.withColumn(
        output_col,
        when(col(output_col)["error"].isNull() & (parsed_digest == digest), value),
    )


def may_be_other_than_string(member: Column) -> Column:
    """Return true if a member parsed as a string could have been a number, boolean, array or object."""
    return contains(lit('-0123456789[{"'), substring(member, 1, 1)) | member.isin(
        "true", "false", "Infinity"
    )


def may_have_non_strings(text: Column, field_names: Sequence[str]) -> Column:
    """Return false only if every occurrence of the ASCII ``field_names`` in the raw JSON has a string value."""
    names_pattern = "|".join(rf"\Q{name}\E" for name in field_names)
    # Matching the colon and using a lookbehind is several times faster than trying the names at every quote.
    return text.rlike(
        rf':\s*+[^"](?<="(?:{names_pattern})":\s?.|\s:\s?.|\s\s.)'
    ) | _may_have_escaped_names(text)


def _may_have_escaped_names(text: Column) -> Column:
    return text.contains("\\u00") & text.rlike(r"\\u00[2-7]")


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string and field name with ``STRING_MARKER`` to distinguish strings from other types."""
    return regexp_replace(text, f'"({_STRING_BODY}"?)', f'"{STRING_MARKER}$1')


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON text so that parsing preserves its full precision."""
    return regexp_replace(text, f'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"')


def unmark_string(member: Column) -> Column:
    """Strip the marker from a member parsed from ``mark_strings`` output; return null if it is not a string."""
    return when(
        member.startswith(STRING_MARKER), substr(member, lit(len(STRING_MARKER) + 1))
    )


def json_type(member: Column) -> Column:
    """Return the JSON type of a member parsed from ``mark_strings`` output."""
    return (
        when(member.isNull(), "null")
        .when(member.startswith(STRING_MARKER), "string")
        .when(member.startswith("["), "array")
        .when(member.startswith("{"), "object")
        .when(member.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def parse_integer(text: Column) -> Column:
    """Parse a JSON number such as ``7``, ``7.0`` or ``1e3`` as a bigint; null if fractional or out of range.

    A number is an integer if rounding preserves its significant digits. This check is exact at any precision.
    """
    mantissa = regexp_extract(text, _NUMBER, 1)
    in_range = F.abs(text.try_cast("double")).between(1.0, 1e19)
    rounded = when(
        in_range, text.try_cast("decimal(20, 0)").try_cast("bigint")
    ).otherwise(0)
    same_digits = btrim(replace(mantissa, lit(".")), lit("0")) == btrim(
        rounded.cast("string"), lit("-0")
    )
    return when((mantissa != "") & same_digits, rounded)
