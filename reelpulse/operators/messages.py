"""Validating, decoding, repairing and encoding the JSON messages of the two feeds.

A payload is accepted only if it is exactly one strict JSON object that has every field of the
declared schema with the right type. Extra fields are ignored, and duplicate keys use the last value.
An integer may be written as any JSON number or numeric string with an integral value.

``validate``, ``decode`` and ``dead_letters`` are stateless, so they support both batch and streaming input.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from reelpulse.functions import strict_json
from reelpulse.functions.strict_json import (
    STRING_MARKER,
    WHITESPACE,
    read_json,
    with_parsed_json,
)
from reelpulse.operators.rows import any_of, computed_once, all_not_null, union_all
from reelpulse.schemas import (
    FEED_SCHEMAS,
    INTERACTION_SCHEMA,
    LONG,
    STRING,
    make_schema,
)

_JSON_ARRAY_PATTERN = rf"(?s)\A[{WHITESPACE}]*+\[(.*)\][{WHITESPACE}]*+\z"
_JSON_OBJECT_TYPE = MapType(STRING, STRING)
_JSON_ARRAY_TYPE = ArrayType(STRING)


def validate(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``schema`` fields (null if missing or invalid) and the ``is_object`` and ``accepted`` flags.

    Most messages need one parse, plus a raw-text check for strings that look like numbers.
    A second, strict parse runs only when a field's type or exact numeric value is still ambiguous.
    """
    strict_parse, field_exprs = _build_parse_expressions(schema)
    parsed = (
        with_parsed_json(
            messages,
            "_texts",
            col("payload"),
            make_schema(**dict.fromkeys(schema.names, STRING)),
        )
        .withColumn("_exact", strict_parse)
        .withColumns({**field_exprs, "is_object": col("_texts").isNotNull()})
        .drop("_texts", "_exact")
    )
    return computed_once(parsed, *schema.names, "is_object").withColumn(
        "accepted", all_not_null(schema.names)
    )


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the accepted messages, with typed fields in place of ``payload``."""
    return select_accepted_events(validate(messages, schema))


def decode_interactions_by_type(messages: DataFrame, *event_types: str) -> DataFrame:
    """Decode the accepted interactions of the given ``event_types``, which must be plain words.

    A matching payload must contain either the literal event type or a Unicode escape. Prefiltering on those
    substrings discards most of the feed for a fraction of the cost of parsing it.
    """
    is_candidate = any_of(
        col("payload").contains(substring) for substring in (*event_types, "\\u")
    )
    return decode(messages.filter(is_candidate), INTERACTION_SCHEMA).filter(
        col("event_type").isin(*event_types)
    )


def select_accepted_events(validated: DataFrame) -> DataFrame:
    """Select the accepted, decoded events from the output of ``validate``."""
    return validated.filter("accepted").drop("payload", "is_object", "accepted")


def dead_letters(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected messages unchanged, with their ``bad_fields`` and a ``reason``."""
    return build_dead_letters(validate(messages, schema), schema)


def build_dead_letters(validated: DataFrame, schema: StructType) -> DataFrame:
    """Build dead-letter records from the output of ``validate``.

    ``bad_fields`` is null when the payload is not a single JSON object.
    """
    payload = col("payload")
    reason = (
        when(col("is_object"), _bad_fields_reason(col("bad_fields")))
        .when(payload.isNull(), "payload is missing")
        .when(btrim(payload, lit(WHITESPACE)) == "", "payload is empty")
        .otherwise("payload is not exactly one strict JSON object")
    )
    return (
        validated.filter(~col("accepted"))
        .withColumn("bad_fields", when(col("is_object"), _bad_fields(schema)))
        .withColumn("reason", reason)
        .drop(*schema.names, "is_object", "accepted")
    )


def encode(events: DataFrame, schema: StructType) -> DataFrame:
    """Serialize the ``schema`` fields to a single-line JSON ``payload`` that round-trips through ``decode``."""
    return events.withColumn("payload", to_json(struct(*schema.names)))


def repair(rejected: DataFrame, schema: StructType) -> DataFrame:
    """Retry decoding rejected messages, tolerating an array wrapper and field name variants.

    An array containing a single object is unwrapped. A missing field then falls back to the last
    field whose name differs only in ASCII case and underscores. ``recovered`` indicates whether the
    message is now valid; if it is not, all its schema fields are null.
    """
    payload = col("payload")
    unwrapped = rejected.withColumn(
        "payload", regexp_replace(payload, _JSON_ARRAY_PATTERN, "$1")
    )
    entries = when(
        col("_members").isNotNull(),
        map_entries(read_json(_to_marked_json(payload), _JSON_OBJECT_TYPE)),
    )
    is_recovered = all_not_null(schema.names)
    return (
        with_parsed_json(unwrapped, "_members", payload, _JSON_OBJECT_TYPE)
        .withColumn("_entries", entries)
        .withColumns(
            {
                name: _find_matching_member(col("_entries"), name)
                for name in schema.names
            }
        )
        .withColumns(
            {field.name: _cast_member(col(field.name), field) for field in schema}
        )
        .select(
            *rejected.drop("payload").columns,
            is_recovered.alias("recovered"),
            *(when(is_recovered, col(name)).alias(name) for name in schema.names),
        )
    )


def validate_array_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate each element of files expected to contain a single JSON array of events.

    Returns ``file_name``, a 1-based ``element_no``, the schema fields and ``accepted``. A rejected element
    also has a ``reason`` and its ``content``. A file that is not exactly one array is rejected entirely, as
    one row with a null ``element_no``.
    """
    file_text = col("file_text")
    is_malformed = col("plain").isNull()
    zipped_elements = arrays_zip(
        "plain", read_json(_to_marked_json(file_text), _JSON_ARRAY_TYPE).alias("exact")
    )
    is_object = col("_element.exact").startswith("{")
    is_accepted = all_not_null(schema.names)
    reason = (
        when(col("_position").isNull(), "file is not exactly one strict JSON array")
        .when(is_object, _bad_fields_reason(_bad_fields(schema)))
        .otherwise("element is not an object")
    )
    return (
        with_parsed_json(files, "plain", file_text, _JSON_ARRAY_TYPE)
        .select(
            "file_name",
            when(is_malformed, file_text).alias("_text"),
            when(~is_malformed, zipped_elements).alias("_all"),
        )
        .select(
            "file_name",
            "_text",
            posexplode_outer("_all").alias("_position", "_element"),
        )
        .filter(col("_position").isNotNull() | col("_text").isNotNull())
        .withColumn(
            "_exact",
            when(is_object, _parse_marked_fields(col("_element.exact"), schema)),
        )
        .withColumns({field.name: _extract_strict_value(field) for field in schema})
        .select(
            "file_name",
            (col("_position") + 1).alias("element_no"),
            *schema.names,
            is_accepted.alias("accepted"),
            when(~is_accepted, reason).alias("reason"),
            when(~is_accepted, coalesce("_text", "_element.plain")).alias("content"),
        )
    )


def profile_fields(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report message counts and first and last seen times per feed, top-level field and JSON type."""

    def extract_fields(feed: str, messages: DataFrame) -> DataFrame:
        field_name = strict_json.unmark_string(col("name"))
        reversed_names = col("names_backwards")
        is_last_occurrence = col("position") == size(reversed_names) - array_position(
            reversed_names, col("name")
        )
        return (
            with_parsed_json(
                messages,
                "members",
                strict_json.mark_strings(col("payload")),
                _JSON_OBJECT_TYPE,
            )
            .transform(computed_once, "members")
            .withColumn("names_backwards", reverse(map_keys("members")))
            .select(
                "publish_time",
                reversed_names,
                posexplode_outer("members").alias("position", "name", "member"),
            )
            .filter(is_last_occurrence)
            .select(
                lit(feed).alias("feed"),
                field_name.alias("field_name"),
                strict_json.json_type(col("member")).alias("json_type"),
                "publish_time",
                field_name.isin(FEED_SCHEMAS[feed].names).alias("in_schema"),
            )
        )

    return (
        union_all(extract_fields(feed, messages) for feed, messages in feeds.items())
        .groupBy("feed", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
            bool_or("in_schema").alias("in_schema"),
        )
    )


@cache
def _build_parse_expressions(schema: StructType) -> tuple[Column, dict[str, Column]]:
    """Build ``_exact`` from ``_texts``, and the field expressions from both. Cached because this takes a second."""
    unsupported = [
        field.name for field in schema if field.dataType not in (STRING, LONG)
    ]
    if unsupported:
        raise TypeError(
            f"Message fields must be strings or bigints: {', '.join(unsupported)}"
        )
    raw_values = {field: col(f"_texts.{field.name}") for field in schema}
    is_ambiguous = _needs_strict_parse(raw_values)
    use_raw_value = isnull("_exact")
    field_exprs = {
        field.name: when(use_raw_value, value.try_cast(field.dataType)).otherwise(
            _extract_strict_value(field)
        )
        for field, value in raw_values.items()
    }
    return (
        when(
            is_ambiguous, _parse_marked_fields(_to_marked_json(col("payload")), schema)
        ),
        field_exprs,
    )


def _needs_strict_parse(raw_values: Mapping[StructField, Column]) -> Column:
    strings = {
        field.name: value
        for field, value in raw_values.items()
        if field.dataType == STRING
    }
    integers = (value for field, value in raw_values.items() if field.dataType == LONG)
    conditions = [
        ~value.try_cast(LONG).cast(STRING).eqNullSafe(value) for value in integers
    ]
    if strings:
        may_be_non_string = any_of(
            map(strict_json.may_be_other_than_string, strings.values())
        )
        conditions.append(
            may_be_non_string
            & strict_json.may_have_non_strings(col("payload"), list(strings))
        )
    return any_of(conditions)


def _to_marked_json(valid_json: Column) -> Column:
    return strict_json.quote_numbers(
        strict_json.mark_strings(strict_json.blank_oversized_names(valid_json))
    )


def _parse_marked_fields(marked_json: Column, schema: StructType) -> Column:
    return read_json(
        marked_json,
        make_schema(**{STRING_MARKER + name: STRING for name in schema.names}),
    )


def _extract_strict_value(field: StructField) -> Column:
    """Extract ``field`` from the ``_exact`` column, which holds the result of ``_parse_marked_fields``."""
    return _cast_member(col(f"_exact.`{STRING_MARKER}{field.name}`"), field)


def _cast_member(member: Column, field: StructField) -> Column:
    """Cast a member of ``_to_marked_json`` output to the type of ``field``, or null on a type mismatch."""
    string_value = strict_json.unmark_string(member)
    return (
        string_value
        if field.dataType == STRING
        else strict_json.parse_integer(coalesce(string_value, member))
    )


def _find_matching_member(entries: Column, field_name: str) -> Column:
    """Return the last member named ``field_name``, falling back to the last match ignoring case and underscores."""
    name_pattern = (
        rf"(?i)\A{STRING_MARKER}_*" + "_*".join(field_name.replace("_", "")) + r"_*\z"
    )
    pattern_matches = F.filter(entries, lambda entry: entry["key"].rlike(name_pattern))
    exact_matches = F.filter(
        entries, lambda entry: entry["key"] == STRING_MARKER + field_name
    )
    return try_element_at(concat(pattern_matches, exact_matches), lit(-1))["value"]


def _bad_fields(schema: StructType) -> Column:
    return array_compact(
        array(*(when(col(name).isNull(), name) for name in sorted(schema.names)))
    )


def _bad_fields_reason(bad_fields: Column) -> Column:
    return concat(lit("missing, null or mistyped: "), array_join(bad_fields, ", "))
