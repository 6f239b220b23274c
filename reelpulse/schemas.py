"""Schemas for the events, the stored tables and the two notification tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_SCHEMA = make_schema(message_id=LONG, publish_time=TIMESTAMP, payload=STRING)

INTERACTION_SCHEMA = make_schema(
    event_id=STRING,
    event_timestamp=LONG,
    event_type=STRING,
    actor_id=STRING,
    reel_id=STRING,
    author_id=STRING,
    watch_time_ms=LONG,
    surface=STRING,
)

COMMENT_SCHEMA = make_schema(
    event_id=STRING,
    event_timestamp=LONG,
    user_id=STRING,
    post_id=STRING,
    comment_text=STRING,
)

FEED_SCHEMAS = {"interactions": INTERACTION_SCHEMA, "comments": COMMENT_SCHEMA}

BUZZ_COUNT_SCHEMA = make_schema(
    viewer_id=STRING, reel_id=STRING, unique_friend_likes=INT
)

BUZZ_NOTIFICATION_SCHEMA = make_schema(BUZZ_COUNT_SCHEMA, buzz_session_ended_at=STRING)

TOXICITY_ALERT_SCHEMA = make_schema(
    post_id=STRING,
    window_start=STRING,
    window_end=STRING,
    total_comments=LONG,
    toxic_comments=LONG,
    toxicity_ratio=DOUBLE,
    flagged=BOOLEAN,
)

TABLE_SCHEMAS = {
    "interaction_messages": MESSAGE_SCHEMA,
    "comment_messages": MESSAGE_SCHEMA,
    "reel_interactions": make_schema(INTERACTION_SCHEMA, publish_time=TIMESTAMP),
    "post_comments": make_schema(COMMENT_SCHEMA, publish_time=TIMESTAMP),
    "interaction_dumps": make_schema(file_name=STRING, file_text=STRING),
    "friend_edges": make_schema(actor_id=STRING, friend_id=STRING),
    "friend_graph_lines": make_schema(file_name=STRING, line_no=LONG, line_text=STRING),
    "friend_graph_exports": make_schema(
        exported_at=TIMESTAMP, file_name=STRING, line_no=LONG, line_text=STRING
    ),
    "post_catalog": make_schema(
        revision_id=LONG,
        post_id=STRING,
        updated_at=TIMESTAMP,
        author_id=STRING,
        category=STRING,
        lang_code=STRING,
    ),
    "comment_reviews": make_schema(
        review_id=LONG,
        reviewed_at=TIMESTAMP,
        event_id=STRING,
        comment_text=STRING,
        is_toxic=BOOLEAN,
    ),
    "moderation_terms": make_schema(term=STRING, category=STRING),
}
