"""Match comment interactions to their text in the comment feed.

A stream-stream join would be skewed, with all of a busy user's messages in one task. Instead, messages
are buffered in sliding windows and partitioned by ID. An interaction is assigned to the window whose
middle half contains it, so that window also contains every comment it could match. When the window
closes, both sides are emitted in one micro-batch and matched with a batch join, which can be salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, window

from reelpulse.functions.times import (
    MICROS_PER_MS,
    MINUTE_MS,
    format_duration,
    interval,
)
from reelpulse.operators.messages import decode, decode_interactions_by_type
from reelpulse.operators.rows import union_all
from reelpulse.operators.scoring import KEYWORD_SCORER, Scorer, score_comments
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.joins import salted_join
from reelpulse.schemas import BOOLEAN, COMMENT_SCHEMA, LONG, STRING, make_schema
from reelpulse.sinks.tables import Sink
from reelpulse.streaming.runtime import Job, Stage, StreamSettings, with_cached_batch
from reelpulse.streaming.state import buffer_until_watermark

_MATCH_SCHEMA = make_schema(
    interaction_message_id=LONG,
    comment_message_id=LONG,
    actor_id=STRING,
    reel_id=STRING,
    toxic=BOOLEAN,
)
_MESSAGE_COLUMNS = ("message_id", "actor_id", "reel_id", "publish_time")


def comment_matching_job(
    interaction_messages: DataFrame,
    comment_messages: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    tolerance_ms: int = 2 * MINUTE_MS,
) -> Job:
    """Join each comment interaction to comments with the same user and reel published within ``tolerance_ms``.

    Unmatched interactions are emitted with null comment columns. Redeliveries are deduplicated, and a message
    is evicted from state when its last window closes.
    """
    interactions = decode_interactions_by_type(interaction_messages, "comment").select(
        *_MESSAGE_COLUMNS
    )
    scored = score_comments(decode(comment_messages, COMMENT_SCHEMA), scorer, rules)
    comments = scored.withColumnsRenamed(
        {"user_id": "actor_id", "post_id": "reel_id"}
    ).select(*_MESSAGE_COLUMNS, "toxic")

    publish_time = col("publish_time")
    tolerance = interval(tolerance_ms)
    in_middle_half = (publish_time >= col("window.start") + tolerance) & (
        publish_time < col("window.end") - tolerance
    )
    windowed = (
        union_all([settings.watermarked(interactions), settings.watermarked(comments)])
        .withColumn(
            "window",
            window(
                publish_time,
                format_duration(4 * tolerance_ms),
                format_duration(2 * tolerance_ms),
            ),
        )
        .filter(col("toxic").isNotNull() | in_middle_half)
        .withColumn("time_us", unix_micros(publish_time))
        .drop("publish_time")
    )
    output.create(_MATCH_SCHEMA)
    write_matches = with_cached_batch(
        lambda batch: output.append(
            _match_interactions_to_comments(batch.rows, tolerance_ms), batch.name
        )
    )
    return Job(
        settings, Stage("matches", buffer_until_watermark(windowed), write_matches)
    )


def _match_interactions_to_comments(
    batch_df: DataFrame, tolerance_ms: int
) -> DataFrame:
    join_keys = ["actor_id", "reel_id", "window"]
    is_comment = col("toxic").isNotNull()
    time_us = col("time_us")
    interactions = batch_df.filter(~is_comment).select(
        *join_keys, col("message_id").alias("interaction_message_id"), time_us
    )
    comments = batch_df.filter(is_comment).withColumnsRenamed(
        {"message_id": "comment_message_id", "time_us": "written_us"}
    )
    matched = salted_join(interactions, comments, join_keys).filter(
        F.abs(time_us - col("written_us")) <= tolerance_ms * MICROS_PER_MS
    )
    unmatched = interactions.join(
        matched.select("interaction_message_id").distinct(),
        "interaction_message_id",
        "left_anti",
    )
    return union_all([matched, unmatched]).select(*_MATCH_SCHEMA.names)
