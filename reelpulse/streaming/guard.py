"""Combined buzz and toxicity job that suppresses notifications for recently flagged posts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    struct,
    unix_millis,
    window_time,
)
from pyspark.sql.types import ArrayType, StructType

from reelpulse.functions.times import MINUTE_MS, SECOND_MS, interval, period_index
from reelpulse.operators.messages import decode
from reelpulse.operators.scoring import KEYWORD_SCORER, Scorer
from reelpulse.operators.toxicity import aggregate_publish_time_windows
from reelpulse.rules import BUZZ, TOXICITY, BuzzRules, ToxicityRules
from reelpulse.scaling.ranges import RANGE_CHUNK_SIZE
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import (
    BOOLEAN,
    BUZZ_COUNT_SCHEMA,
    COMMENT_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    make_schema,
)
from reelpulse.sinks.outputs import RoutingSink
from reelpulse.sinks.tables import Sink
from reelpulse.streaming.counting import (
    fan_out_stage,
    make_fan_out_transform,
    numbering_stage,
    decode_quality_events,
)
from reelpulse.streaming.hand_over import StagingSink
from reelpulse.streaming.runtime import Batch, Job, Stage, StreamSettings
from reelpulse.streaming.state import buffer_until_watermark
from reelpulse.streaming.toxicity import score_with_watermark

_TIME_FIELDS = {"publish_time": TIMESTAMP}
_GUARDED_ALERT_SCHEMA = make_schema(
    BUZZ_COUNT_SCHEMA, alert_time=TIMESTAMP, held=BOOLEAN, flag_time=TIMESTAMP
)
_BUNDLE_MEMBER_SCHEMA = make_schema(
    viewer_id=STRING, unique_friend_likes=INT, alert_time=TIMESTAMP
)
_BUNDLE_SCHEMA = make_schema(
    reel_id=STRING, publish_time=TIMESTAMP, members=ArrayType(_BUNDLE_MEMBER_SCHEMA)
)
_MEMBERS_PER_BUNDLE = 500


def guarded_buzz_job(
    interaction_messages: DataFrame,
    comment_messages: DataFrame,
    graph: SideTable,
    released_sink: Sink,
    held_sink: Sink,
    settings: StreamSettings,
    buzz_rules: BuzzRules = BUZZ,
    toxicity_rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    hold_ms: int = 30 * MINUTE_MS,
) -> Job:
    """Build a buzz job that holds notifications for reels flagged as toxic less than ``hold_ms`` earlier.

    A notification is buffered only until the comment feed's watermark passes the second it was raised in. Do not
    use a wall clock with this job: the watermark would pass notifications still in flight in the first two stages.
    """
    staging = StagingSink(comment_messages.sparkSession, settings, "notifications")
    events = decode_quality_events(interaction_messages, buzz_rules, *_TIME_FIELDS)
    fan_out_transform = make_fan_out_transform(graph, *_TIME_FIELDS)
    fan_out, increments = fan_out_stage(
        events, fan_out_transform, settings, [graph.release], **_TIME_FIELDS
    )
    bundling_sink = _BundlingSink(
        staging, math.gcd(toxicity_rules.window_ms, hold_ms, SECOND_MS)
    )
    count_stage = numbering_stage(
        increments,
        list(_TIME_FIELDS),
        make_schema(BUZZ_COUNT_SCHEMA, **_TIME_FIELDS),
        bundling_sink,
        buzz_rules,
    )

    scored_comments = score_with_watermark(
        decode(comment_messages, COMMENT_SCHEMA), settings, toxicity_rules, scorer
    )
    flagged_windows = aggregate_publish_time_windows(
        scored_comments, toxicity_rules
    ).filter("flagged")
    routing_sink = RoutingSink((~col("held"), released_sink), (col("held"), held_sink))
    routing_sink.create(_GUARDED_ALERT_SCHEMA)

    def route_notifications(batch: Batch) -> None:
        bundles = batch.rows.groupBy(*_BUNDLE_SCHEMA.names).agg(
            F.max("flag_time").alias("flag_time")
        )
        notifications = bundles.select("reel_id", "flag_time", inline("members"))
        routing_sink.append(
            notifications.withColumn("held", col("flag_time").isNotNull()).select(
                *_GUARDED_ALERT_SCHEMA.names
            ),
            batch.name,
        )

    guard_stage = Stage(
        "guard",
        _with_recent_flags(
            buffer_until_watermark(settings.watermarked(staging.stream())),
            flagged_windows,
            hold_ms,
        ),
        route_notifications,
    )
    return Job(
        settings, fan_out, count_stage, staging.read_by(guard_stage, only_input=False)
    )


@dataclass(frozen=True)
class _BundlingSink:
    """A sink that bundles notifications by reel and time slot, timestamping each bundle with its latest member.

    Holds start and end only on slot boundaries, so a bundle is held or released as a whole and takes one state
    row. A hot reel therefore contributes few rows to the join, however many viewers it reaches.
    """

    target: Sink
    slot_ms: int

    def create(self, schema: StructType) -> None:
        self.target.create(_BUNDLE_SCHEMA)

    def append(self, df: DataFrame, batch_name: str) -> None:
        partition_columns = {
            "slot": period_index(unix_millis("publish_time"), self.slot_ms),
            "piece": period_index(col("unique_friend_likes"), RANGE_CHUNK_SIZE),
        }
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns, "reel_id").orderBy("publish_time")
        )
        bundles = (
            df.withColumns({**partition_columns, "alert_time": col("publish_time")})
            .withColumn("bundle", ceil(row_number / _MEMBERS_PER_BUNDLE))
            .groupBy(*partition_columns, "reel_id", "bundle")
            .agg(
                F.max("alert_time").alias("publish_time"),
                collect_list(struct(*_BUNDLE_MEMBER_SCHEMA.names)).alias("members"),
            )
        )
        self.target.append(bundles.select(*_BUNDLE_SCHEMA.names), batch_name)


def _with_recent_flags(
    bundles: DataFrame, flagged_windows: DataFrame, hold_ms: int
) -> DataFrame:
    """Left join each bundle to the ``flag_time`` of every active flag on its reel, or null if there is none.

    Bundles come from ``buffer_until_watermark``, so all earlier flags are in the join state when they arrive, and
    all rows for a bundle are emitted in one batch. The watermark evicts a flag once it can no longer match.

    Each flag is replicated to the two periods its hold can overlap, so a bundle is compared only with nearby flags.
    """
    period_ms = max(hold_ms, 1)
    first_period = period_index(unix_millis("bucket_end"), period_ms)
    flags = flagged_windows.select(
        "post_id", window_time("window").alias("last_instant"), "bucket_end"
    )
    left = bundles.withColumn(
        "period", period_index(unix_millis("publish_time"), period_ms)
    )
    right = flags.withColumn("period", explode(array(first_period, first_period + 1)))
    is_hold_active = (left.publish_time > right.last_instant) & (
        left.publish_time <= right.last_instant + interval(hold_ms)
    )
    joined = left.join(
        right,
        (left.reel_id == right.post_id)
        & (left.period == right.period)
        & is_hold_active,
        "left",
    )
    return joined.select(*_BUNDLE_SCHEMA.names, right.bucket_end.alias("flag_time"))
