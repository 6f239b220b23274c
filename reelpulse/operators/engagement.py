"""Product analytics over interactions: rankings, sessions, funnels, cohorts and distributions.

Window functions over time series run on hourly or daily aggregates, so their partition size is bounded
by the time range rather than by a reel's or a user's traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    getbit,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from reelpulse.functions.sketches import (
    distinct_sketch,
    estimate_union,
    percentile_columns,
)
from reelpulse.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, period_index, utc_date
from reelpulse.operators.rows import explode_parameter_grid, union_all
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import sessionize, top_n_per_key
from reelpulse.scaling.sizes import choose_partition_count
from reelpulse.storage import snapshot

_CUBE_DIMENSIONS = ("publish_date", "surface", "event_type")
_DAYS_PER_MASK = 64


def rank_trending_reels(
    events: DataFrame, hours: int = 6, top_n: int = 10
) -> DataFrame:
    """Rank the top reels at each full hour by distinct actors in the last ``hours``, with their previous rank."""
    hour = col("hour")
    # Each active hour covers the rankings from the following hour through the actor's next active hour at most.
    # The ranges never overlap, so distinct counts become sums and rows can be aggregated before the explode.
    next_active_hour = lead(hour).over(
        Window.partitionBy("reel_id", "actor_id").orderBy(hour)
    )
    actor_counts = (
        events.select("reel_id", "actor_id", _publish_hour())
        .distinct()
        .withColumn("last_chart", least(hour + hours, next_active_hour))
        .groupBy("reel_id", hour, "last_chart")
        .count()
        .select(
            "reel_id", "count", explode(sequence(hour + 1, "last_chart")).alias("chart")
        )
        .groupBy("chart", "reel_id")
        .agg(F.sum("count").alias("actors"))
    )
    ranked = top_n_per_key(
        actor_counts, ["chart"], [desc("actors"), "reel_id"], top_n, "reel_rank"
    )
    previous_hour_window = (
        Window.partitionBy("reel_id").orderBy("chart").rangeBetween(-1, -1)
    )
    return ranked.select(
        _hour_start(col("chart")).alias("chart_time"),
        "reel_rank",
        "reel_id",
        "actors",
        F.max("reel_rank").over(previous_hour_window).alias("previous_rank"),
    )


def detect_surges(
    events: DataFrame, min_count: int = 5, min_lift: int = 4, hours: int = 24
) -> DataFrame:
    """Find the hours in which a reel's event count exceeds ``min_lift`` times its mean over the preceding ``hours``."""
    lookback_window = (
        Window.partitionBy("reel_id").orderBy("hour").rangeBetween(-hours, -1)
    )
    hour_count = col("hour_count")
    prior_count = col("prior_count")
    return (
        events.groupBy("reel_id", _publish_hour())
        .agg(count("*").alias("hour_count"))
        .withColumn(
            "prior_count", coalesce(F.sum(hour_count).over(lookback_window), lit(0))
        )
        .filter(
            (hour_count >= min_count) & (hour_count * hours > prior_count * min_lift)
        )
        .select(
            "reel_id",
            _hour_start(col("hour")).alias("hour_start"),
            hour_count,
            prior_count,
            try_divide(hour_count * hours, prior_count).alias("lift"),
        )
    )


def build_user_sessions(
    interactions: DataFrame, rules: BuzzRules = BUZZ, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Sessionize each user's interactions and return the counts and entry surface of each session."""

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        entry_surface = when(
            col("event_timestamp") == col("session_start"), col("surface")
        )
        return sessionized.groupBy(
            "actor_id", col("session_start").alias("session_start_ms")
        ).agg(
            F.max("event_timestamp").alias("session_end_ms"),
            count("*").alias("interactions"),
            count_distinct("reel_id").alias("reels"),
            count_if("is_quality").alias("quality_interactions"),
            F.min(entry_surface).alias("entry_surface"),
        )

    events = interactions.select(
        "actor_id",
        "event_timestamp",
        "reel_id",
        "surface",
        rules.is_quality().alias("is_quality"),
    )
    return sessionize(
        events, ["actor_id"], "event_timestamp", gap_ms, summarise=aggregate_sessions
    )


def compute_funnel(interactions: DataFrame) -> DataFrame:
    """Compute the view -> like -> comment funnel over user-reel pairs, grouped by the surface of the first view."""
    funnel_keys = ["actor_id", "reel_id"]
    event_type = col("event_type")
    event_time = col("event_timestamp")
    first_view = F.min(when(event_type == "view", struct(event_time, "surface")))

    def flag_conversions(events: DataFrame) -> DataFrame:
        first_like_time = F.min(
            when(
                (event_type == "like") & (event_time >= col("start.event_timestamp")),
                event_time,
            )
        )
        last_comment_time = F.max(when(event_type == "comment", event_time))
        return (
            events.filter(col("start").isNotNull())
            .groupBy(*funnel_keys, col("start.surface").alias("surface"))
            .agg(
                first_like_time.isNotNull().alias("liked"),
                (last_comment_time >= first_like_time).alias("commented"),
            )
        )

    funnel_events = interactions.filter(
        event_type.isin("view", "like", "comment")
    ).select(*funnel_keys, event_type, event_time, "surface")
    conversions = HotKeys(funnel_events, funnel_keys).split(
        funnel_events,
        ordinary=lambda df: flag_conversions(
            df.withColumn("start", first_view.over(Window.partitionBy(*funnel_keys)))
        ),
        hot=lambda df: flag_conversions(
            skew_join(
                df, df.groupBy(*funnel_keys).agg(first_view.alias("start")), funnel_keys
            )
        ),
    )
    viewed = count("*")
    liked = count_if("liked")
    commented = count_if("commented")
    return conversions.groupBy("surface").agg(
        viewed.alias("viewed"),
        liked.alias("liked"),
        commented.alias("commented"),
        (liked / viewed).alias("like_rate"),
        try_divide(commented, liked).alias("comment_rate"),
    )


def build_surface_cube(interactions: DataFrame, rules: BuzzRules = BUZZ) -> DataFrame:
    """Build a cube of traffic metrics by day, surface and event type. Rolled-up dimensions are null."""
    valid_watch_time = when(
        col("watch_time_ms") >= 0, col("watch_time_ms").cast("double")
    )
    publish_date = utc_date(col("publish_time")).alias("publish_date")
    base_cells = interactions.groupBy(publish_date, "surface", "event_type").agg(
        count("*").alias("rows"),
        count_if(rules.is_quality()).alias("quality"),
        F.sum(valid_watch_time).alias("watched"),
        count(valid_watch_time).alias("timed"),
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in ("rows", "quality", "watched", "timed")
    )
    traffic = snapshot(
        base_cells.cube(*_CUBE_DIMENSIONS).agg(
            F.grouping_id().alias("summed"), *sum_aggs
        ),
        "cube-traffic",
    )
    row_count = F.sum("rows")
    quality_count = F.sum("quality")
    num_partitions = choose_partition_count(
        interactions.sparkSession, traffic.select(row_count).first()[0] or 0
    )
    return (
        union_all(
            [traffic, _count_distinct_actors_per_cell(interactions, num_partitions)]
        )
        .groupBy(*_CUBE_DIMENSIONS, "summed")
        .agg(
            row_count.alias("interactions"),
            quality_count.alias("quality_interactions"),
            (quality_count / row_count).alias("quality_rate"),
            coalesce(F.sum("actors"), lit(0)).alias("actors"),
            try_divide(F.sum("watched"), F.sum("timed")).alias("mean_watch_ms"),
        )
        .drop("summed")
    )


def _count_distinct_actors_per_cell(
    interactions: DataFrame, num_partitions: int
) -> DataFrame:
    """Count the distinct ``actors`` in each cube cell, with the cell's grouping id as ``summed``.

    An actor's active days are encoded as bitmasks. These are repartitioned by actor so that subtotals are
    computed within one task and only counts are shuffled afterwards.
    """
    day_index = period_index(unix_millis("publish_time"), DAY_MS)
    grouping_id = col("summed")
    bit_position = coalesce(pmod(day_index, lit(_DAYS_PER_MASK)).cast("int"), lit(0))
    by_type, by_surface, by_day = (
        getbit(grouping_id, lit(bit)) == 0 for bit in range(len(_CUBE_DIMENSIONS))
    )
    subtotal_columns = {
        "period": when(by_day, col("period")),
        "days": when(by_day, col("days")).otherwise(1),
        "surface": when(by_surface, col("surface")),
        "event_type": when(by_type, col("event_type")),
    }
    publish_date = date_from_unix_date(
        (col("period") * _DAYS_PER_MASK + col("place")).cast("int")
    )
    return (
        interactions.groupBy(
            "actor_id",
            "surface",
            "event_type",
            period_index(day_index, _DAYS_PER_MASK).alias("period"),
        )
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_position)).alias(
                "days"
            )
        )
        .repartition(num_partitions, "actor_id")
        .select("*", explode_parameter_grid(summed=range(2 ** len(_CUBE_DIMENSIONS))))
        .withColumns(subtotal_columns)
        .groupBy("actor_id", "surface", "event_type", "period", grouping_id)
        .agg(bit_or("days").alias("days"))
        .withColumn("place", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1))))
        .filter(getbit("days", "place") == 1)
        .groupBy(
            publish_date.alias("publish_date"), "surface", "event_type", grouping_id
        )
        .agg(count("actor_id").alias("actors"))
    )


def retention(interactions: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day."""
    cohort_date = col("cohort_date")
    return (
        interactions.groupBy("actor_id")
        .agg(collect_set(utc_date(col("publish_time"))).alias("days"))
        .select(array_min("days").alias("cohort_date"), "days")
        .select(cohort_date, explode("days").alias("day"))
        .groupBy(cohort_date, datediff("day", cohort_date).alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy(cohort_date))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def watch_time_percentiles(
    interactions: DataFrame, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Compute watch-time percentiles and the count above the quality threshold, per reel and event type.

    Negative watch times are excluded.
    """
    watch_time = col("watch_time_ms")
    return (
        interactions.filter(watch_time >= 0)
        .groupBy("reel_id", "event_type")
        .agg(
            count("*").alias("interactions"),
            count_if(watch_time > rules.watch_cut_ms).alias("above_cut"),
            *percentile_columns(watch_time),
        )
    )


def build_daily_user_sketches(interactions: DataFrame) -> DataFrame:
    """Build one bounded-size row per surface and day, with the interaction count and a sketch of distinct ``users``."""
    return interactions.groupBy(
        "surface", utc_date(col("publish_time")).alias("publish_date")
    ).agg(count("*").alias("interactions"), distinct_sketch("actor_id").alias("users"))


def estimate_rolling_active_users(
    daily_sketches: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate active users per surface for each day and the trailing ``days``, using only the daily sketches."""
    is_current_day = col("age") == 0
    return (
        daily_sketches.select("*", explode_parameter_grid(age=range(days)))
        .groupBy("surface", date_add("publish_date", "age").alias("publish_date"))
        .agg(
            F.sum(when(is_current_day, col("interactions"))).alias("interactions"),
            estimate_union(when(is_current_day, col("users"))).alias("daily_users"),
            estimate_union(col("users")).alias("weekly_users"),
        )
        .filter(col("interactions").isNotNull())
    )


def _publish_hour() -> Column:
    return period_index(unix_millis("publish_time"), HOUR_MS).alias("hour")


def _hour_start(hour: Column) -> Column:
    return timestamp_millis(hour * HOUR_MS)
