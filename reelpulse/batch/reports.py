"""Jobs that refresh the dashboard tables."""

from pyspark.sql import DataFrame

from reelpulse.operators import engagement, moderation
from reelpulse.sinks.tables import AppendTable, KeyedTable

# Batch name for single-batch tables that are overwritten on every run.
CURRENT = "current"

SUMMARY_KEY = ("surface", "publish_date")


def refresh_dashboard(
    scored: DataFrame, catalog: DataFrame, output: AppendTable
) -> None:
    """Write the moderation dashboard rows, overwriting the previous run's output."""
    output.replace(moderation.dashboard(scored, catalog), CURRENT)


def update_active_users(interactions: DataFrame, summaries: KeyedTable) -> DataFrame:
    """Upsert daily user sketches into ``summaries`` and return active user estimates for all stored days.

    ``interactions`` must contain complete days. A nightly run passes only the new day, so old events are
    never reread.
    """
    daily_sketches = engagement.build_daily_user_sketches(interactions)
    return engagement.estimate_rolling_active_users(
        summaries.create(daily_sketches.schema).merge(daily_sketches).read()
    )
