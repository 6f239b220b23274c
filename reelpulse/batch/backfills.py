"""Backfill the output tables of the buzz and toxicity streaming jobs from the archives.

A backfill is written to its table as a single named batch. Rerunning it overwrites that batch without
affecting rows written by a streaming job.
"""

from pyspark.sql import DataFrame

from reelpulse.operators import buzz, toxicity
from reelpulse.operators.fan_out import prepare_batch_links
from reelpulse.operators.scoring import KEYWORD_SCORER, Scorer, score_comments
from reelpulse.rules import BUZZ, TOXICITY, BuzzRules, ToxicityRules
from reelpulse.sinks.tables import AppendTable

BACKFILL = "backfill"


def backfill_buzz(
    interactions: DataFrame,
    edges: DataFrame,
    output: AppendTable,
    rules: BuzzRules = BUZZ,
) -> None:
    """Write all buzz notifications, each with the timestamp of the event that triggered it."""
    output.replace(
        buzz.notifications(
            interactions.filter(rules.is_quality()), prepare_batch_links(edges), rules
        ),
        BACKFILL,
    )


def backfill_toxicity(
    comments: DataFrame,
    output: AppendTable,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
) -> None:
    """Write all toxicity alerts, windowed by event time (when each comment was written)."""
    windows = toxicity.aggregate_event_time_windows(
        score_comments(comments, scorer, rules), rules
    )
    output.replace(toxicity.to_alerts(windows), BACKFILL)
