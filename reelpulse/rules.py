"""Thresholds for buzz and toxicity detection."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from reelpulse.functions.times import MINUTE_MS

# The only event types that can count towards buzz.
QUALITY_TYPES = ("comment", "like")


@dataclass(frozen=True)
class BuzzRules:
    """A viewer is notified once their friends have at least ``min_count`` quality interactions with a reel."""

    watch_cut_ms: int = 2000
    min_count: int = 2

    def __post_init__(self) -> None:
        if self.min_count < 1:
            raise ValueError("min_count must be at least 1")

    def is_quality(self) -> Column:
        """Return true for all comments, and for likes with a watch time above ``watch_cut_ms``."""
        event_type = col("event_type")
        return (event_type == "comment") | (
            (event_type == "like") & (col("watch_time_ms") > self.watch_cut_ms)
        )


@dataclass(frozen=True)
class ToxicityRules:
    """A post is flagged when more than ``ratio_cut`` of a window's comments score above ``score_cut``."""

    score_cut: float = 0.5
    ratio_cut: float = 0.3
    window_ms: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.window_ms < 1:
            raise ValueError("window_ms must be positive")
        if not 0 <= self.ratio_cut < 1:
            raise ValueError("ratio_cut must be at least 0 and below 1")

    def is_toxic(self, score: Column) -> Column:
        """Return whether ``score`` exceeds ``score_cut``. A null score (e.g. an empty comment) is not toxic."""
        return coalesce(score > self.score_cut, lit(False))

    def is_flagged(self, toxic_count: Column, total_count: Column) -> Column:
        """Return whether the toxic comment ratio exceeds ``ratio_cut``. An empty group is not flagged."""
        return coalesce(
            try_divide(toxic_count, total_count) > self.ratio_cut, lit(False)
        )


BUZZ = BuzzRules()
TOXICITY = ToxicityRules()
