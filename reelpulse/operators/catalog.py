"""Catalog lookups for a post's author, category and language. Lookups never add or remove rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import as_of_join, first_per_key

DETAIL_COLUMNS = ("author_id", "category", "lang_code")


def get_latest_details(catalog: DataFrame) -> DataFrame:
    """Return each post's details from its latest revision, including null values."""
    latest_revisions = first_per_key(
        catalog, ["post_id"], [desc("updated_at"), desc("revision_id")]
    )
    return latest_revisions.select("post_id", *DETAIL_COLUMNS)


def with_details(df: DataFrame, details: DataFrame) -> DataFrame:
    """Left join ``details``, which must have one row per post. Unmatched posts get nulls."""
    return skew_join(df, details, ["post_id"], "left")


def with_details_as_of_publish(comments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``revision_id`` and the details of the revision in effect at each row's ``publish_time``."""
    return as_of_join(
        comments,
        catalog,
        ["post_id"],
        at=col("publish_time"),
        since=col("updated_at"),
        values=["revision_id", *DETAIL_COLUMNS],
    )
