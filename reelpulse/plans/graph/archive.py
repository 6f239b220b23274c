"""Queries on the stored friend graph and its newer text export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from reelpulse.batch.merges import EDGE_PERIOD, update_edge_history, merge_graph
from reelpulse.operators import friends
from reelpulse.operators.changes import EDGE_KEY, count_edge_copies
from reelpulse.operators.suggestions import suggest_friends
from reelpulse.plans.workspace import Workspace, stored
from reelpulse.sources.datasets import read_edges, read_quality_events, read_table
from reelpulse.sources.graph_files import load_graph


def load_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load directed edges from the text export, quarantining lines that list no friends."""
    quarantine = Workspace(spark, "graph-load").table("quarantine")
    return load_graph(
        spark, read_table(spark, data_dir, "friend_graph_lines"), quarantine
    )


def friend_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored graph and report which edges were added, removed or kept."""
    workspace = Workspace(spark, "graph-merge")
    target = workspace.keyed_table("edges", EDGE_KEY).start_with(
        count_edge_copies(read_edges(spark, data_dir))
    )
    return merge_graph(
        read_table(spark, data_dir, "friend_graph_lines"),
        target,
        workspace.table("quarantine"),
    )


def friend_edge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each edge's validity periods and multiplicity (SCD Type 2) by applying the exports chronologically."""
    history = Workspace(spark, "edge-history").keyed_table("periods", EDGE_PERIOD)
    exports = read_table(spark, data_dir, "friend_graph_exports")
    exported_us_col = unix_micros("exported_at")
    for (exported_us,) in sorted(
        exports.select(exported_us_col).distinct().collect()
    ) or [(0,)]:
        lines = exports.filter(col("exported_at") == timestamp_micros(lit(exported_us)))
        update_edge_history(lines, exported_us, history)
    return history.read()


def friend_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists mapping each actor to the friends who receive their activity."""
    return stored(
        friends.build_adjacency_lists(read_edges(spark, data_dir)), "friend-lists"
    )


def friend_adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists in pages of 100 to bound row size for high-degree actors."""
    return stored(
        friends.build_adjacency_pages(read_edges(spark, data_dir)), "friend-pages"
    )


def friend_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's degrees and the buzz fan-out volume they send and receive."""
    return friends.compute_degrees(
        read_edges(spark, data_dir), read_quality_events(spark, data_dir)
    )


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five users for each viewer to follow, ranked by shared friends."""
    return suggest_friends(read_edges(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component; buzz cannot propagate between components."""
    return friends.components(read_edges(spark, data_dir))


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank as a measure of how far their activity propagates."""
    return friends.influence(read_edges(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the community that contains most of their connections."""
    return friends.communities(read_edges(spark, data_dir))
