"""Export the archives as JSON using the feed schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelpulse.functions.times import utc_date
from reelpulse.operators.messages import encode
from reelpulse.schemas import DATE, make_schema
from reelpulse.sinks.outputs import TextLogSink
from reelpulse.storage import Folder


def write_daily_json(events: DataFrame, schema: StructType, path: str) -> None:
    """Write the ``schema`` fields of ``events`` as JSON Lines, partitioned by UTC publish date.

    Only the partitions present in ``events`` are overwritten; the others are left unchanged.
    """
    export_dir = Folder(events.sparkSession, path)
    export_df = events.select(
        *schema.names, utc_date(col("publish_time")).alias("publish_date")
    )
    staging_dir = export_dir.new_draft().write(
        export_df, "json", partition_by="publish_date"
    )
    for partition in staging_dir.names():
        export_dir.swap_in(staging_dir / partition, partition)
    staging_dir.remove()


def read_daily_json(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read an export written by ``write_daily_json``. Filtering on ``publish_date`` prunes partitions."""
    return spark.read.json(
        path, make_schema(schema, publish_date=DATE), mode="FAILFAST"
    )


def write_payloads(events: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Write ``events`` as message payloads, one per line, and return them with a ``payload`` column.

    The directory can be used as a streaming source. Exporting to the same path overwrites the previous export.
    """
    encoded_df = encode(events, schema)
    TextLogSink(events.sparkSession, path, "payload").replace(encoded_df, "export")
    return encoded_df
