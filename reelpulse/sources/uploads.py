"""Readers for uploaded files, each expected to contain one multi-line JSON array of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelpulse.operators.messages import validate_array_files
from reelpulse.scaling.sizes import repartition_if_small
from reelpulse.sinks.tables import AppendTable
from reelpulse.storage import snapshot


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as a single row of ``file_name`` and ``file_text``."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("file_text")
    )


def load_uploads(
    spark: SparkSession,
    uploads: str | DataFrame,
    schema: StructType,
    quarantine: AppendTable,
) -> DataFrame:
    """Load the valid events from ``uploads``, given as a directory path or a DataFrame of file contents.

    Malformed files and rejected elements are written to ``quarantine``, replacing those from the previous load.
    Files are parsed once for both outputs.
    """
    files = (
        uploads if isinstance(uploads, DataFrame) else read_whole_files(spark, uploads)
    )
    validated = snapshot(
        validate_array_files(repartition_if_small(files), schema), "checked-uploads"
    )
    rejected = validated.filter(~col("accepted")).select(
        "file_name", "element_no", "reason", "content"
    )
    quarantine.replace(rejected, "uploads")
    return validated.filter("accepted").select("file_name", "element_no", *schema.names)
