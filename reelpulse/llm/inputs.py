"""Helpers for reading text corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory`` (default: ``$TOKENIZER_DIR``). Executors never open it."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)
