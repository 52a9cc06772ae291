"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.joins import estimate_size_bytes
from comeback.sources.files import escape_glob
from comeback.sources.inputs import input_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Below this many bytes per core, a table tends to have too few row groups to use all cores.
_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `embeddings` or `labels`."""
    return spark.read.parquet(escape_glob(input_path(data_dir, table)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Large tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _BYTES_PER_CORE
        else df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = DEFAULT_TOKENIZER
) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
