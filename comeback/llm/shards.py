"""Task-side I/O for shard files in formats that Spark has no writer for.

Each task attempt writes to a unique file name and emits rows describing its files. Only rows that
Spark commits end up in the folder's manifest, so failed or retried tasks are harmless and no file
needs to be renamed or deleted.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from comeback.llm.staging import low_footprint_conf
from comeback.sources import files


def new_shard_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, without inferring compression from its extension."""
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def write_manifest(entries_df: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the shards, then save and return the manifest. Fails if one exists."""
    with low_footprint_conf(entries_df.sparkSession):
        entries_df.write.parquet(f"{folder}/manifest")
    return read_manifest(entries_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, which lists the output of committed tasks."""
    return spark.read.parquet(files.escape_glob(f"{folder}/manifest"))


def distribute_splits(splits_df: DataFrame) -> DataFrame:
    """Repartition rows describing file splits, which Spark would otherwise treat as one small task."""
    spark = splits_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits_df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop formats local paths as file:/x without escaping them, so they are not valid URIs.
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
