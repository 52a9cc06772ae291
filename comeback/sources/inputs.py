"""Readers for input tables, each a `<table>.parquet` file or directory in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from comeback.sources import files
from comeback.sources.schemas import SCHEMAS, TEXT, check_schema
from comeback.sources.tables import VersionedDirectory


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def link_inputs(spark: SparkSession, output_dir: str, data_dir: str) -> None:
    """Link a job's output directory to its source `data_dir` so input lookups fall back to it."""
    source_dir = files.qualify_path(spark, data_dir)
    if _read_linked_dirs(spark, output_dir)[:1] != [source_dir]:
        with VersionedDirectory(spark, f"{output_dir}/origin").new_version() as path:
            linked_dirs = [source_dir, *_read_linked_dirs(spark, data_dir)]
            files.write_text(spark, f"{path}/folders.txt", "\n".join(linked_dirs))


def find_input(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table's path, checking `data_dir` first and then its linked source directories."""
    direct_path = input_path(data_dir, table)
    if files.exists(spark, direct_path):
        return direct_path
    linked_paths = (
        input_path(source, table) for source in _read_linked_dirs(spark, data_dir)
    )
    return next(
        (path for path in linked_paths if files.exists(spark, path)), direct_path
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return read_validated_parquet(
        spark, find_input(spark, data_dir, table), SCHEMAS[table]
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, max_files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = find_input(spark, data_dir, table)
    read_validated_parquet(spark, path, SCHEMAS[table])
    pattern = files.escape_glob(path)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        pattern = pattern.removesuffix("parquet") + "{parquet}"
    return stream_parquet_files(spark, pattern, SCHEMAS[table], max_files_per_batch)


def stream_parquet_files(
    spark: SparkSession, pattern: str, schema: StructType, max_files_per_batch: int
) -> DataFrame:
    """Read the Parquet files matching a glob pattern as a stream."""
    # By default, Spark skips files that are more than a week older than the newest file.
    options = {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet data with the given schema. Raises `SchemaError` on a mismatch."""
    pattern = files.escape_glob(path)
    df = spark.read.parquet(pattern)
    if df.schema == schema:
        return df
    actual_schema = df.schema
    if any(files.list_names_descending(spark, path, "date=*")):
        # Partition values have no stored type, and Spark infers these dates as numbers.
        actual_schema = StructType([*actual_schema, StructField("date", TEXT)])
    check_schema(path, actual_schema, schema)
    return spark.read.schema(schema).parquet(pattern)


def _read_linked_dirs(spark: SparkSession, data_dir: str) -> list[str]:
    versions = VersionedDirectory(spark, f"{data_dir}/origin").current()
    return (
        files.read_text(spark, f"{versions[0].path}/folders.txt").split("\n")
        if versions
        else []
    )
