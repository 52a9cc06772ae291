"""Batch and streaming readers for the session table in a data directory.

Sessions come from the `web_sessions.parquet` input or, if it is absent, from the `web_sessions`
table written by an ingestion job, with any updates applied. An ingestion job's output directory
can therefore be used as the data directory of any batch or streaming job.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files
from comeback.sources.inputs import (
    input_path,
    read_validated_parquet,
    stream_parquet_files,
    stream_input,
)
from comeback.sources.schemas import PRODUCT_FIELDS, SESSION_SCHEMA, session_schema
from comeback.sources.tables import Table
from comeback.sources.visit_table import VisitTable

SESSION_TABLE = "web_sessions"


def read_sessions(
    spark: SparkSession, data_dir: str, product_fields: Iterable[str] = PRODUCT_FIELDS
) -> DataFrame:
    """Read the nested sessions, validated against their schema.

    Spark cannot prune unused fields inside nested arrays, so jobs that need only some product
    fields should list them in `product_fields`.
    """
    if has_loaded_sessions(spark, data_dir):
        return (
            open_session_table(spark, data_dir).read().selectExpr(*SESSION_SCHEMA.names)
        )
    return read_validated_parquet(
        spark, input_path(data_dir, SESSION_TABLE), session_schema(product_fields)
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, job_dir: str, max_files_per_batch: int
) -> tuple[DataFrame, str]:
    """Return the session stream and the directory to use for its checkpoint and results.

    A stream cannot retract rows it has already processed. It resumes as long as an ingested table
    is append-only, and restarts in a new subdirectory of `job_dir` once rows have been replaced.
    """
    if not has_loaded_sessions(spark, data_dir):
        return (
            stream_input(spark, data_dir, SESSION_TABLE, max_files_per_batch),
            job_dir,
        )
    table = open_session_table(spark, data_dir)
    base_versions = table.base.current()
    update_versions = table.updates.parts.current()
    job_dir = f"{job_dir}/{files.digest(base_versions[-1], update_versions)}"
    base_df = stream_parquet_files(
        spark, table.base.pattern(base_versions), SESSION_SCHEMA, max_files_per_batch
    )
    if not update_versions:
        return base_df, job_dir
    latest_updates = Table(spark, f"{job_dir}/winning_updates")
    if not latest_updates.exists():
        latest_updates.replace(table.updates.read())
    updates_df = stream_parquet_files(
        spark,
        latest_updates.pattern(latest_updates.current()),
        SESSION_SCHEMA,
        max_files_per_batch,
    )
    return (
        table.untouched(base_df, latest_updates.read()).unionByName(updates_df),
        job_dir,
    )


def open_session_table(spark: SparkSession, data_dir: str) -> VisitTable:
    """Open the session table that ingestion jobs maintain in `data_dir`."""
    return VisitTable(spark, f"{data_dir}/{SESSION_TABLE}")


def sessions_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the current session data to track which input a result was built from."""
    if not has_loaded_sessions(spark, data_dir):
        return files.fingerprint(spark, input_path(data_dir, SESSION_TABLE))
    table = open_session_table(spark, data_dir)
    return files.digest(table.base.current(), table.updates.parts.current())


def has_loaded_sessions(spark: SparkSession, data_dir: str) -> bool:
    """Return whether `data_dir` has an ingested session table and no raw session input."""
    raw_path = input_path(data_dir, SESSION_TABLE)
    table_path = f"{data_dir}/{SESSION_TABLE}"
    return not files.exists(spark, raw_path) and files.exists(spark, table_path)
