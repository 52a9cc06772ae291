"""Incrementally sync a stored session table with its sources and their updates."""

from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.functions.visits import HAS_VISIT_KEY
from comeback.session import run_concurrently
from comeback.sources import files
from comeback.sources.inputs import input_path, link_inputs, read_input
from comeback.sources.sessions import (
    SESSION_TABLE,
    has_loaded_sessions,
    read_sessions,
    sessions_fingerprint,
    open_session_table,
)
from comeback.sources.tables import Table
from comeback.sources.visit_table import VisitTable


def combine_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    extra_sources: Mapping[str, Callable[[], DataFrame]],
    deliveries_per_batch: int,
) -> VisitTable:
    """Merge the sessions and updates in `data_dir`, plus `extra_sources`, into the output table.

    Extra sources are keyed by fingerprint and built only if the table does not contain them yet.
    New input files and deliveries are loaded incrementally; the base table is rebuilt only if a
    source changed or was removed. Updates without a visit key are quarantined in `keyless_updates`.
    """
    if files.qualify_path(spark, output_dir) == files.qualify_path(spark, data_dir):
        raise ValueError(
            "The merged sessions need an output folder other than the data folder"
        )
    table = open_session_table(spark, output_dir)
    sessions = read_sessions(spark, data_dir)
    updates = read_input(spark, data_dir, "session_updates")
    if has_loaded_sessions(spark, data_dir):
        input_files = {}
        extra_sources = {
            **extra_sources,
            sessions_fingerprint(spark, data_dir): lambda: sessions,
        }
    else:
        input_files = dict(
            files.list_data_files(spark, input_path(data_dir, SESSION_TABLE)).collect()
        )

    def read_sources(names: Collection[str]) -> DataFrame:
        paths = [input_files[name] for name in names if name in input_files]
        file_sessions = sessions if paths else sessions.limit(0)
        if 0 < len(paths) < len(input_files):
            file_sessions = file_sessions.filter(col("_metadata.file_path").isin(paths))
        extra_dfs = (extra_sources[name]() for name in names if name in extra_sources)
        return reduce(DataFrame.union, extra_dfs, file_sessions)

    run_concurrently(
        spark,
        [
            lambda: table.base.keep_up([*input_files, *extra_sources], read_sources),
            lambda: table.apply(updates, deliveries_per_batch),
            lambda: _quarantine_keyless_updates(
                Table(spark, f"{output_dir}/keyless_updates"), updates
            ),
        ],
    )
    link_inputs(spark, output_dir, data_dir)
    return table


def _quarantine_keyless_updates(table: Table, updates: DataFrame) -> None:
    keyless = updates.filter(f"NOT {HAS_VISIT_KEY}").distinct()
    if not table.exists():
        table.replace(keyless)
    elif not (
        new_updates := keyless.join(table.read(), "update_id", "left_anti")
    ).isEmpty():
        table.append(new_updates)
