"""Jobs that build and refresh label tables."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.visits import LABEL, VISITOR_ID
from comeback.operators import labels, updates
from comeback.sources.inputs import read_input
from comeback.sources.sessions import read_sessions, sessions_fingerprint
from comeback.sources.tables import KeyedTable
from comeback.sources.workspace import checkpoint, resolve_output_dir


def return_buyer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every visitor by whether they bought on any return visit."""
    return labels.compute_visitor_labels(read_sessions(spark, data_dir))


def label_within_horizon(
    spark: SparkSession, data_dir: str, days: int = labels.HORIZON_DAYS
) -> DataFrame:
    """Label visitors by whether a return purchase falls within a fixed horizon of their first visit."""
    return labels.compute_horizon_labels(read_sessions(spark, data_dir), days)


def refresh_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply session updates to the `labels` table and return the label changes.

    Changes are relative to the labels of the original sessions, so a rerun returns the same result.
    The table is initialized once from the sessions; after that, only changed labels are upserted.
    """
    output_path = resolve_output_dir(spark, "refresh_labels", output_dir)
    table = KeyedTable(spark, f"{output_path}/labels", [VISITOR_ID])
    sessions = read_sessions(spark, data_dir)
    source_fingerprint = sessions_fingerprint(spark, data_dir)
    if not table.has_written(source_fingerprint):
        table.replace(labels.compute_visitor_labels(sessions), source_fingerprint)
    session_updates = read_input(spark, data_dir, "session_updates")
    new_labels = checkpoint(updates.recompute_labels(sessions, session_updates))
    label_changes = checkpoint(updates.find_label_changes(table.read(), new_labels))
    if not label_changes.isEmpty():
        table.upsert(label_changes.selectExpr(VISITOR_ID, f"new_label AS {LABEL}"))
    return updates.find_label_changes(
        labels.compute_visitor_labels(sessions), new_labels
    )
