"""Running totals. Each micro-batch writes only its delta, and the table merges the deltas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.functions import exprs
from comeback.functions.visits import (
    CONVERTED,
    FIRST_VISIT,
    HAS_VISITOR,
    LABEL,
    PRODUCT_KEY,
    RETURN_PURCHASE,
    VISIT_KEY,
    VISITOR_ID,
    parse_action_code,
)
from comeback.operators.conversion import CONVERSION_RATE_EXPR
from comeback.operators.features import PROGRESS
from comeback.sources.inputs import stream_input
from comeback.sources.sessions import stream_sessions
from comeback.sources.tables import UpsertTable
from comeback.sources.workspace import resolve_output_dir
from comeback.streaming.runner import FILES_PER_BATCH, upsert_stream, deduplicate_stream


def stream_daily_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily distinct visitors, purchasers and conversion rate."""
    job_dir = resolve_output_dir(spark, "stream_daily_conversion", output_dir)
    sessions, job_dir = stream_sessions(spark, data_dir, job_dir, files_per_batch)
    role_expr = f"explode(IF({CONVERTED}, array('visitor', 'purchaser'), array('visitor'))) AS role"
    valid_sessions = sessions.filter(f"{HAS_VISITOR} AND date IS NOT NULL")
    totals = _update_running_totals(
        deduplicate_stream(valid_sessions.selectExpr("date", VISITOR_ID, role_expr)),
        job_dir,
        keys=["date"],
        columns={
            "total_visitors": ("sum", "IF(role = 'visitor', 1, 0)"),
            "total_purchasers": ("sum", "IF(role = 'purchaser', 1, 0)"),
        },
    )
    return totals.selectExpr("*", CONVERSION_RATE_EXPR)


def stream_return_buyer_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each visitor's label, first visit and first return purchase.

    Duplicates do not affect min or max, so this stream needs no state beyond its output table.
    """
    job_dir = resolve_output_dir(spark, "stream_return_buyer_labels", output_dir)
    sessions, job_dir = stream_sessions(spark, data_dir, job_dir, files_per_batch)
    return _update_running_totals(
        sessions.filter(HAS_VISITOR),
        job_dir,
        keys=[VISITOR_ID],
        columns={
            LABEL: ("max", f"IF({RETURN_PURCHASE}, 1L, 0L)"),
            "first_start": ("min", f"IF({FIRST_VISIT}, visitstarttime, NULL)"),
            "purchase_start": ("min", f"IF({RETURN_PURCHASE}, visitstarttime, NULL)"),
        },
    )


def stream_product_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update line count, units and revenue per product from deduplicated lines."""
    return _update_running_totals(
        deduplicate_stream(
            stream_input(spark, data_dir, "product_log", files_per_batch)
        ),
        resolve_output_dir(spark, "stream_product_revenue", output_dir),
        keys=PRODUCT_KEY,
        columns={
            "n_lines": ("sum", "1"),
            "units_sold": ("sum", "productquantity"),
            "revenue_micros": ("sum", "localproductrevenue"),
        },
    )


def stream_checkout_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each visit's distinct hit count, furthest checkout step and duration."""
    visits = _update_running_totals(
        deduplicate_stream(stream_input(spark, data_dir, "hit_log", files_per_batch)),
        resolve_output_dir(spark, "stream_checkout_progress", output_dir),
        keys=VISIT_KEY,
        columns={
            "n_hits": ("sum", "1"),
            PROGRESS: ("max", parse_action_code("action_type")),
            "first_micros": ("min", "unix_micros(hit_time)"),
            "last_micros": ("max", "unix_micros(hit_time)"),
        },
    )
    duration_expr = "last_micros - first_micros AS duration_micros"
    return visits.selectExpr(*VISIT_KEY, "n_hits", PROGRESS, duration_expr)


def _update_running_totals(
    stream: DataFrame,
    job_dir: str,
    keys: Sequence[str],
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Upsert per-key aggregates (sum, min or max) of a stream into the `totals` table."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            f"{agg_func}({name}) AS {name}" for name, (agg_func, _) in columns.items()
        )
        return df.groupBy(*keys).agg(*exprs(*agg_exprs))

    values = stream.selectExpr(
        *keys, *(f"{sql} AS {name}" for name, (_, sql) in columns.items())
    )
    return upsert_stream(
        UpsertTable(stream.sparkSession, f"{job_dir}/totals", merge), values, job_dir
    )
