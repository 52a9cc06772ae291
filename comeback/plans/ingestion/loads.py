"""Jobs that load logs and exports, merge updates, and validate sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.operators import exports, loading, quality, updates
from comeback.plans.ingestion.combining import combine_sessions
from comeback.session import run_concurrently
from comeback.sources.inputs import link_inputs, read_input
from comeback.sources.schemas import SESSION_SCHEMA
from comeback.sources.sessions import SESSION_TABLE, read_sessions
from comeback.sources.tables import Table
from comeback.sources.visit_table import DELIVERIES_PER_BATCH
from comeback.sources.workspace import checkpoint, resolve_output_dir


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hits, action path and revenue of each row in the session table."""
    product_fields = ["v2productname", "localproductrevenue"]
    return loading.summarize_sessions(read_sessions(spark, data_dir, product_fields))


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the session schema and count the rows failing each of nine data quality checks."""
    return quality.count_check_failures(read_sessions(spark, data_dir))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct visits that share a session ID in the training and evaluation sets."""
    return quality.find_id_collisions(read_sessions(spark, data_dir))


def load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Nest the visit, hit and product logs into sessions, and summarize each stored session.

    Overwrites the tables `web_sessions`, `orphan_hits` and `orphan_products`.
    """
    job_dir = resolve_output_dir(spark, "load_sessions", output_dir)
    logs = [
        read_input(spark, data_dir, log)
        for log in ("visit_log", "hit_log", "product_log")
    ]
    nested = loading.nest_logs(*logs)
    sessions = loading.cluster_by_date(nested.sessions)
    stored_sessions, *_ = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{job_dir}/{SESSION_TABLE}").replace(sessions),
            lambda: Table(spark, f"{job_dir}/orphan_hits").replace(nested.orphan_hits),
            lambda: Table(spark, f"{job_dir}/orphan_products").replace(
                nested.orphan_products
            ),
        ],
    )
    link_inputs(spark, job_dir, data_dir)
    return loading.summarize_sessions(stored_sessions)


def load_session_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON export lines as sessions, and return the load status of each line.

    Appends to the tables `web_sessions` and `refused_lines`. Lines already in either are skipped,
    so a rerun loads only new lines and recovers from a failure between the two writes.
    """
    job_dir = resolve_output_dir(spark, "load_session_exports", output_dir)
    session_table = Table(spark, f"{job_dir}/{SESSION_TABLE}")
    reject_table = Table(spark, f"{job_dir}/refused_lines")
    lines = read_input(spark, data_dir, "session_exports")
    for table in (session_table, reject_table):
        lines = _filter_new_lines(table, lines)
    lines_with_status = exports.with_load_status(
        checkpoint(exports.parse_lines(lines)),
        session_table.read() if session_table.exists() else None,
    )
    sessions = loading.cluster_by_date(
        lines_with_status.filter("status = 'loaded'").selectExpr(
            *SESSION_SCHEMA.names, "line_id"
        )
    )
    rejects = lines_with_status.filter("status <> 'loaded'").selectExpr(
        "line_id", "status", *exports.LINE_SUMMARY_COLUMNS, "received_at", "payload"
    )
    run_concurrently(
        spark,
        [lambda: session_table.append(sessions), lambda: reject_table.append(rejects)],
    )
    link_inputs(spark, job_dir, data_dir)
    accepted = session_table.read().withColumn("status", lit("loaded"))
    return accepted.selectExpr(
        "line_id", "status", *exports.LINE_SUMMARY_COLUMNS
    ).unionByName(reject_table.read().drop("received_at", "payload"))


def merge_session_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Upsert corrected and late visits into a stored copy of the sessions, and return daily totals.

    The table `web_sessions` tracks the input files and deliveries it has ingested, so a rerun
    writes only new ones. Updates without a visit key are quarantined in `keyless_updates`.
    """
    job_dir = resolve_output_dir(spark, "merge_session_updates", output_dir)
    table = combine_sessions(spark, data_dir, job_dir, {}, deliveries_per_batch)
    return updates.compute_daily_totals(table.read(*updates.SESSION_MEASURES))


def _filter_new_lines(table: Table, lines: DataFrame) -> DataFrame:
    if not table.exists():
        return lines
    existing_df = table.read()
    if "line_id" not in existing_df.columns:
        raise ValueError(
            f"{table.path} was written by another job; choose another output folder"
        )
    return lines.join(existing_df, "line_id", "left_anti")
