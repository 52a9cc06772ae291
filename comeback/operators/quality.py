"""Data quality checks for issues in the session table that would distort labels and features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions.dates import parse_day
from comeback.functions.visits import (
    ACTIONS,
    HAS_VISIT_KEY,
    HIT_COUNT,
    VISIT_KEY,
    parse_action_code,
)
from comeback.operators.features import SESSION_ID, session_id_sql

# Row-level checks, mapping each check name to its failure condition.
ROW_CHECKS = {
    "null_visitor": "fullvisitorid IS NULL",
    "null_visit": "visitid IS NULL",
    "bad_date": f"{parse_day('date')} IS NULL",
    "null_totals": "totals IS NULL",
    "odd_newvisits": "totals.newvisits <> 1",
    "odd_transactions": "totals.transactions < 1",
    "no_hits": f"{HIT_COUNT} = 0",
    "bad_action": f"exists({ACTIONS}, action -> {parse_action_code('action')} IS NULL)",
}


def count_check_failures(sessions: DataFrame) -> DataFrame:
    """Return one row per check with the total and failed session counts."""
    failure_flags = sessions.selectExpr(
        *(f"{condition} AS {name}" for name, condition in ROW_CHECKS.items())
    )
    failure_counts = failure_flags.selectExpr(
        "count(*) AS n_rows", *(f"count_if({name}) AS {name}" for name in ROW_CHECKS)
    )
    duplicate_count = (
        _count_rows_per_visit(sessions)
        .filter("n_rows > 1")
        .selectExpr("coalesce(sum(n_rows), 0)")
    )
    return (
        failure_counts.withColumn("repeated_key", duplicate_count.scalar())
        .unpivot("n_rows", [*ROW_CHECKS, "repeated_key"], "check_name", "n_failed")
        .select("check_name", "n_rows", "n_failed")
    )


def find_id_collisions(sessions: DataFrame) -> DataFrame:
    """Find distinct visits whose IDs collide when concatenated without a separator.

    A concatenated ID has at most one split point per character, so window partitions stay small.
    """
    concatenated_id = session_id_sql(separator="''")
    return (
        _count_rows_per_visit(sessions)
        .withColumn(SESSION_ID, expr(concatenated_id))
        .withColumn("n_visits", expr(f"count(*) OVER (PARTITION BY {SESSION_ID})"))
        .filter("n_visits > 1")
        .select(SESSION_ID, *VISIT_KEY, "n_visits", "n_rows")
    )


def _count_rows_per_visit(sessions: DataFrame) -> DataFrame:
    return (
        sessions.filter(HAS_VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(expr("count(*) AS n_rows"))
    )
