"""Transformation of flat visit, hit and product logs into nested sessions."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, first

from comeback.functions.visits import (
    ACTIONS,
    HIT_COUNT,
    HIT_KEY,
    PRODUCT_ENTRIES,
    REVENUE_MICROS,
    VISIT_KEY,
)
from comeback.sources.schemas import PRODUCT_FIELDS, SESSION_SCHEMA, TOTALS_FIELDS
from comeback.sources.workspace import checkpoint


class NestedLogs(NamedTuple):
    """Nested sessions and the orphan log rows that have no parent visit or hit."""

    sessions: DataFrame
    orphan_hits: DataFrame
    orphan_products: DataFrame


def nest_logs(
    visit_log: DataFrame, hit_log: DataFrame, product_log: DataFrame
) -> NestedLogs:
    """Build one session per logged visit, with its hits and their products in order.

    One shuffle deduplicates the three logs and a second partitions them by visit key. Orphans are
    never collected together, so arrays only grow as large as those in the stored sessions.
    """
    logs = {"visit": visit_log, "hit": hit_log, "line": product_log}
    keyed_logs = (
        log.selectExpr(
            *(key for key in HIT_KEY if key in log.columns), f"struct(*) AS {log_type}"
        )
        for log_type, log in logs.items()
    )
    has_visit = f"count(visit) OVER (PARTITION BY {', '.join(VISIT_KEY)}) > 0"
    has_hit = f"count(hit) OVER (PARTITION BY {', '.join(HIT_KEY)}) > 0"
    orphan_expr = f"IF({has_visit} AND (line IS NULL OR {has_hit}), NULL, struct(hit, line)) AS orphan"
    product_struct = f"struct({', '.join(f'line.{name}' for name in PRODUCT_FIELDS)})"
    hit_struct = "struct(struct(hit.action_type) AS ecommerceaction, items AS product)"
    # Grouping by `orphan` puts each orphan row in its own group.
    nested = checkpoint(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), keyed_logs)
        .distinct()
        .repartition(*VISIT_KEY)
        .selectExpr("*", orphan_expr)
        .groupBy(*HIT_KEY, "orphan")
        .agg(
            *map(_first_non_null, ("visit", "hit")),
            _collect_ordered_list("line.linenumber", product_struct),
        )
        .groupBy(*VISIT_KEY, "orphan")
        .agg(
            _first_non_null("visit"), _collect_ordered_list("hit.hitnumber", hit_struct)
        )
    )
    sessions = (
        nested.filter("orphan IS NULL")
        .selectExpr(
            "visit.*",
            f"struct({', '.join(f'visit.{name}' for name in TOTALS_FIELDS)}) AS totals",
            "struct(visit.source, visit.medium) AS trafficsource",
            "struct(visit.devicecategory) AS device",
            "struct(visit.country) AS geonetwork",
            "items AS hits",
        )
        .selectExpr(*SESSION_SCHEMA.names)
    )
    orphan_fields = ("orphan.hit", "orphan.line")
    orphans = (
        nested.filter(f"{field} IS NOT NULL").select(f"{field}.*")
        for field in orphan_fields
    )
    return NestedLogs(sessions, *orphans)


def cluster_by_date(sessions: DataFrame) -> DataFrame:
    """Rebalance and sort sessions by `date` for evenly sized files and effective data skipping."""
    return sessions.hint("rebalance", "date").sortWithinPartitions("date")


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return one flat summary row per session to reconcile a load against its source."""
    return sessions.withColumn("entries", expr(PRODUCT_ENTRIES)).selectExpr(
        *VISIT_KEY,
        "date",
        "totals.pageviews",
        f"{HIT_COUNT} AS n_hits",
        "coalesce(array_size(entries), 0L) AS n_products",
        f"coalesce(array_join({ACTIONS}, '>', '?'), '') AS action_path",
        "get(entries, 0).v2productname AS first_product",
        f"{REVENUE_MICROS} AS revenue_micros",
    )


def _first_non_null(name: str) -> Column:
    return first(name, ignorenulls=True).alias(name)


def _collect_ordered_list(position: str, item_expr: str) -> Column:
    """Collect `item_expr` into an `items` array sorted by `position`, skipping null positions."""
    indexed_items = f"collect_list(struct({position}, {item_expr} AS item)) FILTER (WHERE {position} IS NOT NULL)"
    return expr(f"sort_array({indexed_items}).item AS items")
