"""Visitor journey metrics, from the first visit to a later purchase.

Kiosk and bot ids can heavily skew the data. To avoid sorting or collecting all of a visitor's
sessions in one task, every step either pre-aggregates them or partitions them by time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr, row_number

from comeback.functions import exprs
from comeback.functions.dates import SECONDS_PER_DAY, floor_div, parse_day
from comeback.functions.visits import (
    FIRST_VISIT,
    HAS_VISITOR,
    HAS_VISITOR_AND_TIME,
    LABEL,
    PURCHASE,
    RETURN_PURCHASE,
    RETURN_VISIT,
    REVENUE_MICROS,
    TIME_ON_SITE,
    VISIT_KEY,
    VISITOR_ID,
)
from comeback.operators.features import BASIC_FEATURES, feature_exprs
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.operators.labels import return_purchase_times, with_label
from comeback.sources.workspace import checkpoint

_SECONDS_PER_HOUR = 3_600


def longest_first_visits(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top distinct first visits by time on site, with their rank and label."""
    visits = sessions.filter(f"{FIRST_VISIT} AND {HAS_VISITOR}").selectExpr(
        *VISIT_KEY, *feature_exprs(BASIC_FEATURES)
    )
    # A top-N visit must have one of the top N distinct durations, so deduplicate only those rows.
    top_durations = (
        visits.select("time_on_site")
        .distinct()
        .orderBy(desc("time_on_site"))
        .limit(top_n)
    )
    is_candidate = (
        F.col("time_on_site") >= top_durations.selectExpr("min(time_on_site)").scalar()
    )
    sort_cols = [desc("time_on_site"), VISITOR_ID, asc_nulls_last("visitid"), "bounces"]
    top_visits = checkpoint(
        visits.filter(is_candidate).distinct().orderBy(*sort_cols).limit(top_n)
    )
    visitor_sessions = sessions.join(
        broadcast(top_visits.select(VISITOR_ID)), VISITOR_ID, "left_semi"
    )
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("bigint").alias("place")
    return with_label(top_visits, visitor_sessions).select(
        rank, *VISIT_KEY, *BASIC_FEATURES, LABEL
    )


def deliberation_days(sessions: DataFrame) -> DataFrame:
    """Count buyers by whole days from first visit to first return purchase.

    Also reports the cumulative share of buyers and the mean number of intervening visits.
    """
    valid_sessions = sessions.filter(HAS_VISITOR_AND_TIME)
    starts = (
        valid_sessions.filter(FIRST_VISIT)
        .groupBy(VISITOR_ID)
        .agg(expr("min(visitstarttime) AS start"))
    )
    intervals = broadcast_if_small(
        lookup_join(return_purchase_times(sessions), starts, [VISITOR_ID], "inner")
        .filter("purchase_time >= start")
        .groupBy(VISITOR_ID, "start")
        .agg(expr("min(purchase_time) AS purchase"))
    )
    # Each buyer has exactly one row at their start time, so counting those rows counts the buyers.
    visit_times = (
        lookup_join(
            valid_sessions.select(VISITOR_ID, "visitstarttime"),
            intervals,
            [VISITOR_ID],
            "inner",
        )
        .filter(
            "visitstarttime = start OR (visitstarttime > start AND visitstarttime < purchase)"
        )
        .distinct()
    )
    counts_by_days = visit_times.groupBy(
        expr(f"(purchase - start) DIV {SECONDS_PER_DAY} AS n_days")
    ).agg(
        *exprs(
            "count_if(visitstarttime = start) AS n_visitors",
            "count_if(visitstarttime > start) AS visits_between",
        )
    )
    return counts_by_days.selectExpr(
        "n_days",
        "n_visitors",
        "sum(n_visitors) OVER (ORDER BY n_days) / sum(n_visitors) OVER () AS cumulative_share",
        "visits_between / n_visitors AS mean_visits_between",
    )


def monthly_cohorts(sessions: DataFrame) -> DataFrame:
    """Count returning visitors and buyers per first-visit cohort, for that and each later month."""
    visitor_months = (
        sessions.filter(f"{HAS_VISITOR} AND {parse_day('date')} IS NOT NULL")
        .groupBy(VISITOR_ID, expr("CAST(left(date, 6) AS BIGINT) AS month"))
        .agg(
            *exprs(
                f"bool_or({FIRST_VISIT}) AS arrived",
                f"bool_or({RETURN_VISIT}) AS returned",
                f"bool_or({RETURN_PURCHASE}) AS bought",
            )
        )
    )
    cohort_expr = (
        f"min(IF(arrived, month, NULL)) OVER (PARTITION BY {VISITOR_ID}) AS cohort"
    )
    return (
        visitor_months.selectExpr("*", cohort_expr)
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(
            *exprs(
                "count_if(month = cohort) AS n_new",
                "count_if(returned) AS n_returned",
                "count_if(bought) AS n_bought",
            )
        )
        .selectExpr("*", "sum(n_new) OVER (PARTITION BY cohort) AS cohort_size")
        .filter("n_returned > 0")
        .selectExpr(
            "lpad(CAST(cohort AS STRING), 6, '0') AS cohort",
            "12 * (month DIV 100 - cohort DIV 100) + month % 100 - cohort % 100 AS months_later",
            "cohort_size",
            "n_returned",
            "n_bought",
            "n_bought / cohort_size AS buy_rate",
        )
    )


def first_channel_revenue(sessions: DataFrame) -> DataFrame:
    """Aggregate return purchases and revenue by first-touch channel and purchase channel."""
    nulls_last_key = "visitstarttime IS NULL, visitstarttime, channelgrouping IS NULL, channelgrouping"
    first_channels = (
        sessions.filter(f"{HAS_VISITOR} AND {FIRST_VISIT}")
        .groupBy(VISITOR_ID)
        .agg(expr(f"min(struct({nulls_last_key})).channelgrouping AS first_channel"))
    )
    purchases = (
        sessions.filter(f"{HAS_VISITOR} AND {RETURN_PURCHASE}")
        .selectExpr(
            VISITOR_ID,
            "channelgrouping AS purchase_channel",
            f"{REVENUE_MICROS} AS revenue",
        )
        .groupBy(VISITOR_ID, "purchase_channel")
        .agg(*exprs("count(*) AS purchases", "sum(revenue) AS revenue"))
    )
    return (
        purchases.join(first_channels, VISITOR_ID)
        .groupBy("first_channel", "purchase_channel")
        .agg(
            *exprs(
                "count(*) AS n_buyers",
                "sum(purchases) AS n_purchases",
                "coalesce(sum(revenue), 0) AS revenue_micros",
            )
        )
    )


def visit_history(sessions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """For each visit, compute totals over the same visitor's strictly earlier visits.

    A visit's history consists of whole hours, read from hourly aggregates, and two partial hours:
    its own and the one in which the lookback window starts. Those two are exactly `lookback_days`
    apart, so bucketing by hour modulo the window length puts them in the same bucket (`lane`).
    This spreads each visitor's visits over hundreds of tasks.
    """
    lookback_seconds = lookback_days * SECONDS_PER_DAY
    n_buckets = lookback_seconds // _SECONDS_PER_HOUR
    visits = (
        sessions.filter(HAS_VISITOR_AND_TIME)
        .groupBy(VISITOR_ID, "visitstarttime")
        .agg(
            *exprs(
                f"max(IF({PURCHASE}, 1, 0)) AS purchases",
                f"max({TIME_ON_SITE}) AS seconds",
            )
        )
        .withColumn("hour", expr(floor_div("visitstarttime", _SECONDS_PER_HOUR)))
    )

    def bucket_sum_sql(column: str, min_offset: int) -> str:
        return _preceding_sum_sql(
            column, f"{VISITOR_ID}, lane", "visitstarttime", min_offset
        )

    def hour_sum_sql(column: str) -> str:
        return _preceding_sum_sql(
            column, f"{VISITOR_ID}, lane, hour", "visitstarttime", 1
        )

    bucket_window = f"PARTITION BY {VISITOR_ID}, lane ORDER BY visitstarttime"
    # Union each hour's totals into its bucket as an extra row to avoid a join.
    hourly_totals = _prior_hourly_totals(visits, n_buckets)
    hour_window = f"PARTITION BY {VISITOR_ID}, lane, hour ORDER BY visitstarttime"
    combined = visits.selectExpr("*", "1 AS n").unionByName(
        hourly_totals, allowMissingColumns=True
    )
    totals = combined.withColumn("lane", expr(f"pmod(hour, {n_buckets})")).selectExpr(
        VISITOR_ID,
        "visitstarttime",
        f"lag(visitstarttime) OVER ({bucket_window}) AS near_previous",
        f"{bucket_sum_sql('n', 1)} - {bucket_sum_sql('n', lookback_seconds + 1)} AS near_recent",
        f"{hour_sum_sql('n')} AS near_visits",
        f"{hour_sum_sql('purchases')} AS near_purchases",
        f"{hour_sum_sql('seconds')} AS near_seconds",
        *(
            f"first({col}) OVER ({hour_window}) AS {col}"
            for col in hourly_totals.drop(VISITOR_ID, "hour").columns
        ),
    )
    return totals.filter("visitstarttime IS NOT NULL").selectExpr(
        VISITOR_ID,
        "visitstarttime",
        "near_visits + far_visits AS prior_visits",
        "near_purchases + far_purchases AS prior_purchases",
        "near_seconds + far_seconds AS prior_time_on_site",
        f"near_recent + far_recent AS visits_{lookback_days}d",
        "visitstarttime - greatest(near_previous, far_previous) AS seconds_since_previous",
    )


def _prior_hourly_totals(visits: DataFrame, lookback_hours: int) -> DataFrame:
    """For each visitor and active hour, compute totals over that visitor's earlier hours."""

    def prior_sum_sql(column: str, min_offset: int = 1) -> str:
        return _preceding_sum_sql(column, VISITOR_ID, "hour", min_offset)

    hourly_totals = visits.groupBy(VISITOR_ID, "hour").agg(
        *exprs(
            "count(*) AS visits",
            "sum(purchases) AS purchases",
            "sum(seconds) AS seconds",
            "max(visitstarttime) AS last_start",
        )
    )
    return hourly_totals.selectExpr(
        VISITOR_ID,
        "hour",
        f"lag(last_start) OVER (PARTITION BY {VISITOR_ID} ORDER BY hour) AS far_previous",
        f"{prior_sum_sql('visits')} - {prior_sum_sql('visits', lookback_hours)} AS far_recent",
        f"{prior_sum_sql('visits')} AS far_visits",
        f"{prior_sum_sql('purchases')} AS far_purchases",
        f"{prior_sum_sql('seconds')} AS far_seconds",
    )


def _preceding_sum_sql(
    column: str, partition_by: str, order_by: str, min_offset: int
) -> str:
    """Return SQL that sums over rows whose `order_by` value is lower by at least `min_offset`.

    Spark evaluates an expanding window frame incrementally, but recomputes a sliding frame for
    every row. Trailing sums are therefore computed as the difference of two cumulative sums.
    """
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {min_offset} PRECEDING"
    return f"coalesce(sum({column}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame}), 0)"
