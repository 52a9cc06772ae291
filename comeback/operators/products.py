"""Hit-level and product-level reports on sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from comeback.functions import exprs
from comeback.functions.visits import (
    COUNTRY,
    FIRST_VISIT,
    HAS_VISITOR,
    PRODUCT_KEY,
    RETURN_VISIT,
    VISIT_KEY,
    VISITOR_ID,
)
from comeback.sources.workspace import checkpoint

MICROS_PER_UNIT = 1_000_000

_IS_BROWSE_ACTION = "action_type IN ('1', '2', '3', '4', '5')"
_IS_PURCHASE_ACTION = "action_type = '6'"


def explode_hits(sessions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per hit with the passthrough columns, 1-based position, action and products."""
    return sessions.selectExpr(
        *passthrough_cols, "posexplode(hits) AS (hit_index, hit)"
    ).selectExpr(
        *passthrough_cols,
        "hit_index + 1L AS hit_position",
        "hit.ecommerceaction.action_type",
        "hit.product",
    )


def explode_products(sessions: DataFrame) -> DataFrame:
    """Return one row per product entry with its session, action, and hit and product positions."""
    session_cols = [*VISIT_KEY, "date"]
    entries = explode_hits(sessions, *session_cols).selectExpr(
        "*", "posexplode(product) AS (index, entry)"
    )
    return entries.selectExpr(
        *session_cols,
        "hit_position",
        "index + 1L AS product_position",
        "action_type",
        "entry.*",
    )


def best_sellers(sessions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top products by revenue, summed as exact decimals and rounded to cents."""
    revenue_micros_expr = "sum(CAST(localproductrevenue AS DECIMAL(19, 0)))"
    return (
        sessions.selectExpr("explode(hits.product) AS product")
        .selectExpr("inline(product)")
        .groupBy(*PRODUCT_KEY)
        .agg(
            *exprs(
                "sum(productquantity) AS units_sold",
                f"CAST(round({revenue_micros_expr} / {MICROS_PER_UNIT}, 2) AS DOUBLE) AS revenue",
            )
        )
        .orderBy(desc_nulls_last("revenue"), *map(asc_nulls_last, PRODUCT_KEY))
        .limit(count)
    )


def best_sellers_by_country(sessions: DataFrame, count: int = 5) -> DataFrame:
    """Return each country's top products by revenue, with their share of the country's revenue."""
    product_sales = checkpoint(
        sessions.selectExpr(f"{COUNTRY} AS country", "explode(hits.product) AS product")
        .selectExpr("country", "inline(product)")
        .filter("productquantity IS NOT NULL OR localproductrevenue IS NOT NULL")
        .groupBy("country", *PRODUCT_KEY)
        .agg(
            *exprs(
                "sum(productquantity) AS units_sold",
                "sum(localproductrevenue) AS revenue_micros",
            )
        )
        .filter("revenue_micros > 0")
    )
    # Compute totals outside the window so each task can apply the top-N limit before the shuffle.
    country_totals = product_sales.groupBy("country").agg(
        expr("sum(CAST(revenue_micros AS DOUBLE)) AS total")
    )
    revenue_window = Window.partitionBy("country").orderBy(
        desc("revenue_micros"), *map(asc_nulls_last, PRODUCT_KEY)
    )
    return (
        product_sales.withColumn("place", row_number().over(revenue_window))
        .filter(col("place") <= count)
        .join(country_totals, "country")
        .selectExpr(
            "country",
            "CAST(place AS BIGINT) AS place",
            *PRODUCT_KEY,
            "units_sold",
            "revenue_micros",
            "revenue_micros / total AS revenue_share",
        )
    )


def deferred_purchases(sessions: DataFrame) -> DataFrame:
    """Count, per product, visitors who only browsed it on a first visit and how many bought it later."""
    visits = sessions.filter(
        f"{HAS_VISITOR} AND ({FIRST_VISIT} OR {RETURN_VISIT})"
    ).selectExpr(VISITOR_ID, f"{RETURN_VISIT} AS returned", "hits")
    visitor_product_flags = (
        explode_hits(visits, VISITOR_ID, "returned")
        .filter(f"{_IS_PURCHASE_ACTION} OR ({_IS_BROWSE_ACTION} AND NOT returned)")
        .selectExpr("*", "explode(product.v2productname) AS v2productname")
        .filter("v2productname IS NOT NULL")
        .groupBy(VISITOR_ID, "v2productname")
        .agg(
            *exprs(
                f"bool_or({_IS_BROWSE_ACTION}) AS browsed",
                f"bool_or({_IS_PURCHASE_ACTION} AND NOT returned) AS bought_at_once",
                f"bool_or({_IS_PURCHASE_ACTION} AND returned) AS bought_later",
            )
        )
    )
    return (
        visitor_product_flags.filter("browsed AND NOT bought_at_once")
        .groupBy("v2productname")
        .agg(
            *exprs("count(*) AS n_browsers", "count_if(bought_later) AS n_bought_later")
        )
        .selectExpr("*", "n_bought_later / n_browsers AS rate")
    )
