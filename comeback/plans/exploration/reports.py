"""Exact reports on the session table."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.visits import VISIT_KEY
from comeback.operators import conversion, journeys, labels, products
from comeback.sources.sessions import read_sessions
from comeback.sources.tables import Table
from comeback.sources.workspace import resolve_output_dir


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all visitors who made at least one purchase."""
    return conversion.overall_conversion(read_sessions(spark, data_dir))


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by month, channel and device, including all subtotals."""
    return conversion.segment_conversion(read_sessions(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-visit checkout funnel drop-off and later purchases by device."""
    return conversion.first_visit_funnel(read_sessions(spark, data_dir))


def return_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors with and without a purchase on a return visit."""
    return labels.label_counts(
        labels.compute_visitor_labels(read_sessions(spark, data_dir))
    )


def return_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return-buyer rate and odds across all visitors."""
    return labels.label_rate(
        labels.compute_visitor_labels(read_sessions(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the top products by revenue, with their units sold."""
    return products.best_sellers(read_sessions(spark, data_dir), count)


def top_products_by_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each country's top products by revenue, with their revenue share."""
    return products.best_sellers_by_country(read_sessions(spark, data_dir), count)


def browsed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that visitors browse on a first visit and buy only on a return visit."""
    return products.deferred_purchases(
        read_sessions(spark, data_dir, ["v2productname"])
    )


def unnest_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten sessions into the `hit_lines` table, with one row per hit."""
    sessions = read_sessions(spark, data_dir, ["productquantity"])
    hits_df = products.explode_hits(sessions, *VISIT_KEY, "date").selectExpr(
        "* EXCEPT (product)", "coalesce(array_size(product), 0L) AS n_products"
    )
    output_path = resolve_output_dir(spark, "unnest_hits", output_dir)
    return Table(spark, f"{output_path}/hit_lines").replace(hits_df)


def unnest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten sessions into the `product_lines` table, with one row per product in each hit."""
    products_df = products.explode_products(read_sessions(spark, data_dir))
    output_path = resolve_output_dir(spark, "unnest_products", output_dir)
    return Table(spark, f"{output_path}/product_lines").replace(products_df)


def top_engaged_sessions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the longest first visits and whether each visitor made a return purchase."""
    return journeys.longest_first_visits(read_sessions(spark, data_dir), count)


def days_to_return_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days and visits until a visitor makes a return purchase."""
    return journeys.deliberation_days(read_sessions(spark, data_dir))


def first_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning visitors and buyers in later months for each monthly first-visit cohort."""
    return journeys.monthly_cohorts(read_sessions(spark, data_dir))


def revenue_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute return-purchase revenue to the first-touch channel, alongside the converting channel."""
    return journeys.first_channel_revenue(
        read_sessions(spark, data_dir, ["localproductrevenue"])
    )
