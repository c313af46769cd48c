"""Level-of-detail views over the enriched fact: EXCLUDE and INCLUDE reports.

EXCLUDE reports show, on every row of a fine view, a figure computed from the
base rows at a coarser grain.  INCLUDE reports compute a figure at a finer
grain and average it up to the view, each inner group weighted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import mean, mean_money, ratio
from ledgerline.functions.text import standardize_name
from ledgerline.operators.lod import exclude, include
from ledgerline.plans.inputs import enriched_fact, summed_by_customer
from ledgerline.sources.tables import read_table


def _rev():
    return F.sum("total_amount")


def _prof():
    return F.sum("profit")


def _orders():
    return F.count(F.lit(1))


def _customers():
    return F.count_distinct("customer_id")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("sale_date").isNotNull()).withColumns(
        {
            "year": F.year("sale_date"),
            "quarter": F.quarter("sale_date"),
            "month": F.month("sale_date"),
        }
    )


def customer_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and customer: the state's revenue, mean sale and orders across all its customers."""
    fact = enriched_fact(spark, folder)
    return exclude(
        fact,
        ["state", "customer_id"],
        ["customer_id"],
        {
            "state_revenue": _rev(),
            "state_avg_order": mean_money("total_amount"),
            "state_orders": _orders(),
        },
    )


def product_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and product: the category's revenue, mean quantity and profit."""
    fact = enriched_fact(spark, folder)
    return exclude(
        fact,
        ["category", "product_id"],
        ["product_id"],
        {
            "category_revenue": _rev(),
            "category_avg_quantity": mean("quantity"),
            "category_profit": _prof(),
        },
    )


def date_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and sale timestamp: the category's revenue across all dates."""
    fact = enriched_fact(spark, folder)
    return exclude(fact, ["category", "sale_date"], ["sale_date"], {"category_revenue": _rev()})


def month_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month: the year's order count across all its months."""
    fact = _dated(enriched_fact(spark, folder))
    return exclude(fact, ["year", "month"], ["month"], {"year_orders": _orders()})


def quarter_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and quarter: the year's mean sale amount across all its quarters."""
    fact = _dated(enriched_fact(spark, folder))
    return exclude(
        fact, ["year", "quarter"], ["quarter"], {"year_avg_amount": mean_money("total_amount")}
    )


def state_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and state: the country's revenue across all its states."""
    fact = enriched_fact(spark, folder)
    return exclude(fact, ["country", "state"], ["state"], {"country_revenue": _rev()})


def city_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and city: distinct customers of the state across all its cities."""
    fact = enriched_fact(spark, folder)
    return exclude(fact, ["state", "city"], ["city"], {"state_customers": _customers()})


def country_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and country: the category's profit across all countries."""
    fact = enriched_fact(spark, folder)
    return exclude(fact, ["category", "country"], ["country"], {"category_profit": _prof()})


def state_include_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: the mean over its categories of revenue per customer and of mean
    selling price, and the mean over its payment methods of profit per customer."""
    fact = enriched_fact(spark, folder)
    by_category = include(
        fact,
        ["state"],
        ["category"],
        {
            "revenue_per_customer_by_category": ratio(_rev(), _customers()),
            "avg_price_by_category": mean_money("unit_price"),
        },
    )
    by_payment = include(
        fact,
        ["state"],
        ["payment_method"],
        {"profit_per_customer_by_payment": ratio(_prof(), _customers())},
    )
    joined = by_category.join(by_payment, by_category["state"].eqNullSafe(by_payment["state"]))
    return joined.select(
        by_category["state"],
        "revenue_per_customer_by_category",
        "profit_per_customer_by_payment",
        "avg_price_by_category",
    )


def category_include_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: the mean over its products of mean order value, and the mean
    over months of the year (1-12, years pooled) of units sold."""
    fact = enriched_fact(spark, folder)
    by_product = include(
        fact, ["category"], ["product_id"], {"avg_order_by_product": mean_money("total_amount")}
    )
    by_month = include(
        fact.withColumn("_month", F.month("sale_date")),
        ["category"],
        ["_month"],
        {"units_by_month_of_year": F.sum("quantity")},
    )
    joined = by_product.join(by_month, by_product["category"].eqNullSafe(by_month["category"]))
    return joined.select(by_product["category"], "avg_order_by_product", "units_by_month_of_year")


def country_include_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: the mean over its states of orders per customer."""
    fact = enriched_fact(spark, folder)
    return include(
        fact, ["country"], ["state"], {"orders_per_customer_by_state": ratio(_orders(), _customers())}
    )


def segment_include_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: the mean over customer segments of the segment's revenue.

    Segments come from the marketing list, stripped and title-cased.  Customers without
    one are a segment of their own.
    """
    segments = read_table(spark, folder, "customer_segments").select(
        "customer_id", standardize_name("customer_segment").alias("customer_segment")
    )
    revenue = summed_by_customer(spark, folder, {"total_amount": _rev()}, also=["product_id"])
    rows = revenue.join(segments, "customer_id", "left")
    return include(rows, ["product_id"], ["customer_segment"], {"segment_revenue_mean": _rev()})


def daily_category_include(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day: the mean over categories of each category's revenue that day."""
    fact = enriched_fact(spark, folder).where(F.col("sale_date").isNotNull())
    return include(
        fact.withColumn("day", F.to_date("sale_date")),
        ["day"],
        ["category"],
        {"category_revenue_mean": _rev()},
    )


def monthly_status_include(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month: the mean over raw status values of the status's orders."""
    fact = _dated(enriched_fact(spark, folder))
    return include(fact, ["year", "month"], ["status"], {"status_orders_mean": _orders()})


def quarterly_state_include(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and quarter: the mean over states of each state's profit."""
    fact = _dated(enriched_fact(spark, folder))
    return include(fact, ["year", "quarter"], ["state"], {"state_profit_mean": _prof()})
