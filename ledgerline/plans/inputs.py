"""The merged and consolidated inputs that the query plans share."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.clean import clean_customers, clean_products
from ledgerline.operators.enrich import Consolidated, enrich, profit
from ledgerline.operators.merge import merge_sources
from ledgerline.schemas import SALE_COLUMNS
from ledgerline.sources.tables import read_table


def merged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """customers_a plus the customers_b keys it lacks, raw values, one row per key."""
    return merge_sources(
        [read_table(spark, folder, "customers_a"), read_table(spark, folder, "customers_b")],
        "customer_id",
    )


def merged_products(spark: SparkSession, folder: str) -> DataFrame:
    """products_a plus the products_b keys it lacks, raw values, one row per key."""
    return merge_sources(
        [read_table(spark, folder, "products_a"), read_table(spark, folder, "products_b")],
        "product_id",
    )


def merged_sales(
    spark: SparkSession,
    folder: str,
    primary: DataFrame | None = None,
    rows: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """purchases_a (or a refreshed replacement) plus the purchases_b sales it lacks,
    the nine shared columns, raw values, one row per sale_id; only those that ``rows`` keeps."""
    first = primary if primary is not None else read_table(spark, folder, "purchases_a")
    return merge_sources(
        [first.select(*SALE_COLUMNS), read_table(spark, folder, "purchases_b")],
        "sale_id",
        columns=SALE_COLUMNS,
        rows=rows,
    )


def completed(df: DataFrame) -> DataFrame:
    """Sales whose status is exactly ``Completed`` (other case, spaces or null do not count)."""
    return df.where(F.col("status") == F.lit("Completed"))


def consolidated(
    spark: SparkSession, folder: str, sales_primary: DataFrame | None = None
) -> Consolidated:
    """Merge both systems, clean the dimensions and build the enriched fact."""
    customers = clean_customers(merged_customers(spark, folder))
    products = clean_products(merged_products(spark, folder))
    sales = merged_sales(spark, folder, sales_primary)
    return Consolidated(enrich(sales, customers, products), customers, products, sales)


def summed_by_customer(
    spark: SparkSession, folder: str, measures: Mapping[str, Column], also: Sequence[str] = ()
) -> DataFrame:
    """Measures of the enriched fact per ``customer_id`` (and the columns of ``also``).

    The sales are summed before they meet the customers, which only decide who is known.  So
    an account with a large share of all sales is one row per task when it is shuffled."""
    products = merged_products(spark, folder).where(F.col("product_name").isNotNull()).select("product_id", "cost")
    sales = merged_sales(spark, folder).join(products, "product_id").withColumn("profit", profit())
    summed = sales.groupBy("customer_id", *also).agg(*[m.alias(name) for name, m in measures.items()])
    known = merged_customers(spark, folder).where(F.col("customer_name").isNotNull()).select("customer_id")
    return summed.join(known, "customer_id", "left_semi")


def enriched_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched fact of all statuses: the input of every KPI and LOD report."""
    return consolidated(spark, folder).fact
