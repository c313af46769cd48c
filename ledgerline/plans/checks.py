"""Data-quality reports over the source tables of both systems."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.totals import with_totals
from ledgerline.plans.inputs import merged_customers, merged_products, merged_sales
from ledgerline.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_TABLES = [
    "customers_a",
    "customers_b",
    "products_a",
    "products_b",
    "purchases_a",
    "purchases_b",
    "sale_changes",
]

# Allowed inclusive ranges of the numeric source columns.
VALID_RANGES = {
    "products_a": [("price", 10, 1000), ("cost", 5, 500), ("stock_quantity", 0, 500)],
    "products_b": [("price", 10, 1000), ("cost", 5, 500), ("stock_quantity", 0, 500)],
    "purchases_a": [("quantity", 1, 10)],
    "purchases_b": [("quantity", 1, 10)],
    "sale_changes": [("quantity", 1, 10)],
}


def _key_of(table: str) -> str:
    if table.startswith("customers"):
        return "customer_id"
    if table.startswith("products"):
        return "product_id"
    return "sale_id"


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in every column of every source table; a column passes with none."""
    return quality.union_all(
        [quality.null_counts(read_table(spark, folder, t), t) for t in SOURCE_TABLES]
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary keys per source table: rows involved and surplus rows."""
    return quality.union_all(
        [quality.duplicate_keys(read_table(spark, folder, t), t, _key_of(t)) for t in SOURCE_TABLES]
    )


SCHEMA_PAIRS = [
    ("customers_a", "customers_b"),
    ("products_a", "products_b"),
    ("purchases_a", "purchases_b"),
    ("purchases_a", "sale_changes"),
]


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Columns present in only one table of each pair that should share a schema.

    Compares the schemas stored in the files, not the declared ones."""
    frames = []
    for left, right in SCHEMA_PAIRS:
        l_df = spark.read.parquet(f"{folder.rstrip('/')}/{left}.parquet")
        r_df = spark.read.parquet(f"{folder.rstrip('/')}/{right}.parquet")
        frames.append(quality.schema_diff(spark, l_df, r_df, left, right))
    return quality.union_all(frames)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sales whose customer or product has no row in the merged dimensions."""
    sales = merged_sales(spark, folder)
    return quality.orphan_keys(
        sales, merged_customers(spark, folder), "customer_id", "customer_id", "customer_id"
    ).unionByName(
        quality.orphan_keys(
            sales, merged_products(spark, folder), "product_id", "product_id", "product_id"
        )
    )


def join_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows lost or multiplied when purchases_a is left-joined to customers_b."""
    sales = read_table(spark, folder, "purchases_a")
    customers = read_table(spark, folder, "customers_b")
    joined = quality.left_join_row_count(sales, customers, "customer_id")
    before = sales.agg(F.count(F.lit(1)).alias("original_rows"))
    change = F.col("joined_rows") - F.col("original_rows")
    return with_totals(before, joined).select(
        "original_rows",
        "joined_rows",
        change.alias("row_change"),
        F.when(change > 0, "extra").when(change < 0, "lost").otherwise("intact").alias("outcome"),
    )


def column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Percent null and percent distinct of every column of every source table."""
    return quality.union_all(
        [quality.column_quality(read_table(spark, folder, t), t) for t in SOURCE_TABLES]
    )


def table_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null cells of each source table."""
    return quality.union_all(
        [quality.table_completeness(read_table(spark, folder, t), t) for t in SOURCE_TABLES]
    )


def range_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows whose numeric value lies in its allowed range; null is invalid."""
    frames = []
    for table, checks in VALID_RANGES.items():
        df = read_table(spark, folder, table)
        frames += [quality.range_validity(df, table, c, lo, hi) for c, lo, hi in checks]
    return quality.union_all(frames)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of purchases_a and customers_a on customer_id, as counts of
    matched, sales-only and customer-only rows."""
    return quality.join_coverage(
        read_table(spark, folder, "purchases_a").select("customer_id"),
        read_table(spark, folder, "customers_a").select("customer_id"),
        "customer_id",
    )


def validate_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The eight checks on the primary system's tables and one overall verdict."""
    return check_tables(*[read_table(spark, folder, t) for t in ("customers_a", "products_a", "purchases_a")])


def check_tables(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Null, duplicate and key checks on three related tables and one overall verdict.

    Every check runs (they are one union, evaluated by one action) and each
    failed check is logged with its detail."""
    tables = {
        "customers": (customers, "customer_id"),
        "products": (products, "product_id"),
        "sales": (sales, "sale_id"),
    }
    rows = []
    for name, (df, _) in tables.items():
        rows.append(
            quality.check_rows(
                "null_values", name, "all_columns", df.agg(quality.null_cells(df).alias("observed"))
            )
        )
    for name, (df, key) in tables.items():
        dup = quality.duplicate_keys(df, name, key).select(F.col("duplicate_rows").alias("observed"))
        rows.append(quality.check_rows("duplicates", name, key, dup))
    for fk, parent in (("customer_id", "customers"), ("product_id", "products")):
        parent_df, pk = tables[parent]
        rows.append(
            quality.check_rows(
                "key_integrity", "sales", fk, quality.orphan_key_count(sales, parent_df, fk, pk)
            )
        )
    report = quality.verdict(quality.union_all(rows))
    return sales.sparkSession.createDataFrame(log_failed_checks(report), report.schema)


def log_failed_checks(report: DataFrame) -> list:
    """Collect the (bounded, nine-row) report and log each failed check."""
    rows = report.collect()
    for row in rows:
        if not row["passed"]:
            log.error(
                "check %s failed on %s.%s: observed %s",
                row["check"],
                row["table_name"],
                row["subject"],
                row["observed"],
            )
    return rows
