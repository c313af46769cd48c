"""The complete scheduled run: check, consolidate, check again and publish all reports.

All tables of a run lie in one version folder and are committed together, after their
totals were read back from the files.  So readers see either all new tables or all old ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerline.plans import reports
from ledgerline.plans.checks import check_tables
from ledgerline.plans.consolidation import write_consolidation
from ledgerline.plans.inputs import merged_customers, merged_products, merged_sales
from ledgerline.session import run_folder
from ledgerline.sources.tables import Source, read_table
from ledgerline.sources.versions import commit, latest_committed, new_version_path, staged, write_table

log = logging.getLogger(__name__)

REPORTS = {
    "sales_detail": reports.sales_detail,
    "monthly_trend": reports.monthly_trend,
    "customer_ranking": reports.customer_ranking,
    "product_performance": reports.product_performance,
    "running_totals": reports.running_totals,
    "cohort_activity": reports.cohort_activity,
    "executive_summary": reports.executive_summary,
}

# Folder of each published table and the revenue column behind its control total.
PUBLISHED = {
    "enriched_sales": ("sales_enriched", "total_amount"),
    "customers": ("customers", None),
    "products": ("products", None),
    "sales_detail": ("sales_detail", "total_amount"),
    "monthly_trend": ("monthly_trend", "monthly_revenue"),
    "customer_ranking": ("customer_ranking", "total_spent"),
    "product_performance": ("product_performance", "total_revenue"),
    "running_totals": ("running_totals", "total_amount"),
    "cohort_activity": ("cohort_activity", "cohort_revenue"),
    "executive_summary": ("executive_summary", "total_revenue"),
}

TOTALS_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("control_total", DecimalType(30, 2)),
    ]
)


def merged_once(spark: SparkSession, folder: Source) -> Source:
    """Both systems merged and staged, as the tables of a primary system beside an empty
    secondary one, so that every report reads merged rows instead of merging again."""
    merged = {
        "customers": merged_customers(spark, folder),
        "products": merged_products(spark, folder),
        "purchases": merged_sales(spark, folder),
    }
    tables = {}
    for name, rows in merged.items():
        tables[f"{name}_a"] = staged(rows)
        # A limit of 0 is known to be empty when a report is planned, so nothing is merged again.
        tables[f"{name}_b"] = tables[f"{name}_a"].limit(0)
    return tables


def published(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The current tables under ``output``, all from the same run; none before the first one."""
    version = latest_committed(spark, output)
    if version is None:
        return {}
    return {name: spark.read.parquet(f"{version}/{path}") for name, (path, _) in PUBLISHED.items()}


def publish(spark: SparkSession, folder: Source, output: str) -> DataFrame:
    """Publish the enriched fact, both dimensions and the seven reports under ``output``.

    Returns the rows and the revenue of each table as written.  Failed checks are logged and
    do not stop the run; a failed read or write does, and leaves the last run's tables current."""
    for system in "ab":
        log.info("checks of source system %s", system)
        check_tables(*[read_table(spark, folder, f"{t}_{system}") for t in ("customers", "products", "purchases")])
    merged = merged_once(spark, folder)
    version = new_version_path(output)
    run = write_consolidation(spark, merged, version)
    log.info("checks of the consolidated tables")
    check_tables(*map(spark.read.parquet, (run.customers_path, run.products_path, run.fact_path)))
    for name, report in REPORTS.items():
        write_table(report(spark, merged), f"{version}/{PUBLISHED[name][0]}")

    totals = None
    for name, (path, revenue) in PUBLISHED.items():
        total = F.sum(revenue) if revenue else F.lit(None)
        row = spark.read.parquet(f"{version}/{path}").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            total.cast("decimal(30,2)").alias("control_total"),
        )
        totals = row if totals is None else totals.union(row)
    rows = totals.collect()  # one per table
    commit(spark, version)
    return spark.createDataFrame(rows, TOTALS_SCHEMA)


def publish_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run :func:`publish` on the tables of ``folder``."""
    return publish(spark, folder, output or run_folder(spark, "publish_reports"))
