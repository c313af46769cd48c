"""The consolidation job and the reports around it.

:func:`run_consolidation` is the scheduled job: it reads both systems with
declared schemas, merges and cleans them, writes the enriched fact and the
clean dimensions as a new version, and logs the row counts of each stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerline.operators.clean import clean_customers as clean_customer_rows
from ledgerline.operators.clean import clean_products as clean_product_rows
from ledgerline.operators.enrich import (
    add_profit_and_margin,
    attach_dimensions,
    drop_unmatched,
    missing_customer,
    missing_product,
    unmatched_counts as unmatched_count_rows,
)
from ledgerline.operators.quality import union_all
from ledgerline.operators.totals import with_totals
from ledgerline.plans.inputs import merged_customers, merged_products, merged_sales
from ledgerline.schemas import CUSTOMERS, ENRICHED, ENRICHED_COLUMNS, PRODUCTS, SALES_STAMPED
from ledgerline.session import run_folder
from ledgerline.sources import csv as csv_io
from ledgerline.sources.tables import Source, read_table
from ledgerline.sources.versions import commit, new_version_path, write_table
from ledgerline.sources.warehouse import BatchResult, load_batch

log = logging.getLogger(__name__)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated customer dimension: primary source wins, defaults filled,
    names stripped and title-cased, emails lower-cased."""
    return clean_customer_rows(merged_customers(spark, folder))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated product dimension: primary source wins, categories
    defaulted, stripped and title-cased."""
    return clean_product_rows(merged_products(spark, folder))


def _attached(
    spark: SparkSession,
    folder: Source,
    sales_primary: DataFrame | None = None,
    rows: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    return attach_dimensions(
        merged_sales(spark, folder, sales_primary, rows),
        clean_customers(spark, folder),
        clean_products(spark, folder),
    )


def unmatched_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sales that find no customer name, no product name, or either."""
    return unmatched_count_rows(_attached(spark, folder))


STAGE_SCHEMA = StructType(
    [
        StructField("entity", StringType(), False),
        StructField("stage", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after extract, union, dedup and the final filter, per entity."""
    frames = []
    for entity, prefix, key in (
        ("customers", "customers", "customer_id"),
        ("products", "products", "product_id"),
        ("sales", "purchases", "sale_id"),
    ):
        a = read_table(spark, folder, f"{prefix}_a").select(key)
        b = read_table(spark, folder, f"{prefix}_b").select(key)
        both = a.unionByName(b)
        counts = with_totals(
            a.agg(F.count(F.lit(1)).alias("extract_a")),
            b.agg(F.count(F.lit(1)).alias("extract_b")),
        )
        counts = with_totals(
            counts,
            both.agg(
                F.count_distinct(key).alias("dedup"),
                F.count_if(F.col(key).isNull()).alias("_null_keys"),
            ),
        )
        counts = counts.withColumns(
            {
                "union": F.col("extract_a") + F.col("extract_b"),
                # Null keys are one group of their own.
                "dedup": F.col("dedup") + F.when(F.col("_null_keys") > 0, 1).otherwise(0),
            }
        )
        frames.append(
            counts.unpivot([], ["extract_a", "extract_b", "union", "dedup"], "stage", "row_count").select(
                F.lit(entity).alias("entity"), "stage", F.col("row_count").cast("long")
            )
        )
    final = consolidate_plan(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))
    frames.append(final.select(F.lit("sales").alias("entity"), F.lit("final").alias("stage"), "row_count"))
    return union_all(frames)


def consolidate_plan(
    spark: SparkSession,
    folder: Source,
    sales_primary: DataFrame | None = None,
    rows: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The enriched fact as a lazy plan: merge, clean, attach, drop unmatched, derive.

    ``rows`` filters the sales of both systems, before they are merged."""
    return add_profit_and_margin(drop_unmatched(_attached(spark, folder, sales_primary, rows)))


@dataclass(frozen=True)
class ConsolidationRun:
    fact_path: str
    customers_path: str
    products_path: str
    counts: dict


def run_consolidation(
    spark: SparkSession,
    folder: Source,
    output: str,
    sales_primary: DataFrame | None = None,
) -> ConsolidationRun:
    """Build and write the enriched fact and both clean dimensions as a new version
    under ``output``, logging the row counts of every stage.

    ``folder`` holds the source tables, as Parquet files or as DataFrames by name.  A failed
    read or write raises and leaves earlier versions as they were."""
    version = new_version_path(output)
    run = write_consolidation(spark, folder, version, sales_primary)
    commit(spark, version)
    return run


def write_consolidation(
    spark: SparkSession, folder: Source, version: str, sales_primary: DataFrame | None = None
) -> ConsolidationRun:
    """Write the consolidated tables into the folder ``version``, without committing it.

    Extract counts come from one job over the source files; every other count
    is observed while the outputs are written, so logging costs no extra pass."""
    sources = {
        ("customers", "a"): "customers_a",
        ("customers", "b"): "customers_b",
        ("products", "a"): "products_a",
        ("products", "b"): "products_b",
        ("sales", "a"): "purchases_a",
        ("sales", "b"): "purchases_b",
    }
    extract = union_all(
        [
            read_table(spark, folder, table).agg(
                F.lit(entity).alias("entity"), F.lit(f"extract_{side}").alias("stage"),
                F.count(F.lit(1)).alias("row_count"),
            )
            for (entity, side), table in sources.items()
        ]
    )
    stages = {(r["entity"], r["stage"]): r["row_count"] for r in extract.collect()}
    for entity in ("customers", "products", "sales"):
        stages[(entity, "union")] = stages[(entity, "extract_a")] + stages[(entity, "extract_b")]

    # The clean dimensions are written first and the fact joins the written
    # tables: each dimension is merged and cleaned once, and the join sees
    # their real sizes when it chooses between broadcast and sort-merge.
    customers_seen = Observation("customers")
    products_seen = Observation("products")
    customers_path = f"{version}/customers"
    products_path = f"{version}/products"
    customers = clean_customers(spark, folder).observe(customers_seen, F.count(F.lit(1)).alias("rows"))
    write_table(customers, customers_path)
    products = clean_products(spark, folder).observe(products_seen, F.count(F.lit(1)).alias("rows"))
    write_table(products, products_path)

    merged = Observation("merged_sales")
    unmatched = Observation("unmatched")
    final = Observation("final")
    sales = merged_sales(spark, folder, sales_primary).observe(
        merged, F.count(F.lit(1)).alias("rows")
    )
    attached = attach_dimensions(
        sales,
        spark.read.schema(CUSTOMERS).parquet(customers_path),
        spark.read.schema(PRODUCTS).parquet(products_path),
    ).observe(
        unmatched,
        F.count_if(missing_customer()).alias("sales_missing_customer"),
        F.count_if(missing_product()).alias("sales_missing_product"),
    )
    fact = add_profit_and_margin(drop_unmatched(attached)).observe(
        final, F.count(F.lit(1)).alias("rows")
    )
    fact_path = f"{version}/sales_enriched"
    write_table(fact, fact_path)

    stages[("customers", "dedup")] = customers_seen.get["rows"]
    stages[("products", "dedup")] = products_seen.get["rows"]
    stages[("sales", "dedup")] = merged.get["rows"]
    stages[("sales", "final")] = final.get["rows"]
    for entity in ("customers", "products", "sales"):
        for stage in ("extract_a", "extract_b", "union", "dedup"):
            log.info("%s after %s: %d rows", entity, stage, stages[(entity, stage)])
    log.info("sales after final: %d rows", stages[("sales", "final")])
    missing = unmatched.get
    if missing["sales_missing_customer"]:
        log.error("%d sales have no customer name", missing["sales_missing_customer"])
    if missing["sales_missing_product"]:
        log.error("%d sales have no product name", missing["sales_missing_product"])
    return ConsolidationRun(
        fact_path,
        customers_path,
        products_path,
        {**stages, **{("sales", k): v for k, v in missing.items()}},
    )


def read_run(spark: SparkSession, run: ConsolidationRun) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The enriched fact and clean customers and products written by a run."""
    return (
        spark.read.schema(ENRICHED).parquet(run.fact_path),
        spark.read.schema(CUSTOMERS).parquet(run.customers_path),
        spark.read.schema(PRODUCTS).parquet(run.products_path),
    )


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the consolidation job into a new run folder and return the written fact."""
    run = run_consolidation(spark, folder, run_folder(spark, "consolidate"))
    return spark.read.schema(ENRICHED).parquet(run.fact_path)


def export_enriched_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the enriched fact as a new CSV version for a BI tool and read it back."""
    target = new_version_path(output or run_folder(spark, "export_enriched_csv"))
    csv_io.write_csv(consolidate_plan(spark, folder).select(*ENRICHED_COLUMNS), target)
    commit(spark, target)
    return csv_io.read_csv(spark, target, ENRICHED)


LOAD_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_in", LongType(), False),
        StructField("rows_loaded", LongType(), False),
        StructField("accepted", BooleanType(), False),
    ]
)


def load_checked_batch(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Load the primary system's customers, products and sales, in that order, into
    typed target tables, rejecting any batch that breaks a key rule."""
    results = load_in_order(spark, folder, target_root or run_folder(spark, "load_checked_batch"))
    rows = [(r.table_name, r.rows_in, r.rows_loaded, r.accepted) for r in results]
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def load_in_order(spark: SparkSession, folder: Source, root: str) -> list[BatchResult]:
    """Load customers, products and then sales of the primary system into the typed tables
    under ``root``.  Sales may refer to all customers and products that these hold by then."""
    customers = load_batch(
        spark, read_table(spark, folder, "customers_a"), f"{root}/customers", CUSTOMERS,
        "customer_id", "customers",
    )
    products = load_batch(
        spark, read_table(spark, folder, "products_a"), f"{root}/products", PRODUCTS,
        "product_id", "products",
    )
    loaded_customers = spark.read.schema(CUSTOMERS).parquet(f"{root}/customers")
    loaded_products = spark.read.schema(PRODUCTS).parquet(f"{root}/products")
    sales = load_batch(
        spark,
        read_table(spark, folder, "purchases_a"),
        f"{root}/sales",
        SALES_STAMPED,
        "sale_id",
        "sales",
        references=(
            ("customer_id", loaded_customers, "customer_id"),
            ("product_id", loaded_products, "product_id"),
        ),
    )
    return [customers, products, sales]
