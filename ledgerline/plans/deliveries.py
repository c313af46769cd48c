"""Jobs that take deliveries from the source systems: CSV exports and partial loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.plans.consolidation import load_in_order, run_consolidation
from ledgerline.schemas import ENRICHED, SALE_COLUMNS
from ledgerline.session import run_folder
from ledgerline.sources.csv import export_tables, import_tables
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import staged

PRIMARY_TABLES = ("customers_a", "products_a", "purchases_a")
ALL_TABLES = (*PRIMARY_TABLES, "customers_b", "products_b", "purchases_b")

CSV_LOAD_SCHEMA = StructType(
    [
        StructField("load_number", IntegerType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows_in", LongType(), False),
        StructField("accepted", BooleanType(), False),
        StructField("rows_loaded", LongType(), False),
        StructField("target_rows", LongType(), False),
    ]
)


def typed_copy(spark: SparkSession, exports: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """CSV exports as staged Parquet tables.  Files with line breaks inside fields cannot be
    split, so each is parsed once only, however often a job reads its table."""
    return {name: staged(rows) for name, rows in import_tables(spark, exports, names).items()}


def load_csv_exports(spark: SparkSession, exports: str, root: str, load_number: int = 1) -> DataFrame:
    """Load the primary system's CSV exports into the typed tables under ``root``.

    One row per table in loading order.  A table's batch is loaded whole or, if it repeats a
    key, brings a known one or refers to an unknown customer or product, not at all."""
    results = load_in_order(spark, typed_copy(spark, exports, PRIMARY_TABLES), root)
    rows = [
        (load_number, r.table_name, r.rows_in, r.accepted, r.rows_loaded, spark.read.parquet(f"{root}/{r.table_name}").count())
        for r in results
    ]
    return spark.createDataFrame(rows, CSV_LOAD_SCHEMA)


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the primary system to CSV and load the files twice: the second load adds nothing."""
    exports, root = run_folder(spark, "csv_exports"), run_folder(spark, "load_csv_files")
    export_tables(spark, folder, PRIMARY_TABLES, exports)
    return load_csv_exports(spark, exports, root, 1).union(load_csv_exports(spark, exports, root, 2))


def consolidate_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Run the consolidation job on CSV exports of both systems and return the written fact."""
    run = run_consolidation(spark, typed_copy(spark, exports, ALL_TABLES), output)
    return spark.read.schema(ENRICHED).parquet(run.fact_path)


def consolidate_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export both systems to CSV and consolidate the files.  Empty text has become null."""
    exports = run_folder(spark, "csv_exports")
    export_tables(spark, folder, ALL_TABLES, exports)
    return consolidate_exports(spark, exports, output or run_folder(spark, "consolidate_csv"))


def deliver(
    before: dict[str, DataFrame], number: int, customers: DataFrame, products: DataFrame, sales: DataFrame
) -> dict[str, DataFrame]:
    """The tables ``customers``, ``products``, ``loaded`` and ``waiting`` after one more delivery.

    ``before`` has them after the previous one, or nothing.  Rows whose key was delivered
    before are ignored.  Sales, new and waiting ones, are loaded once both their customer and
    their product are known; the others wait, with what they lack in ``missing``."""

    def known(name: str, key: str, rows: DataFrame) -> DataFrame:
        keys = rows.select(key)
        return staged((before[name].union(keys) if before else keys).distinct())

    customers = known("customers", "customer_id", customers)
    products = known("products", "product_id", products)
    new = sales.select(*SALE_COLUMNS).dropDuplicates(["sale_id"]).withColumn("first_delivery", F.lit(number))
    if before:
        for held in (before["loaded"], before["waiting"]):
            new = new.join(held.select("sale_id"), "sale_id", "left_anti")
        new = new.select(*SALE_COLUMNS, "first_delivery").union(before["waiting"].drop("missing"))
    tried = new.join(customers.withColumn("buyer", F.lit(True)), "customer_id", "left")
    tried = tried.join(products.withColumn("article", F.lit(True)), "product_id", "left")
    no_buyer, no_article = F.col("buyer").isNull(), F.col("article").isNull()
    missing = F.when(no_buyer & no_article, "both").when(no_buyer, "customer").when(no_article, "product")
    tried = staged(tried.select(*SALE_COLUMNS, "first_delivery", missing.alias("missing")))
    loaded = tried.where("missing is null").drop("missing").withColumn("loaded_in", F.lit(number))
    return {
        "customers": customers,
        "products": products,
        "loaded": before["loaded"].union(loaded) if before else loaded,
        "waiting": tried.where("missing is not null"),
    }


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the primary and then the secondary system, holding back sales whose customer or
    product is unknown; every delivered sale with when it was loaded or what it still lacks."""
    tables: dict[str, DataFrame] = {}
    for number, system in enumerate("ab", 1):
        delivery = [read_table(spark, folder, f"{name}_{system}") for name in ("customers", "products", "purchases")]
        tables = deliver(tables, number, *delivery)
    loaded = tables["loaded"].withColumn("missing", F.lit(None).cast("string"))
    waiting = tables["waiting"].withColumn("loaded_in", F.lit(None).cast("int"))
    return loaded.unionByName(waiting)
