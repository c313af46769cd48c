"""Extract and incremental-load jobs over the sales tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ledgerline.functions.dates import month_label, timestamp_literal
from ledgerline.functions.numeric import ratio
from ledgerline.operators import incremental
from ledgerline.operators.lod import attach, fixed_values
from ledgerline.plans.consolidation import consolidate_plan
from ledgerline.plans.inputs import completed, merged_sales
from ledgerline.schemas import ENRICHED, SALE_COLUMNS, SALES, SALES_STAMPED
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import commit, latest_committed, new_version_path, staged

DEFAULT_SLICE = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_STATES = ("CA", "TX", "NY")
DEFAULT_BATCH_TIME = dt.datetime(2026, 7, 1)
DEFAULT_MARK = dt.datetime(2026, 7, 5)
DEFAULT_CUTOFF = dt.date(2025, 7, 1)


def date_slice(
    spark: SparkSession,
    folder: str,
    start: dt.date | str = DEFAULT_SLICE[0],
    end: dt.date | str = DEFAULT_SLICE[1],
) -> DataFrame:
    """Merged sales of all statuses within the calendar days ``start``..``end``."""
    return merged_sales(spark, folder, rows=lambda s: incremental.date_slice(s, start, end))


def filtered_extract(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    states: Sequence[str] = DEFAULT_STATES,
) -> DataFrame:
    """Enriched sales of the last two years, not cancelled, in the chosen states."""
    chosen = consolidate_plan(spark, folder, rows=lambda s: incremental.not_cancelled_since(s, as_of))
    return chosen.where(F.col("state").isin(list(states)))


def monthly_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per month, customer and product over merged sales of all statuses."""
    return incremental.monthly_extract(merged_sales(spark, folder))


def stamp_changes(
    spark: SparkSession, folder: str, batch_time: dt.datetime | str = DEFAULT_BATCH_TIME
) -> DataFrame:
    """Stamp new and changed rows of the current snapshot (purchases_a) against the
    previous snapshot (purchases_b)."""
    previous = read_table(spark, folder, "purchases_b")
    current = read_table(spark, folder, "purchases_a").select(*SALE_COLUMNS)
    return incremental.stamp_changes(previous, current, "sale_id", batch_time, SALE_COLUMNS)


def changed_since(
    spark: SparkSession, folder: str, mark: dt.datetime | str = DEFAULT_MARK
) -> DataFrame:
    """Change rows modified strictly after ``mark``, with the next mark."""
    return incremental.changed_since(read_table(spark, folder, "sale_changes"), mark)


def recent_sales(
    spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Merged sales from midnight ``days`` days before ``as_of`` onward."""
    return merged_sales(spark, folder, rows=lambda s: incremental.recent(s, as_of, days))


def archive_split(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write merged sales into ``part=archive`` and ``part=current`` partitions of one
    new output version and return the written rows."""
    labelled = incremental.label_archive(merged_sales(spark, folder), cutoff)
    path = new_version_path(output or run_folder(spark, "archive_split"))
    labelled.write.mode("errorifexists").partitionBy("part").parquet(path)
    commit(spark, path)
    schema = StructType(SALES.fields + [StructField("part", SALES.fields[-1].dataType)])
    return spark.read.schema(schema).parquet(path).select(*SALE_COLUMNS, "part")


def write_extract(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the enriched fact partitioned by ``sale_month``, sorted by sale_date within
    files, as a new version; return the written table read back.

    Rows are range-partitioned on (sale_month, sale_date, sale_id) before the write, so
    a month or a timestamp with a huge share of the sales is spread over several tasks
    and files instead of one."""
    fact = consolidate_plan(spark, folder).withColumn("sale_month", month_label("sale_date"))
    laid_out = fact.repartitionByRange("sale_month", "sale_date", "sale_id").sortWithinPartitions(
        "sale_month", "sale_date"
    )
    path = new_version_path(output or run_folder(spark, "write_extract"))
    laid_out.write.mode("errorifexists").partitionBy("sale_month").parquet(path)
    commit(spark, path)
    schema = StructType(ENRICHED.fields + [StructField("sale_month", SALES.fields[-1].dataType)])
    return spark.read.schema(schema).parquet(path)


def upsert_changes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the whole change feed into purchases_a and write the refreshed target
    as a new version; return it.  The changes are staged (one latest version per
    sale) before the merge."""
    target = read_table(spark, folder, "purchases_a")
    changes = read_table(spark, folder, "sale_changes")
    merged = incremental.upsert(target, changes, "sale_id")
    path = new_version_path(output or run_folder(spark, "upsert_changes"))
    merged.write.mode("errorifexists").parquet(path)
    commit(spark, path)
    return spark.read.schema(SALES_STAMPED).parquet(path)


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every sale, from purchases_a and the change feed, with the time from
    which the next one replaced it and the status before."""
    target = read_table(spark, folder, "purchases_a")
    return incremental.version_history(target, read_table(spark, folder, "sale_changes"), "sale_id", "status")


def monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per month before and after the change feed, and what explains the
    difference: sales added to the month, removed from it, and repriced in it.

    Sales without a change are the same on both sides and only summed; the others are
    compared one by one."""
    changes = read_table(spark, folder, "sale_changes")
    refreshed = incremental.upsert(read_table(spark, folder, "purchases_a"), changes, "sale_id")
    changed = changes.select("sale_id").distinct()

    def monthly(primary: DataFrame | None, how: str) -> DataFrame:
        sales = merged_sales(spark, folder, primary, rows=completed).where(F.col("sale_date").isNotNull())
        amount = F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)"))
        return sales.join(changed, "sale_id", how).select(
            "sale_id", month_label("sale_date").alias("month"), amount.alias("amount")
        )

    same = monthly(None, "left_anti").groupBy("month").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    same = same.select("month", *[F.col(c).alias(f"{c}_{at}") for at in ("before", "after") for c in ("n", "amount")])
    before = monthly(None, "left_semi").withColumnRenamed("amount", "was")
    after = monthly(refreshed, "left_semi").withColumnRenamed("amount", "is")
    sales = before.join(after, ["sale_id", "month"], "full")
    moved = sales.groupBy("month").agg(
        F.count("was").alias("n_before"),
        F.sum("was").alias("amount_before"),
        F.count("is").alias("n_after"),
        F.sum("is").alias("amount_after"),
        F.sum(F.when(F.col("was").isNull(), F.col("is"))).alias("added"),
        F.sum(F.when(F.col("is").isNull(), F.col("was"))).alias("removed"),
        F.sum(F.col("is") - F.col("was")).alias("repriced"),
    )
    months = same.unionByName(moved, allowMissingColumns=True).groupBy("month")

    def total(column: str, name: str, kind: str = "decimal(20,2)") -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(name)

    return months.agg(
        total("n_before", "orders_before", "bigint"),
        total("n_after", "orders_after", "bigint"),
        total("amount_before", "revenue_before"),
        total("amount_after", "revenue_after"),
        total("added", "revenue_added"),
        total("removed", "revenue_removed"),
        total("repriced", "revenue_repriced"),
    )


CUSTOMER_TEXTS = ["customer_name", "email", "city", "state", "country"]
PRODUCT_FACTS = ["product_name", "category", "price", "cost"]


def add_fixed_measures(fact: DataFrame) -> DataFrame:
    """The enriched fact with revenue, profit, order and customer measures of the customer,
    product, category, city, state, country, timestamp, month, quarter and year of each sale.

    The fact is summed once per customer, per product and per timestamp, and coarser levels are
    sums of those rows, so a customer with a huge share of the sales is one row before any join.  The attributes
    of customers and products go with their measures, so that they are not shuffled with each
    sale.  All tables to attach are staged, since Spark need not shuffle the rows that meet a
    table known to be small."""

    def revenue(name: str, column: str = "revenue") -> dict[str, Column]:
        return {name: F.sum(column).cast("decimal(20,2)")}

    def version(columns: list[str]) -> Column:
        """Tells apart rows of one key with different attributes."""
        return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    summed = {
        "revenue": F.sum("total_amount"),
        "profits": F.sum("profit"),
        "priced": F.count("total_amount"),
        "first_sale": F.min("sale_date"),
    }
    orders = {"orders": F.count(F.lit(1)), "last_sale": F.max("sale_date")}
    customers = fixed_values(fact, ["customer_id", *CUSTOMER_TEXTS], summed | orders)
    one = Window.partitionBy("customer_id")
    customers = customers.withColumns(
        {
            "customer_version": version(CUSTOMER_TEXTS),
            "customer_revenue": F.sum("revenue").over(one).cast("decimal(20,2)"),
            "customer_profit": F.sum("profits").over(one).cast("decimal(32,2)"),
            "customer_orders": F.sum("orders").over(one),
            "customer_first_sale": F.min("first_sale").over(one),
            "customer_last_sale": F.max("last_sale").over(one),
            "customer_avg_order": ratio(F.sum("revenue").over(one), F.sum("priced").over(one)),
        }
    )
    customers = staged(customers.drop("orders", "first_sale", "last_sale"))
    places = {
        "state": revenue("state_revenue") | {"state_customers": F.count_distinct("customer_id")},
        "city": {"city_avg_order": ratio(F.sum("revenue"), F.sum("priced"))},
        "country": {"country_profit": F.sum("profits").cast("decimal(32,2)")},
    }
    places = {level: staged(fixed_values(customers, [level], measures)) for level, measures in places.items()}
    for level, values in places.items():
        customers = attach(customers, values, [level])
    customers = staged(customers)

    units = {
        "units": F.sum("quantity"),
        "prices": F.sum("unit_price"),
        "n_prices": F.count("unit_price"),
    }
    products = fixed_values(fact, ["product_id", *PRODUCT_FACTS], summed | units)
    one = Window.partitionBy("product_id")
    products = products.withColumns(
        {
            "product_version": version(PRODUCT_FACTS),
            "product_revenue": F.sum("revenue").over(one).cast("decimal(20,2)"),
            "product_units": F.sum("units").over(one),
            "product_first_sale": F.min("first_sale").over(one),
            "product_avg_price": ratio(F.sum("prices").over(one), F.sum("n_prices").over(one)),
            "product_margin": ratio(F.sum("profits").over(one), F.sum("revenue").over(one)),
        }
    )
    by_category = {
        "category_products": F.count_distinct("product_id"),
        "category_margin": ratio(F.sum("profits"), F.sum("revenue")),
    }
    products = staged(products.drop("first_sale", *units))
    categories = staged(fixed_values(products, ["category"], revenue("category_revenue") | by_category))

    periods = ["month", "quarter", "year"]
    dates = fixed_values(fact, ["sale_date"], {"revenue": F.sum("total_amount"), "date_orders": F.count(F.lit(1))})
    dates = staged(dates)
    by_period = dates.withColumns({p: F.date_trunc(p, "sale_date") for p in periods})

    rows = fact.withColumns(
        {"customer_version": version(CUSTOMER_TEXTS), "product_version": version(PRODUCT_FACTS)}
    ).drop(*CUSTOMER_TEXTS, *PRODUCT_FACTS)
    rows = attach(rows, dates.drop("revenue"), ["sale_date"])
    rows = attach(rows, products.drop("revenue", "profits", "priced"), ["product_id", "product_version"])
    rows = attach(rows, customers.drop("revenue", "profits", "priced"), ["customer_id", "customer_version"])
    # Categories and periods are few, and need not travel with each sale.
    rows = attach(rows, categories, ["category"]).withColumns({p: F.date_trunc(p, "sale_date") for p in periods})
    for period in periods:
        rows = attach(rows, staged(fixed_values(by_period, [period], revenue(f"{period}_revenue"))), [period])
    return rows.select(*fact.columns, *FIXED_MEASURES)


FIXED_MEASURES = [
    *[f"{level}_revenue" for level in ("customer", "product", "category", "state", "month", "quarter", "year")],
    "customer_profit",
    "country_profit",
    "product_units",
    "customer_orders",
    "date_orders",
    "category_products",
    "state_customers",
    "customer_first_sale",
    "customer_last_sale",
    "product_first_sale",
    "customer_avg_order",
    "city_avg_order",
    "product_avg_price",
    "product_margin",
    "category_margin",
]


def precalculated_extract(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the enriched fact with all its fixed-level measures as a new version of the
    extract; return the written rows.  The fact is built once and staged."""
    extract = add_fixed_measures(staged(consolidate_plan(spark, folder)))
    path = new_version_path(output or run_folder(spark, "precalculated_extract"))
    extract.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    commit(spark, path)
    return spark.read.schema(extract.schema).parquet(path)


MARK_SCHEMA = StructType([StructField("mark", TimestampNTZType(), True)])


def read_mark(spark: SparkSession, state: str) -> dt.datetime | None:
    """The stored high-water mark of a refresh job, or None before its first run."""
    path = latest_committed(spark, f"{state}/mark")
    if path is None:
        return None
    row = spark.read.schema(MARK_SCHEMA).json(path).agg(F.max("mark").alias("m")).first()
    return row["m"] if row else None


def write_mark(spark: SparkSession, state: str, mark: dt.datetime | None) -> None:
    version = new_version_path(f"{state}/mark")
    spark.createDataFrame([(mark,)], MARK_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        version
    )
    commit(spark, version)


def nightly_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply the sale changes stamped at or after the stored mark (all of them on the
    first run) to the sales target, rebuild the enriched fact from the refreshed
    sales, write it, and only then advance the mark.

    Equal stamps overlap between runs on purpose: a late change stamped exactly
    at the mark is still picked up, and re-applying one is harmless."""
    resume = state is not None
    state = state or run_folder(spark, "nightly_refresh")
    mark = read_mark(spark, state) if resume else None
    target_path = latest_committed(spark, f"{state}/sales") if resume else None
    target = (
        spark.read.schema(SALES_STAMPED).parquet(target_path)
        if target_path
        else read_table(spark, folder, "purchases_a")
    )
    changes = read_table(spark, folder, "sale_changes")
    if mark is not None:
        changes = changes.where(F.col("last_modified") >= timestamp_literal(mark))
    new_mark = changes.agg(F.max("last_modified").alias("m")).first()["m"]
    refreshed_path = new_version_path(f"{state}/sales")
    incremental.upsert(target, changes, "sale_id").write.mode("errorifexists").parquet(refreshed_path)
    commit(spark, refreshed_path)
    refreshed = spark.read.schema(SALES_STAMPED).parquet(refreshed_path)
    fact_path = new_version_path(f"{state}/sales_enriched")
    consolidate_plan(spark, folder, refreshed).write.mode("errorifexists").parquet(fact_path)
    commit(spark, fact_path)
    if new_mark is not None and (mark is None or new_mark > mark):
        write_mark(spark, state, new_mark)
    return spark.read.schema(ENRICHED).parquet(fact_path)
