"""Root-cause reports comparing the raw sources with the transformed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reconcile
from ledgerline.operators.merge import stack_sources
from ledgerline.operators.quality import union_all
from ledgerline.operators.totals import with_totals
from ledgerline.plans.inputs import consolidated, merged_customers, merged_products, merged_sales
from ledgerline.plans.consolidation import read_run, run_consolidation
from ledgerline.session import run_folder
from ledgerline.sources.versions import commit, new_version_path, staged
from ledgerline.sources.tables import read_table

ENTITIES = [
    ("customers", "customers", "customer_id"),
    ("products", "products", "product_id"),
    ("sales", "purchases", "sale_id"),
]


def _raw(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return stack_sources([read_table(spark, folder, f"{prefix}_a"), read_table(spark, folder, f"{prefix}_b")])


def _transformed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    data = consolidated(spark, folder)
    return {"customers": data.customers, "products": data.products, "sales": data.fact}


def key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present in the raw sources but not after transformation, or the reverse."""
    transformed = _transformed(spark, folder)
    return union_all(
        [
            reconcile.key_diff(_raw(spark, folder, prefix), transformed[entity], key, entity)
            for entity, prefix, key in ENTITIES
        ]
    )


def compare_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts, net rows added or removed and null cells, raw against transformed."""
    transformed = _transformed(spark, folder)
    return union_all(
        [
            reconcile.compare_stages(_raw(spark, folder, prefix), transformed[entity], entity)
            for entity, prefix, _ in ENTITIES
        ]
    )


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every field in which the two systems disagree about a customer, product or sale."""
    return union_all(
        [
            reconcile.source_conflicts(
                read_table(spark, folder, f"{prefix}_a"), read_table(spark, folder, f"{prefix}_b"), key, entity
            )
            for entity, prefix, key in ENTITIES
        ]
    )


def orphan_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each merged-sales key value with no parent in the merged dimensions."""
    sales = merged_sales(spark, folder)
    return reconcile.orphan_profile(
        sales, merged_customers(spark, folder), "customer_id", "customer_id", "customer_id"
    ).unionByName(
        reconcile.orphan_profile(
            sales, merged_products(spark, folder), "product_id", "product_id", "product_id"
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of sale status in the enriched fact and of category in the clean products."""
    data = consolidated(spark, folder)
    return reconcile.column_profile(data.fact, "status").unionByName(
        reconcile.column_profile(data.products, "category")
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column``, its value under its own name, and the rows ``n`` that carry it, for each
    of ``columns`` in one pass."""
    counts = df.groupingSets([[c] for c in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(c) == 0, c) for c in columns]).alias("column"),
        F.count(F.lit(1)).alias("n"),
    )
    return counts.select("column", *columns, "n")


def reconcile_sections(
    spark: SparkSession,
    folder: str,
    fact: DataFrame | None = None,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """The ten sections of the root-cause report as rows ``(section, metric, item, value)``:
    stage comparison per entity, key differences per entity, orphan keys of the
    enriched fact against the clean dimensions, and the status and category
    distributions.  Key lists stay rows; nothing is collected.

    The transformed tables default to the consolidation plan; pass the tables a
    consolidation run wrote to compare the raw sources with its real output."""
    if fact is None or customers is None or products is None:
        data = consolidated(spark, folder)
        fact, customers, products = data.fact, data.customers, data.products
    transformed = {"customers": customers, "products": products, "sales": fact}

    def section(rows: DataFrame, name: Column | str, metric: Column | str, item: str | None, value: str) -> DataFrame:
        item = F.lit(None) if item is None else F.col(item)
        return rows.select(
            (F.lit(name) if isinstance(name, str) else name).alias("section"),
            (F.lit(metric) if isinstance(metric, str) else metric).alias("metric"),
            item.cast("string").alias("item"),
            F.col(value).cast("long").alias("value"),
        )

    def figures(row: DataFrame, name: str) -> DataFrame:
        """The columns of a one-row table as metrics."""
        return section(row.unpivot([], row.columns, "metric", "value"), name, F.col("metric"), None, "value")

    parts = []
    for entity, prefix, _ in ENTITIES:
        compared = reconcile.compare_stages(_raw(spark, folder, prefix), transformed[entity], entity)
        parts.append(figures(compared.drop("entity"), f"{entity}_comparison"))

    # Differing keys and the counts of every value are found once; rows and totals follow.
    diffs = staged(
        union_all(
            [reconcile.key_diff(_raw(spark, folder, prefix), transformed[e], key, e) for e, prefix, key in ENTITIES]
        )
    )
    for entity, _, _ in ENTITIES:
        name = f"{entity[:-1] if entity != 'sales' else 'sales'}_mismatches"
        diff = diffs.where(F.col("entity") == entity).withColumn("one", F.lit(1))
        counts = diff.agg(
            F.count_if(F.col("side") == "missing_in_transformed").alias("missing_count"),
            F.count_if(F.col("side") == "extra_in_transformed").alias("extra_count"),
        )
        parts += [figures(counts, name), section(diff, name, F.col("side"), "key_value", "one")]

    keys = staged(value_counts(fact, ["customer_id", "product_id", "status"]))
    for fk, parent, name in (
        ("customer_id", customers, "customer_fk_analysis"),
        ("product_id", products, "product_fk_analysis"),
    ):
        values = keys.where(F.col("column") == fk).select(F.col(fk), "n")
        orphans = values.join(parent.select(fk), fk, "left_anti")
        counts = with_totals(
            with_totals(
                orphans.agg(F.count(F.lit(1)).alias("total_orphaned_keys")),
                parent.agg(F.count_distinct(fk).alias("parent_key_count")),
            ),
            values.agg(F.count(fk).alias("child_key_count")),
        )
        parts += [section(orphans, name, "orphaned_record_count", fk, "n"), figures(counts, name)]

    categories = staged(value_counts(products, ["category"]))
    for counted, column, name in (
        (keys, "status", "sales_status_distribution"),
        (categories, "category", "product_category_distribution"),
    ):
        values = counted.where(F.col("column") == column).select(column, "n")
        top = values.where(F.col(column).isNotNull()).orderBy(F.desc("n"), column).limit(10)
        totals = values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"),
            F.count(column).alias("unique_values"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        )
        parts += [section(top, name, "top_value_count", column, "n"), figures(totals, name)]
    return union_all(parts)


def reconcile_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The root-cause report of a consolidation run: the job runs, then its written
    tables are compared with the raw sources in ten sections, written as a new
    JSON-lines version under ``output`` (default: a run folder) and returned."""
    root = output or run_folder(spark, "reconcile_report")
    run = run_consolidation(spark, folder, f"{root}/consolidated")
    fact, customers, products = read_run(spark, run)
    sections = reconcile_sections(spark, folder, fact, customers, products)
    path = new_version_path(f"{root}/report")
    sections.write.mode("errorifexists").json(path)
    commit(spark, path)
    return spark.read.schema(sections.schema).json(path)
