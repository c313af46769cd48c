"""The BI tool's custom SQL reports, as DataFrame plans.

The seven reports count only sales whose status is exactly ``Completed``.
Ranks, percentiles and running totals over whole tables go through
:func:`ledgerline.operators.windows.sequence`, never through a window without
a partition.  Per-entity figures are aggregated before they are joined to a
dimension, so a customer or product with a huge share of the sales is
collapsed map-side instead of skewing a join.
"""

from __future__ import annotations

import bisect

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label
from ledgerline.functions.numeric import exact_percent_2dp, mean_money, ratio
from ledgerline.operators.enrich import profit
from ledgerline.operators.lod import attach
from ledgerline.operators.windows import (
    POS,
    RUN_START,
    RUN_SUM,
    TOTAL,
    WINDOW_COUNT,
    WINDOW_SUM,
    number_within,
    sequence,
)
from ledgerline.plans.inputs import completed, merged_customers, merged_products, merged_sales
from ledgerline.sources.versions import staged


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly headline figures of completed sales, newest month first.

    Each completed sale with a date is joined to its product for the cost;
    sales whose product is unknown are left out.  Customers are not joined.
    """
    sales = merged_sales(spark, folder, rows=completed).where(F.col("sale_date").isNotNull())
    products = merged_products(spark, folder).select("product_id", "cost")
    rows = sales.join(products, "product_id", "inner").withColumn("month", month_label("sale_date"))
    monthly = rows.groupBy("month").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        mean_money("total_amount").alias("avg_order_value"),
        F.sum(profit()).alias("total_profit"),
    )
    return monthly.withColumn(
        "profit_margin_pct", exact_percent_2dp("total_profit", "total_revenue")
    ).orderBy(F.col("month").desc())


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One row per completed sale whose customer and product both exist, with the
    raw customer and product attributes, profit and an exact 2-place margin."""
    sales = merged_sales(spark, folder, rows=completed)
    customers = merged_customers(spark, folder).select(
        "customer_id", "customer_name", "city", "state", "country"
    )
    products = merged_products(spark, folder).select(
        "product_id", "product_name", "category", "cost"
    )
    rows = sales.join(customers, "customer_id", "inner").join(products, "product_id", "inner")
    return rows.select(
        "sale_id",
        "sale_date",
        "customer_id",
        "customer_name",
        "city",
        "state",
        "country",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        "cost",
        profit().alias("profit"),
        exact_percent_2dp(F.col("unit_price") - F.col("cost"), F.col("unit_price")).alias(
            "margin_percent"
        ),
        "payment_method",
        "status",
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, count and mean order of completed sales, with growth over
    the nearest earlier month that has sales; oldest month first."""
    sales = merged_sales(spark, folder, rows=completed).where(F.col("sale_date").isNotNull())
    monthly = (
        sales.withColumn("sale_month", month_label("sale_date"))
        .groupBy("sale_month")
        .agg(
            F.sum("total_amount").alias("monthly_revenue"),
            F.count(F.lit(1)).alias("transaction_count"),
            mean_money("total_amount").alias("avg_order_value"),
        )
    )
    # One row per calendar month: a single ordered pass over it is small.
    by_month = Window.orderBy("sale_month")
    return (
        monthly.withColumn("prev_month_revenue", F.lag("monthly_revenue").over(by_month))
        .withColumn(
            "revenue_growth_pct",
            exact_percent_2dp(
                F.col("monthly_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")
            ),
        )
        .orderBy("sale_month")
    )


def customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Completed spend per customer, an overall rank with gaps for ties and a row
    number within the customer's state; biggest spender first."""
    spend = (
        merged_sales(spark, folder, rows=completed)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            mean_money("total_amount").alias("avg_order_value"),
        )
    )
    customers = merged_customers(spark, folder).select("customer_id", "customer_name", "city", "state")
    ranked = customers.join(spend, "customer_id", "inner")
    ranked = sequence(
        ranked,
        [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()],
        run_key=["total_spent"],
    ).withColumn("customer_rank", (F.col(RUN_START) + 1).cast("int"))
    return number_within(ranked, ["state"], "state_rank").orderBy(POS).select(
        "customer_id",
        "customer_name",
        "city",
        "state",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "customer_rank",
        "state_rank",
    )


def customer_state_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month and customer with completed sales that month: orders,
    spend, the customer's rank within its state for the month (biggest spender
    first, gaps for ties) and the rank in the customer's previous month with
    completed sales, so movement in the state ranking can be followed over time.
    ``rank_change`` is positive when the customer moved up.  The state is the
    customer's state in the merged dimension.

    Ranks come from one ``sequence`` over (month, state, spend): the start of a
    customer's run of equal spend, less the start of its (month, state) group.
    A state that holds most customers is spread over many range slices instead
    of one window task.  The previous rank is a lag over the customer's own
    months, at most one row per month."""
    sales = merged_sales(spark, folder, rows=completed).where(F.col("sale_date").isNotNull())
    monthly = sales.groupBy("customer_id", month_label("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("monthly_orders"),
        F.sum("total_amount").alias("monthly_spent"),
    )
    customers = merged_customers(spark, folder).select("customer_id", "customer_name", "state")
    rows = customers.join(monthly, "customer_id", "inner")
    ranked = sequence(
        rows,
        [
            F.col("month").asc(),
            F.col("state").asc_nulls_first(),
            F.col("monthly_spent").desc_nulls_last(),
            F.col("customer_id").asc(),
        ],
        run_key=["month", "state", "monthly_spent"],
    )
    group_starts = ranked.groupBy("month", "state").agg(F.min(POS).alias("_group_start"))
    ranked = attach(ranked, group_starts, ["month", "state"]).select(
        *rows.columns, (F.col(RUN_START) - F.col("_group_start") + 1).cast("int").alias("state_rank")
    )
    previous = F.lag("state_rank").over(Window.partitionBy("customer_id").orderBy("month"))
    return ranked.select(
        "month",
        "state",
        "customer_id",
        "customer_name",
        "monthly_orders",
        "monthly_spent",
        "state_rank",
        previous.alias("previous_state_rank"),
        (previous - F.col("state_rank")).alias("rank_change"),
    )


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales, units, revenue, profit and margin per product with revenue
    above 0, and the product's ascending percent rank by revenue."""
    per_product = _completed_product_totals(spark, folder)
    products = merged_products(spark, folder).select("product_id", "product_name", "category", "cost")
    joined = products.join(per_product, "product_id", "inner")
    # sum((unit_price - cost) * quantity) over the priced sales equals
    # sum(unit_price * quantity) - cost * sum(quantity) over the same sales.
    rows = joined.withColumn(
        "total_profit",
        (F.col("_priced_revenue") - F.col("cost") * F.col("_priced_units")).cast("decimal(32,2)"),
    ).where(F.col("total_revenue") > 0)
    rows = rows.withColumn(
        "profit_margin", exact_percent_2dp("total_profit", "total_revenue")
    ).select(
        "product_id",
        "product_name",
        "category",
        "times_sold",
        "total_units_sold",
        "total_revenue",
        "total_profit",
        "profit_margin",
    )
    return _percent_rank_by_revenue(rows, "revenue_percentile").orderBy(
        F.col("total_revenue").desc(), F.col("product_id")
    )


def _completed_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    priced = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    return (
        merged_sales(spark, folder, rows=completed)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("times_sold"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum(F.when(priced, F.col("unit_price") * F.col("quantity"))).alias("_priced_revenue"),
            F.sum(F.when(priced, F.col("quantity"))).alias("_priced_units"),
        )
    )


def _percent_rank_by_revenue(rows: DataFrame, name: str) -> DataFrame:
    """(r - 1) / (n - 1) with r = 1 + rows of strictly smaller total_revenue; 0 when n = 1."""
    ranked = sequence(
        rows,
        [F.col("total_revenue").asc_nulls_first(), F.col("product_id").asc()],
        run_key=["total_revenue"],
    )
    return ranked.select(
        *rows.columns,
        F.when(F.col(TOTAL) <= 1, F.lit(0.0))
        .otherwise(F.col(RUN_START).cast("double") / (F.col(TOTAL) - 1))
        .alias(name),
    )


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales in time order (null dates first, ties by sale_id) with the
    running revenue total and the mean of the last seven sales."""
    sales = merged_sales(spark, folder, rows=completed).select(
        "sale_date", "sale_id", "customer_id", "total_amount"
    )
    seq = sequence(
        sales,
        [F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()],
        value="total_amount",
        moving=7,
    )
    return seq.select(
        "sale_date",
        "sale_id",
        "customer_id",
        "total_amount",
        F.col(RUN_SUM).cast("decimal(20,2)").alias("running_total"),
        ratio(WINDOW_SUM, WINDOW_COUNT).alias("moving_avg_7day"),
    )


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers and revenue per cohort (month of first completed sale) and
    calendar month."""
    sales = merged_sales(spark, folder, rows=completed).where(
        F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    # One row per customer and month first: a heavy buyer becomes a few rows,
    # so the per-customer window below holds at most one row per month.
    monthly = sales.groupBy("customer_id", month_label("sale_date").alias("order_month")).agg(
        F.sum("total_amount").alias("revenue")
    )
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    return (
        with_cohort.groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("revenue").cast("decimal(20,2)").alias("cohort_revenue"),
        )
        .orderBy("cohort_month", "order_month")
    )


def customers_with_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least one sale of any status, all ten columns, once each.

    The buyers are reduced to distinct keys first (map-side), so a customer with
    a large share of the sales is one row before the semi join."""
    buyers = merged_sales(spark, folder).select("customer_id").distinct()
    return merged_customers(spark, folder).join(buyers, "customer_id", "left_semi")


def customer_spend_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its number of sales and total spend of any status;
    customers who never bought get 0 sales and a null total."""
    per_customer = (
        merged_sales(spark, folder)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("total_amount").alias("total_spent"))
    )
    customers = merged_customers(spark, folder).select("customer_id", "customer_name")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("sales_count"), F.lit(0)).cast("long").alias("sales_count"),
        "total_spent",
    )


def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales per month with a HyperLogLog++ estimate of distinct buyers
    (1% relative standard error), for histories too large for exact counts."""
    sales = merged_sales(spark, folder, rows=completed).where(F.col("sale_date").isNotNull())
    return (
        sales.groupBy(month_label("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias(
                "unique_customers_approx"
            ),
        )
        .orderBy("month")
    )


# Number of quantiles in the revenue grid of the approximate percentile; the
# estimate is within about 1 / GRID_POINTS of the exact percent rank.
GRID_POINTS = 1000


def approx_product_revenue_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per selling product and its approximate ascending percent
    rank, read off a grid of revenue quantiles instead of a global sort."""
    products = merged_products(spark, folder).select("product_id")
    totals = (
        merged_sales(spark, folder, rows=completed)
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("total_revenue"))
        .where(F.col("total_revenue") > 0)
        .join(products, "product_id", "left_semi")
    )
    totals = staged(totals)
    fractions = [i / GRID_POINTS for i in range(1, GRID_POINTS + 1)]
    summary = totals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(
            F.col("total_revenue").cast("double"), fractions, accuracy=100 * GRID_POINTS
        ).alias("grid"),
    ).first()
    n = summary["n"]
    if n == 0:
        return totals.withColumn("revenue_percentile_approx", F.lit(None).cast("double"))
    grid = sorted(summary["grid"])
    distinct = sorted(set(grid))
    # For the k-th distinct grid value: grid points strictly below it, and at or below it.
    below = {v: bisect.bisect_left(grid, v) for v in distinct}
    at_or_below = {v: bisect.bisect_right(grid, v) for v in distinct}
    splits = [float("-inf"), *distinct, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="_revenue", outputCol="_bucket", handleInvalid="keep"
    ).transform(totals.withColumn("_revenue", F.col("total_revenue").cast("double")))
    # One row per bucket: the lower edge and the grid points strictly below it
    # and at or below it.  Its size is the grid size, a constant.
    grid_table = spark.createDataFrame(
        [(0, float("-inf"), 0, 0)]
        + [(i + 1, v, below[v], at_or_below[v]) for i, v in enumerate(distinct)],
        "_bucket int, _edge double, _below long, _at_or_below long",
    )
    bucketed = bucketed.withColumn("_bucket", F.col("_bucket").cast("int")).join(
        F.broadcast(grid_table), "_bucket"
    )
    smaller = F.when(F.col("_edge") == F.col("_revenue"), F.col("_below")).otherwise(
        F.col("_at_or_below")
    )
    scale = 0.0 if n <= 1 else n / (n - 1)
    estimate = F.least(F.lit(1.0), smaller.cast("double") / GRID_POINTS * F.lit(scale))
    return bucketed.select(
        "product_id", "total_revenue", estimate.alias("revenue_percentile_approx")
    )
