"""KPI reports over the enriched fact (all statuses).

Each report reads the enriched fact F built by :func:`ledgerline.plans.inputs.enriched_fact`.
Revenue is the sum of ``total_amount`` and profit the sum of ``profit``, both
ignoring nulls; ratios are null on a zero or null denominator; a null
dimension value is a group of its own.  Totals are sums of the grouped rows, staged
so that the fact is built once.  Figures of customers are summed before the sales meet
the customers (:func:`ledgerline.plans.inputs.summed_by_customer`), and ranks over whole
tables go through :func:`ledgerline.operators.windows.sequence`.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import days_until, month_start, months_crossed, recency_band
from ledgerline.functions.numeric import mean, mean_money, percent, ratio
from ledgerline.operators.lod import attach
from ledgerline.operators.totals import with_totals
from ledgerline.operators.windows import POS, RUN_START, TOTAL, sequence
from ledgerline.plans.inputs import enriched_fact, summed_by_customer
from ledgerline.sources.versions import staged

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _rev():
    return F.sum("total_amount")


def _prof():
    return F.sum("profit")


def _done():
    return F.col("status") == F.lit("Completed")


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline KPIs: revenue, profit, orders, units, customers,
    completion, retention and card revenue, with their ratios unrounded."""
    done = _done()
    sums = {
        "rev": _rev(),
        "done_rev": F.sum(F.when(done, F.col("total_amount"))),
        "prof": _prof(),
        "orders": F.count(F.lit(1)),
        "done_orders": F.count_if(done),
        "units": F.sum("quantity"),
        "qty_count": F.count("quantity"),
        "done_units": F.sum(F.when(done, F.col("quantity"))),
        "card_rev": F.sum(F.when(F.col("payment_method") == "Credit Card", F.col("total_amount"))),
    }
    # Sums per customer and product give the totals, the customers with more than one
    # order and the products sold in one pass: each as rows of its own grouping set.
    pairs = summed_by_customer(spark, folder, sums, also=["product_id"])
    both = pairs.groupingSets([["customer_id"], ["product_id"]], "customer_id", "product_id").agg(
        (F.grouping("customer_id") == 1).alias("_by_product"), *[F.sum(name).alias(name) for name in sums]
    )
    per_customer = both.select(
        "_by_product", *[F.when(~F.col("_by_product"), F.col(c)).alias(c) for c in ("customer_id", *sums)]
    )
    totals = per_customer.agg(
        F.sum("rev").cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum("done_rev"), F.lit(0)).cast("decimal(20,2)").alias("completed_revenue"),
        F.sum("prof").cast("decimal(32,2)").alias("total_profit"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("done_orders"), F.lit(0)).cast("long").alias("completed_orders"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("qty_count").alias("_qty_count"),
        F.coalesce(F.sum("done_units"), F.lit(0)).cast("long").alias("completed_units"),
        F.count("customer_id").alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("_repeat_customers"),
        F.coalesce(F.sum("card_rev"), F.lit(0)).cast("decimal(20,2)").alias(
            "credit_card_revenue"
        ),
        F.count_if("_by_product").alias("products_sold"),
    )
    return totals.select(
        "total_revenue",
        "completed_revenue",
        ratio("total_revenue", "total_customers").alias("revenue_per_customer"),
        "total_profit",
        percent("total_profit", "total_revenue").alias("profit_margin_pct"),
        ratio("total_profit", "total_orders").alias("profit_per_order"),
        "total_orders",
        "completed_orders",
        percent("completed_orders", "total_orders").alias("completion_rate"),
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        ratio("completed_revenue", "completed_orders").alias("completed_avg_order_value"),
        "units_sold",
        ratio("units_sold", "_qty_count").alias("avg_quantity"),
        "completed_units",
        "total_customers",
        F.col("total_customers").alias("active_customers"),
        ratio("total_orders", "total_customers").alias("orders_per_customer"),
        percent("_repeat_customers", "total_customers").alias("retention_rate"),
        "products_sold",
        "credit_card_revenue",
    )


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with growth over one and twelve rows back, running total and
    a seven-row moving average; a missing month is skipped, not zero."""
    fact = enriched_fact(spark, folder).where(F.col("sale_date").isNotNull())
    monthly = fact.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        _rev().alias("revenue")
    )
    # One row per calendar month: a single ordered pass over it is small.
    w = Window.orderBy("month")
    p = F.lag("revenue", 1).over(w)
    y = F.lag("revenue", 12).over(w)
    rev = F.col("revenue")
    return monthly.select(
        "month",
        "revenue",
        percent(rev - p, p).alias("revenue_growth_pct"),
        ratio(rev - p, F.abs(p)).alias("mom_growth"),
        ratio(rev - y, F.abs(y)).alias("yoy_growth"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        ratio(F.sum("revenue").over(w.rowsBetween(-6, 0)), F.count("revenue").over(w.rowsBetween(-6, 0))).alias(
            "moving_avg_revenue"
        ),
    ).orderBy("month")


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: lifetime revenue and profit, order counts, first and last
    purchase and mean order value, over all statuses."""
    measures = {
        "lifetime_revenue": _rev(),
        "order_count": F.count(F.lit(1)),
        # The fact has one row per sale_id, so counting sale ids counts distinct orders.
        "distinct_orders": F.count("sale_id"),
        "first_purchase": F.min("sale_date"),
        "last_purchase": F.max("sale_date"),
        "lifetime_profit": _prof(),
        "avg_order": mean_money("total_amount"),
    }
    return summed_by_customer(spark, folder, measures)


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: revenue, units, margin, first sale, mean selling price and a
    flag for products within 20% of the best seller's revenue."""
    fact = enriched_fact(spark, folder)
    per_product = fact.groupBy("product_id").agg(
        _rev().alias("product_revenue"),
        F.sum("quantity").alias("product_units"),
        _prof().alias("_profit"),
        F.min("sale_date").alias("product_first_sale"),
        mean_money("unit_price").alias("product_avg_price"),
    )
    per_product = staged(per_product)
    best = per_product.agg(F.max("product_revenue").alias("_best"))
    near_best = F.col("product_revenue") >= F.col("_best") * F.lit(Decimal("0.8"))
    return with_totals(per_product, best).select(
        "product_id",
        "product_revenue",
        "product_units",
        percent("_profit", "product_revenue").alias("product_margin_pct"),
        ratio("_profit", "product_revenue").alias("product_margin_ratio"),
        F.when(near_best, "Top 20%").otherwise("Other").alias("top_product_flag"),
        "product_first_sale",
        "product_avg_price",
    )


def category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: revenue, share of all revenue, rank with ties, top-three flag,
    products sold and margin ratio."""
    fact = enriched_fact(spark, folder)
    per_category = fact.groupBy("category").agg(
        _rev().alias("category_revenue"),
        F.count_distinct("product_id").alias("category_products"),
        _prof().alias("_profit"),
    )
    ranked = sequence(
        per_category,
        [F.col("category_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()],
        run_key=["category_revenue"],
    )
    rank = (F.col(RUN_START) + 1).cast("int")
    return with_totals(ranked, ranked.agg(F.sum("category_revenue").alias("_all_revenue"))).select(
        "category",
        "category_revenue",
        percent("category_revenue", "_all_revenue").alias("category_share_pct"),
        rank.alias("category_rank"),
        F.when(rank <= 3, "Top 3").otherwise("Other").alias("top_category_flag"),
        "category_products",
        ratio("_profit", "category_revenue").alias("category_margin_ratio"),
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, share of orders and revenue per raw payment method value."""
    fact = enriched_fact(spark, folder)
    # The fact has one row per sale_id, so counting sale ids counts distinct orders.
    per_method = fact.groupBy("payment_method").agg(
        F.count("sale_id").alias("orders"), _rev().alias("revenue")
    )
    per_method = staged(per_method)
    total = per_method.agg(F.sum("orders").alias("_all_orders"))
    return with_totals(per_method, total).select(
        "payment_method",
        "orders",
        percent("orders", "_all_orders").alias("payment_share_pct"),
        "revenue",
    )


def state_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: revenue, customers, a unique revenue rank and a label naming the
    top five states."""
    fact = enriched_fact(spark, folder)
    per_state = fact.groupBy("state").agg(
        _rev().alias("state_revenue"), F.count_distinct("customer_id").alias("state_customers")
    )
    ranked = sequence(
        per_state,
        [F.col("state_revenue").desc_nulls_last(), F.col("state").asc_nulls_first()],
    )
    rank = (F.col(POS) + 1).cast("int")
    return ranked.select(
        "state",
        "state_revenue",
        "state_customers",
        rank.alias("state_revenue_rank"),
        F.when(rank <= 5, F.col("state")).otherwise(F.lit("Other")).alias("top_state_label"),
    )


def sale_recency(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Age of each sale in days before ``as_of`` and its recency band."""
    fact = enriched_fact(spark, folder)
    days = days_until("sale_date", as_of)
    return fact.select(
        "sale_id",
        "sale_date",
        days.alias("days_since_order"),
        recency_band(days).alias("recency_band"),
    )


def customer_recency(
    spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Days from each customer's latest sale to ``as_of``, with a churn band."""
    last = summed_by_customer(spark, folder, {"last_purchase": F.max("sale_date")})
    days = days_until("last_purchase", as_of)
    return last.select(
        "customer_id",
        "last_purchase",
        days.alias("days_since_last"),
        recency_band(days).alias("recency_band"),
    )


def city_avg_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean order value per city name, pooling same-named cities."""
    fact = enriched_fact(spark, folder)
    return fact.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"), mean_money("total_amount").alias("avg_order")
    )


def country_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and revenue per raw country value."""
    fact = enriched_fact(spark, folder)
    return fact.groupBy("country").agg(
        _prof().alias("country_profit"), _rev().alias("country_revenue")
    )


def period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month with its quarter's and year's revenue alongside."""
    fact = enriched_fact(spark, folder).where(F.col("sale_date").isNotNull())
    monthly = fact.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(_rev().alias("month_revenue"))
    monthly = monthly.withColumn("quarter", ((F.col("month") - 1) / 3 + 1).cast("int"))
    # Quarters and years roll up from the month totals: exact decimal sums.
    quarterly = monthly.groupBy("year", "quarter").agg(
        F.sum("month_revenue").cast("decimal(20,2)").alias("quarter_revenue")
    )
    yearly = monthly.groupBy("year").agg(
        F.sum("month_revenue").cast("decimal(20,2)").alias("year_revenue")
    )
    return (
        monthly.join(quarterly, ["year", "quarter"])
        .join(yearly, "year")
        .select("year", "quarter", "month", "month_revenue", "quarter_revenue", "year_revenue")
    )


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sales per distinct sale timestamp (full timestamps, not days)."""
    fact = enriched_fact(spark, folder)
    return fact.groupBy("sale_date").agg(F.count(F.lit(1)).alias("orders"))


def customer_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: spend, share of all revenue, unique spend rank and the
    difference from the mean customer's spend (each customer counted once)."""
    ranked = sequence(
        summed_by_customer(spark, folder, {"customer_revenue": _rev()}),
        [F.col("customer_revenue").desc_nulls_last(), F.col("customer_id").asc()],
    )
    overall = ranked.agg(
        F.sum("customer_revenue").alias("_all_revenue"),
        mean("customer_revenue").alias("_mean_customer"),
    )
    return with_totals(ranked, overall).select(
        "customer_id",
        "customer_revenue",
        ratio("customer_revenue", "_all_revenue").alias("revenue_share"),
        (F.col(POS) + 1).cast("int").alias("revenue_rank"),
        (F.col("customer_revenue").cast("double") - F.col("_mean_customer")).alias(
            "spend_vs_avg_customer"
        ),
    )


def product_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and product: share of the category's revenue, unit rank within
    the category and units relative to the mean product."""
    fact = enriched_fact(spark, folder)
    per_product = fact.groupBy("category", "product_id").agg(
        _rev().alias("product_revenue"), F.sum("quantity").alias("product_units")
    )
    ranked = sequence(
        per_product,
        [
            F.col("category").asc_nulls_first(),
            F.col("product_units").desc_nulls_last(),
            F.col("product_id").asc(),
        ],
        run_key=["category"],
    )
    overall = ranked.agg(mean("product_units").alias("_mean_units"))
    per_category = ranked.groupBy("category").agg(F.sum("product_revenue").alias("_category_revenue"))
    with_category = attach(ranked, per_category, ["category"])
    return with_totals(with_category, overall).select(
        "category",
        "product_id",
        "product_revenue",
        ratio("product_revenue", "_category_revenue").alias("category_share"),
        "product_units",
        (F.col(POS) - F.col(RUN_START) + 1).cast("int").alias("units_rank_in_category"),
        ratio("product_units", "_mean_units").alias("units_vs_avg_product"),
    )


def state_share_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and state: the state's share of the country's revenue and the
    state's ascending percent rank by revenue among all states."""
    fact = enriched_fact(spark, folder)
    pairs = staged(fact.groupBy("country", "state").agg(_rev().alias("_revenue")))
    revenue = F.sum("_revenue").cast("decimal(20,2)")
    per_state = pairs.groupBy("state").agg(revenue.alias("state_revenue"))
    per_country = pairs.groupBy("country").agg(revenue.alias("country_revenue"))
    ranked = sequence(
        per_state,
        [F.col("state_revenue").asc_nulls_first(), F.col("state").asc_nulls_first()],
        run_key=["state_revenue"],
    )
    percentile = (
        F.when(F.col(TOTAL) <= 1, F.lit(0.0))
        .otherwise(F.col(RUN_START).cast("double") / (F.col(TOTAL) - 1))
        .alias("state_revenue_percentile")
    )
    states = ranked.select("state", "state_revenue", percentile)
    rows = attach(attach(pairs, states, ["state"]), per_country, ["country"])
    return rows.select(
        "country",
        "state",
        "state_revenue",
        "country_revenue",
        ratio("state_revenue", "country_revenue").alias("state_country_share"),
        "state_revenue_percentile",
    )


def customer_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first sale of any status and the first day of that month."""
    first = summed_by_customer(spark, folder, {"first_purchase": F.min("sale_date")})
    return first.withColumn("cohort_month", month_start("first_purchase"))


def sale_cohort_age(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale, the calendar months since the customer's first purchase."""
    fact = enriched_fact(spark, folder).select("sale_id", "customer_id", "sale_date")
    first = summed_by_customer(spark, folder, {"first_purchase": F.min("sale_date")})
    rows = attach(fact, first, ["customer_id"])
    return rows.select(
        "sale_id",
        "customer_id",
        "first_purchase",
        months_crossed("first_purchase", "sale_date").cast("int").alias(
            "months_since_first_purchase"
        ),
    )


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and customers of each cohort, the month of a customer's first sale."""
    per_customer = summed_by_customer(spark, folder, {"_first": F.min("sale_date"), "_revenue": _rev()})
    return (
        per_customer.groupBy(month_start("_first").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("cohort_customers"),
            F.sum("_revenue").cast("decimal(20,2)").alias("cohort_revenue"),
        )
    )


def revenue_vs_category_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and product: the product's revenue minus the category's mean sale."""
    fact = enriched_fact(spark, folder)
    per_pair = fact.groupBy("category", "product_id").agg(
        _rev().alias("view_revenue"), F.count("total_amount").alias("_priced")
    )
    per_pair = staged(per_pair)
    mean_sale = ratio(F.sum("view_revenue"), F.sum("_priced"))
    per_category = per_pair.groupBy("category").agg(mean_sale.alias("category_avg_sale"))
    rows = attach(per_pair, per_category, ["category"])
    return rows.select(
        "category",
        "product_id",
        "view_revenue",
        "category_avg_sale",
        (F.col("view_revenue").cast("double") - F.col("category_avg_sale")).alias(
            "revenue_vs_category_avg"
        ),
    )
