"""Named KPI measures over the enriched fact, as reusable DataFrame building blocks.

Four kinds, by how they are used:

* aggregate measures return an aggregate ``Column`` for ``groupBy(*view).agg(...)``;
* row measures return a ``Column`` for ``withColumn``;
* entity measures take the fact and return one row per entity (customer,
  product, state), aggregated from the base rows;
* table calculations take a grouped frame (one row per period, category, state
  ...) and add a column computed across its rows.

No status filter applies unless a measure says so.  Divisions never raise: a
zero or null denominator gives null.  Period calculations (growth, running
and moving figures) run on one row per period, so their single ordered pass is
small; ranks go through :func:`ledgerline.operators.windows.sequence`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import days_until, recency_band
from ledgerline.functions.numeric import mean, percent, ratio
from ledgerline.operators.totals import with_totals
from ledgerline.operators.windows import POS, RUN_START, sequence


def _done() -> Column:
    return F.col("status") == F.lit("Completed")


# Aggregate measures.


def total_revenue() -> Column:
    """Revenue across all statuses."""
    return F.sum("total_amount")


def completed_revenue() -> Column:
    """Revenue of completed orders; 0 if there are none."""
    return F.coalesce(F.sum(F.when(_done(), F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")


def revenue_per_customer() -> Column:
    """Revenue per distinct customer."""
    return ratio(total_revenue(), total_customers())


def total_profit() -> Column:
    return F.sum("profit")


def profit_margin_pct() -> Column:
    """Profit as a percent of revenue: a ratio of sums, not a mean of row margins."""
    return percent(total_profit(), total_revenue())


def profit_per_order() -> Column:
    return ratio(total_profit(), total_orders())


def total_orders() -> Column:
    """Orders, counted as non-null sale ids."""
    return F.count("sale_id")


def completed_orders() -> Column:
    return F.count_if(_done())


def completion_rate() -> Column:
    """Percent of orders completed."""
    return percent(completed_orders(), total_orders())


def avg_order_value() -> Column:
    """Revenue per order; an order with a null amount still counts."""
    return ratio(total_revenue(), total_orders())


def completed_avg_order_value() -> Column:
    return ratio(completed_revenue(), completed_orders())


def units_sold() -> Column:
    return F.sum("quantity")


def avg_quantity() -> Column:
    return mean("quantity")


def completed_units() -> Column:
    return F.coalesce(F.sum(F.when(_done(), F.col("quantity"))), F.lit(0)).cast("long")


def total_customers() -> Column:
    return F.count_distinct("customer_id")


def active_customers() -> Column:
    """Customers with a sale; differs from :func:`total_customers` only on
    customers left-joined to sales."""
    return F.count_distinct(F.when(F.col("sale_id").isNotNull(), F.col("customer_id")))


def orders_per_customer() -> Column:
    return ratio(total_orders(), total_customers())


def products_sold() -> Column:
    return F.count_distinct("product_id")


def credit_card_revenue() -> Column:
    """Revenue paid by ``Credit Card``; 0 if there is none."""
    return F.coalesce(
        F.sum(F.when(F.col("payment_method") == "Credit Card", F.col("total_amount"))), F.lit(0)
    ).cast("decimal(20,2)")


# Row measures.


def profit() -> Column:
    """Profit of one sale: ``(unit_price - cost) * quantity``."""
    return (F.col("unit_price") - F.col("cost")) * F.col("quantity")


def days_since_order(as_of: dt.date | str, column: str = "sale_date") -> Column:
    """Calendar days from the sale (or any date column, such as a last purchase) to ``as_of``."""
    return days_until(column, as_of)


def recency(as_of: dt.date | str, column: str = "sale_date") -> Column:
    """``Recent``, ``Active``, ``At Risk`` or ``Churned`` by days since ``column``."""
    return recency_band(days_since_order(as_of, column))


# Entity measures (aggregated from the base rows, one row per entity).


def customer_measures(fact: DataFrame) -> DataFrame:
    """Per customer: lifetime revenue and order count."""
    return fact.groupBy("customer_id").agg(
        total_revenue().alias("lifetime_revenue"), F.count(F.lit(1)).alias("customer_order_count")
    )


def retention_rate(fact: DataFrame) -> DataFrame:
    """One row: percent of customers with more than one order.  Orders are counted
    per customer first, so a heavy buyer is one row before the final count."""
    per_customer = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    return per_customer.agg(
        percent(F.count_if(F.col("_orders") > 1), F.count("customer_id")).alias("retention_rate")
    )


def product_measures(fact: DataFrame) -> DataFrame:
    """Per product: revenue, units and margin percent, with a ``Top 20%`` flag for
    products whose revenue is at least 80% of the best product's."""
    per_product = fact.groupBy("product_id").agg(
        total_revenue().alias("product_revenue"),
        units_sold().alias("product_units"),
        profit_margin_pct().alias("product_margin_pct"),
    )
    best = per_product.agg(F.max("product_revenue").alias("_best"))
    near = F.col("product_revenue") >= F.col("_best") * F.lit(Decimal("0.8"))
    return with_totals(per_product, best).select(
        "product_id",
        "product_revenue",
        "product_units",
        "product_margin_pct",
        F.when(near, "Top 20%").otherwise("Other").alias("top_product_flag"),
    )


def state_measures(fact: DataFrame) -> DataFrame:
    """Per state: revenue, distinct customers, a unique revenue rank (ties by state)
    and the state's own name for the top five, else ``Other``."""
    per_state = fact.groupBy("state").agg(
        total_revenue().alias("state_revenue"), total_customers().alias("state_customers")
    )
    ranked = sequence(
        per_state, [F.col("state_revenue").desc_nulls_last(), F.col("state").asc_nulls_first()]
    )
    rank = (F.col(POS) + 1).cast("int")
    return ranked.select(
        "state",
        "state_revenue",
        "state_customers",
        rank.alias("state_revenue_rank"),
        F.when(rank <= 5, F.col("state")).otherwise("Other").alias("top_state_label"),
    )


# Table calculations over grouped frames.


def _period_window(order_by: Sequence[str], partition_by: Sequence[str]) -> Window:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def revenue_growth_pct(
    frame: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), revenue: str = "revenue"
) -> DataFrame:
    """Percent change from the previous row, over a signed denominator."""
    prev = F.lag(revenue).over(_period_window(order_by, partition_by))
    return frame.withColumn("revenue_growth_pct", percent(F.col(revenue) - prev, prev))


def mom_growth(
    frame: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), revenue: str = "revenue"
) -> DataFrame:
    """Change from one row back as a fraction of its absolute value."""
    prev = F.lag(revenue, 1).over(_period_window(order_by, partition_by))
    return frame.withColumn("mom_growth", ratio(F.col(revenue) - prev, F.abs(prev)))


def yoy_growth(
    frame: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), revenue: str = "revenue"
) -> DataFrame:
    """Change from twelve rows back (rows, not months) as a fraction of its absolute value."""
    prev = F.lag(revenue, 12).over(_period_window(order_by, partition_by))
    return frame.withColumn("yoy_growth", ratio(F.col(revenue) - prev, F.abs(prev)))


def running_revenue(
    frame: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), revenue: str = "revenue"
) -> DataFrame:
    w = _period_window(order_by, partition_by).rowsBetween(Window.unboundedPreceding, 0)
    return frame.withColumn("running_revenue", F.sum(revenue).over(w))


def moving_avg_revenue(
    frame: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    revenue: str = "revenue",
    periods: int = 7,
) -> DataFrame:
    """Mean of this row and up to ``periods - 1`` rows before it."""
    w = _period_window(order_by, partition_by).rowsBetween(-(periods - 1), 0)
    return frame.withColumn(
        "moving_avg_revenue", ratio(F.sum(revenue).over(w), F.count(revenue).over(w))
    )


def share_pct(frame: DataFrame, column: str, name: str) -> DataFrame:
    """Each row's percent of the column's total over all rows (a one-row total,
    inlined as a scalar subquery)."""
    total = frame.agg(F.sum(column).alias("_total"))
    return with_totals(frame, total).withColumn(name, percent(column, "_total")).drop("_total")


def rank_with_ties(frame: DataFrame, column: str, name: str, key: str) -> DataFrame:
    """``1 +`` rows with a strictly greater value (ties share a rank, null last);
    ``key`` makes the order total."""
    ranked = sequence(
        frame, [F.col(column).desc_nulls_last(), F.col(key).asc_nulls_first()], run_key=[column]
    )
    return ranked.select(*frame.columns, (F.col(RUN_START) + 1).cast("int").alias(name))


def top_flag(rank: str, n: int, label: str) -> Column:
    """``label`` when ``rank <= n``, else ``Other``; ties can admit more than ``n``."""
    return F.when(F.col(rank) <= n, label).otherwise("Other")
