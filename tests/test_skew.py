"""A key holding a third of the rows changes nothing in the results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.merge import merge_sources
from ledgerline.operators.windows import POS, RUN_SUM, sequence
from ledgerline.schemas import SALES


def test_hot_key_copies_and_hot_customer(spark):
    t = dt.datetime(2025, 1, 1)
    amt = Decimal("10.00")
    primary = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else i, 5, t + dt.timedelta(hours=i % 7), 1, amt, amt, "Cash", "Completed")
         for i in range(1, 301)],
        SALES,
    )
    # A third of the secondary rows are copies of one sale.
    secondary = spark.createDataFrame(
        [(1000, 2, 5, t, 1, amt, amt, "Cash", "Completed")] * 150
        + [(1000 + i, 3, 5, t, 1, amt, amt, "Cash", "Completed") for i in range(1, 301)],
        SALES,
    )
    merged = merge_sources([primary, secondary], "sale_id")
    assert merged.count() == 300 + 301
    assert merged.where(F.col("sale_id") == 1000).count() == 1
    order = [F.col("sale_date"), F.col("sale_id")]
    got = {r["sale_id"]: (r[POS], r[RUN_SUM]) for r in sequence(merged, order, value="total_amount", slices=5).collect()}
    w = Window.orderBy(*order)
    ref = merged.select(
        "sale_id",
        (F.row_number().over(w) - 1).alias("p"),
        F.sum("total_amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
    ).collect()
    assert all(got[r["sale_id"]] == (r["p"], r["s"]) for r in ref)
    per_customer = {r[0]: r[1] for r in merged.groupBy("customer_id").count().collect()}
    assert per_customer[1] == 101
