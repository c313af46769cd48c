"""Boundary cases of the calendar, rounding, flag, retention and percentile rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.dates import days_until, months_crossed, recency_band
from ledgerline.functions.numeric import exact_percent_2dp, ratio
from ledgerline.operators import measures as M
from ledgerline.operators.windows import RUN_START, TOTAL, sequence
from ledgerline.session import cluster_settings

AS_OF = dt.date(2026, 7, 1)


def test_recency_band_boundaries(spark):
    days = [30, 31, 90, 91, 180, 181, None]
    rows = [(None if d is None else dt.datetime.combine(AS_OF - dt.timedelta(days=d), dt.time(23, 59)),) for d in days]
    df = spark.createDataFrame(rows, "sale_date timestamp_ntz")
    got = [r[0] for r in df.select(recency_band(days_until("sale_date", AS_OF))).collect()]
    assert got == ["Recent", "Active", "Active", "At Risk", "At Risk", "Churned", "Churned"]


def test_months_crossed_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 31), dt.datetime(2025, 2, 1)), (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 31)),
         (dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(months_crossed("a", "b")).collect()] == [1, 1, 0]


def test_report_rounding_is_exact_half_up_and_division_is_null_safe(spark):
    df = spark.createDataFrame(
        [(Decimal("0.125"), Decimal("100.00")), (Decimal("1.015"), Decimal("100.00")),
         (Decimal("-0.125"), Decimal("100.00")), (Decimal("5.00"), Decimal("0.00"))],
        "n decimal(10,3), d decimal(10,2)",
    )
    got = [r[0] for r in df.select(exact_percent_2dp("n", "d")).collect()]
    assert got == [0.13, 1.02, -0.13, None]
    assert df.select(ratio("n", "d")).collect()[3][0] is None


def test_near_best_seller_flag_and_retention(spark):
    fact = spark.createDataFrame(
        [(1, 1, 10, Decimal("100.00")), (2, 2, 11, Decimal("80.00")), (3, 2, 12, Decimal("79.00"))],
        "sale_id long, customer_id long, product_id long, total_amount decimal(10,2)",
    ).withColumns({"quantity": F.lit(1), "profit": F.lit(Decimal("1.00"))})
    flags = {r["product_id"]: r["top_product_flag"] for r in M.product_measures(fact).collect()}
    assert flags == {10: "Top 20%", 11: "Top 20%", 12: "Other"}
    assert M.retention_rate(fact).first()[0] == 50.0


def test_percent_rank_ties(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", 3)], "state string, revenue long")
    ranked = sequence(df, [F.col("revenue").asc(), F.col("state")], run_key=["revenue"], slices=3)
    got = {
        r["state"]: r["p"]
        for r in ranked.select("state", (F.col(RUN_START) / (F.col(TOTAL) - 1)).alias("p")).collect()
    }
    assert got == {"a": 0.0, "b": 1 / 3, "c": 1 / 3, "d": 1.0}


def test_cluster_settings_size_partitions_to_the_input():
    big = cluster_settings(100 * 1024**4)
    assert big["spark.sql.files.maxPartitionBytes"] == str(512 * 1024**2)
    assert big["spark.sql.shuffle.partitions"] == "102400"
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "102400"
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * 1024**2)
    assert cluster_settings(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
