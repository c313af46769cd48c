"""Version history, source conflicts, restated months and fixed-level measures on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.incremental import upsert, version_history
from ledgerline.operators.lod import fixed
from ledgerline.operators.reconcile import source_conflicts
from ledgerline.plans import extracts, reconciliation
from ledgerline.plans.extracts import add_fixed_measures
from ledgerline.plans.inputs import enriched_fact
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import staged
from tests.conftest import normalized, table_folder

ROWS = "sale_id long, status string, last_modified timestamp_ntz"


def at(hour):
    return dt.datetime(2026, 7, 1, hour) if hour is not None else None


def test_versions_with_late_repeated_and_replacing_changes(spark):
    target = spark.createDataFrame([(1, "Pending", at(5)), (2, "Pending", None), (3, "Pending", at(5)), (4, None, None)], ROWS)
    changes = [(1, "Late", at(3)), (1, "Completed", at(9)), (1, "Completed", at(9)), (2, None, at(1)), (2, "Cancelled", at(2)), (3, "Replaced", at(5)), (9, "New", at(4))]
    want = {
        (1, 1, "Late", 5, False, None), (1, 2, "Pending", 9, False, "Late"), (1, 3, "Completed", None, True, "Pending"),
        (2, 1, "Pending", 1, False, None), (2, 2, None, 2, False, "Pending"), (2, 3, "Cancelled", None, True, None),
        (3, 1, "Replaced", None, True, None), (4, 1, None, None, True, None), (9, 1, "New", None, True, None),
    }
    for seed in range(3):
        random.Random(seed).shuffle(changes)
        feed = spark.createDataFrame(changes, ROWS)
        history = version_history(target, feed, "sale_id", "status")
        rows = history.collect()
        got = {(r.sale_id, r.version, r.status, r.valid_to and r.valid_to.hour, r.is_current, r.previous_status) for r in rows}
        assert got == want and len(rows) == len(want)
        current = history.where("is_current").select(*target.columns)
        assert normalized(current.collect()) == normalized(upsert(target, feed, "sale_id").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_versions_are_the_refreshed_sales(spark, folder):
    path = table_folder(folder)
    target, feed = (read_table(spark, path, t) for t in ("purchases_a", "sale_changes"))
    current = extracts.sale_history(spark, path).where("is_current").select(*target.columns)
    assert normalized(current.collect()) == normalized(upsert(target, feed, "sale_id").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_swapping_the_systems_swaps_values_and_labels_only(spark, folder):
    path = table_folder(folder)
    swapped = {
        f"{name}_{'ba'['ab'.index(side)]}": read_table(spark, path, f"{name}_{side}").dropDuplicates([key])
        for name, key in (("customers", "customer_id"), ("products", "product_id"), ("purchases", "sale_id"))
        for side in "ab"
    }
    label = F.when(F.col("conflict") == "different", "different").otherwise(
        F.when(F.col("conflict") == "missing_in_a", "missing_in_b").otherwise("missing_in_a")
    )
    back = reconciliation.source_conflicts(spark, swapped).select(
        "entity", "key_value", "column_name", label, F.col("value_b"), F.col("value_a")
    )
    assert normalized(back.collect()) == normalized(reconciliation.source_conflicts(spark, path).collect())


def test_conflicts_tell_empty_from_missing_and_count_copies_once(spark):
    a = spark.createDataFrame([(1, "x", None), (2, "", at(1)), (3, "only a", None)], "k long, s string, t timestamp_ntz")
    b = spark.createDataFrame([(1, "X", None), (1, "X", None), (2, None, at(1))], "k long, s string, t timestamp_ntz")
    rows = source_conflicts(a, b, "k", "things").collect()
    assert {tuple(r) for r in rows} == {("things", 1, "s", "different", "x", "X"), ("things", 2, "s", "missing_in_b", "", None)}
    assert len(rows) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_months_add_up(spark, folder):
    rows = extracts.monthly_restatement(spark, table_folder(folder)).collect()
    assert rows and any(r.revenue_added for r in rows)
    for r in rows:
        assert r.revenue_after == r.revenue_before + r.revenue_added - r.revenue_removed + r.revenue_repriced


def test_fixed_levels_are_null_safe_and_use_the_given_rows(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), (None, 1, 5), (None, 2, 7)], "g string, h int, v int")
    levels = [(["g"], {"by_g": F.sum("v")}), (["h"], {"by_h": F.sum("v")}), ([], {"of_all": F.sum("v")})]
    rows = {(r.g, r.h): (r.by_g, r.by_h, r.of_all) for r in fixed(df, levels).collect()}
    assert rows == {("a", 1): (5, 7, 17), ("a", 2): (5, 10, 17), (None, 1): (12, 7, 17), (None, 2): (12, 10, 17)}


def test_one_very_large_customer_is_summed_before_any_join(spark):
    fact = enriched_fact(spark, table_folder("sf0.01")).withColumn("customer_id", F.lit(1).cast("long"))
    fact = fact.withColumns({c: F.lit("x") for c in ("city", "state", "country")})
    rows = add_fixed_measures(fact)
    total, orders = fact.agg(F.sum("total_amount"), F.count("*")).first()
    assert [tuple(r) for r in rows.select("customer_revenue", "state_revenue", "customer_orders", "state_customers").distinct().collect()] == [(total, total, orders, 1)]
    assert rows.count() == orders


def test_sales_are_not_shuffled_to_meet_small_tables(spark):
    fact = staged(enriched_fact(spark, table_folder("sf0.01")))
    plan = add_fixed_measures(fact)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_sales_of_one_customer_in_two_cities_are_not_multiplied(spark):
    fact = enriched_fact(spark, table_folder("sf0.01")).where("customer_id is not null")
    fact = staged(fact.withColumn("city", F.when(F.col("sale_id") % 2 == 0, "x")))
    rows = add_fixed_measures(fact)
    assert rows.count() == fact.count()
    orders = {r.customer_id: r["count"] for r in fact.groupBy("customer_id").count().collect()}
    assert all(orders[r.customer_id] == r.customer_orders for r in rows.select("customer_id", "customer_orders").collect())
