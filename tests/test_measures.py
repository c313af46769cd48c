"""The named measures agree with the reports built from them and with small cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.operators import measures as M
from ledgerline.plans import kpis
from ledgerline.plans.inputs import enriched_fact
from tests.conftest import table_folder


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_aggregate_measures_match_the_scorecard(spark):
    folder = table_folder("odd")
    fact = enriched_fact(spark, folder)
    got = fact.agg(
        M.total_revenue().alias("total_revenue"),
        M.completed_revenue().alias("completed_revenue"),
        M.revenue_per_customer().alias("revenue_per_customer"),
        M.total_profit().alias("total_profit"),
        M.profit_margin_pct().alias("profit_margin_pct"),
        M.profit_per_order().alias("profit_per_order"),
        M.total_orders().alias("total_orders"),
        M.completed_orders().alias("completed_orders"),
        M.completion_rate().alias("completion_rate"),
        M.avg_order_value().alias("avg_order_value"),
        M.completed_avg_order_value().alias("completed_avg_order_value"),
        M.units_sold().alias("units_sold"),
        M.avg_quantity().alias("avg_quantity"),
        M.completed_units().alias("completed_units"),
        M.total_customers().alias("total_customers"),
        M.active_customers().alias("active_customers"),
        M.orders_per_customer().alias("orders_per_customer"),
        M.products_sold().alias("products_sold"),
        M.credit_card_revenue().alias("credit_card_revenue"),
    ).crossJoin(M.retention_rate(fact)).first().asDict()
    want = kpis.kpi_scorecard(spark, folder).first().asDict()
    for name, value in want.items():
        assert _close(got[name], value), name


def test_table_calculations_on_a_small_frame(spark):
    frame = spark.createDataFrame(
        [("2024-01", 100), ("2024-02", None), ("2024-03", 50), ("2024-04", 150)],
        "month string, revenue long",
    )
    out = M.moving_avg_revenue(
        M.running_revenue(M.mom_growth(frame, ["month"]), ["month"]), ["month"], periods=2
    )
    rows = {r["month"]: r for r in out.collect()}
    assert rows["2024-03"]["mom_growth"] is None
    assert _close(rows["2024-04"]["mom_growth"], 2.0)
    assert rows["2024-04"]["running_revenue"] == 300
    assert _close(rows["2024-03"]["moving_avg_revenue"], 50.0)
    ranked = {
        r["month"]: r["rank"]
        for r in M.rank_with_ties(
            frame.fillna(150, ["revenue"]), "revenue", "rank", "month"
        ).collect()
    }
    assert ranked == {"2024-01": 3, "2024-02": 1, "2024-03": 4, "2024-04": 1}


def test_entity_measures(spark):
    folder = table_folder("odd")
    fact = enriched_fact(spark, folder)
    states = {r["state"]: r for r in M.state_measures(fact).collect()}
    want = {r["state"]: r for r in kpis.state_kpis(spark, folder).collect()}
    assert states.keys() == want.keys()
    assert all(states[s]["state_revenue_rank"] == want[s]["state_revenue_rank"] for s in states)
    products = M.product_measures(fact)
    assert products.where(F.col("top_product_flag") == "Top 20%").count() >= 1
