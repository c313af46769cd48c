"""Plan checks: filters reach the Parquet scans, scans read only the needed
columns, no Python UDF runs in the reports, no window over the sales
puts the whole table into one task, and grand totals reach rows without a
cross product."""

from __future__ import annotations

from ledgerline.plans import checks, kpis, reconciliation, reports
from tests.conftest import table_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_into_the_scans(spark):
    plan = _plan(reports.executive_summary(spark, table_folder("sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.monthly_trend(spark, table_folder("sf0.01")))
    for line in plan.splitlines():
        if "purchases_a.parquet" in line and "ReadSchema" in line:
            assert "payment_method" not in line and "customer_id" not in line


def test_no_single_partition_window_over_sales(spark):
    folder = table_folder("sf0.01")
    for df in (
        reports.running_totals(spark, folder),
        reports.customer_ranking(spark, folder),
        kpis.customer_share_rank(spark, folder),
        reports.customer_state_rank_history(spark, folder),
    ):
        plan = _plan(df)
        assert "Window [" not in plan or "SinglePartition" not in plan


def test_grand_totals_need_no_cross_product(spark):
    folder = table_folder("sf0.01")
    for query in (
        kpis.kpi_scorecard,
        kpis.product_kpis,
        kpis.category_kpis,
        kpis.payment_mix,
        kpis.customer_share_rank,
        kpis.product_share_rank,
        checks.orphan_keys,
        checks.join_cardinality,
        reconciliation.compare_stages,
        reconciliation.orphan_profile,
        reconciliation.column_profile,
    ):
        plan = _plan(query(spark, folder))
        assert "CartesianProduct" not in plan, query.__name__
        assert "NestedLoopJoin" not in plan, query.__name__
