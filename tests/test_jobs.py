"""Jobs that write: round trips, checked loads, streaming restarts and approximate bounds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from pyspark.sql import functions as F

from ledgerline.plans import consolidation, extracts, reports
from ledgerline.plans.sql import reference_sql
from ledgerline.schemas import CUSTOMERS
from ledgerline.sources.csv import read_csv, write_csv
from ledgerline.streaming import refresh
from tests.conftest import duck, normalized, table_folder

SF = "sf0.01"


def _rows(df, key):
    return normalized(df.orderBy(key).collect())


def test_csv_round_trip_keeps_text_and_types(spark):
    # Values made up for the test: a zip with leading zeros, a comma, a quote,
    # a line break and surrounding spaces.
    rows = [
        (1, "Ann", "a@b.c", "555", " 1 Main St, \"Apt\" 2\nRear ", "X", "CA", "00501", "USA", dt.date(2020, 1, 2)),
        (2, "", None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMERS)
    got = {r["customer_id"]: r for r in back.collect()}
    assert got[1]["zip_code"] == "00501"
    assert got[1]["address"] == rows[0][4]
    assert got[1]["registration_date"] == dt.date(2020, 1, 2)
    assert got[2]["customer_name"] is None


def test_export_enriched_csv_equals_fact(spark):
    folder = table_folder(SF)
    back = consolidation.export_enriched_csv(spark, folder)
    fact = consolidation.consolidate_plan(spark, folder).select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
          for c, t in consolidation.consolidate_plan(spark, folder).dtypes]
    )
    assert back.count() == fact.count()
    assert _rows(back, "sale_id") == _rows(fact, "sale_id")


def test_load_checked_batch_rejects_whole_batches(spark, tmp_path):
    folder = table_folder(SF)
    report = {r["table_name"]: r for r in consolidation.load_checked_batch(spark, folder).collect()}
    assert report["customers"]["accepted"] and report["products"]["accepted"]
    # purchases_a refers to customers missing from customers_a, so its batch is refused whole.
    con = duck(folder)
    unknown = con.sql(
        "SELECT count(*) FROM purchases_a WHERE customer_id IS NOT NULL "
        "AND customer_id NOT IN (SELECT customer_id FROM customers_a)"
    ).fetchall()[0][0]
    assert report["sales"]["accepted"] == (unknown == 0)
    assert report["sales"]["rows_loaded"] == (report["sales"]["rows_in"] if unknown == 0 else 0)


def test_incremental_refresh_resumes_and_equals_upsert(spark):
    folder = table_folder(SF)
    state = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "state")
    first = refresh.incremental_refresh(spark, folder, state)
    again = refresh.incremental_refresh(spark, folder, state)
    con = duck(folder)
    want = normalized(con.sql(reference_sql("upsert_changes")).fetchall())
    assert normalized(first.collect()) == want
    assert normalized(again.collect()) == want


def test_streaming_monthly_extract_matches_latest_versions(spark):
    folder = table_folder("odd")
    state = os.path.join(tempfile.mkdtemp(prefix="extract-"), "state")
    got = refresh.streaming_monthly_extract(spark, folder, state)
    sql = """
        WITH v AS (
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY last_modified DESC) AS rn
                FROM sale_changes) WHERE rn = 1)
        SELECT strftime(sale_date, '%Y-%m') AS month, customer_id, product_id,
               sum(total_amount) AS monthly_revenue, count(*) AS order_count
        FROM v GROUP BY ALL
    """
    want = normalized(duck(folder).sql(sql).fetchall())
    assert normalized(got.collect()) == want
    # A restart with nothing new changes nothing.
    assert normalized(refresh.streaming_monthly_extract(spark, folder, state).collect()) == want


def test_nightly_refresh_equals_consolidate_of_upserted_sales(spark):
    folder = table_folder(SF)
    got = extracts.nightly_refresh(spark, folder)
    refreshed = extracts.upsert_changes(spark, folder)
    want = consolidation.consolidate_plan(spark, folder, refreshed)
    assert _rows(got, "sale_id") == _rows(want, "sale_id")


def test_write_extract_prunes_to_one_month(spark):
    folder = table_folder(SF)
    written = extracts.write_extract(spark, folder)
    one = written.where(F.col("sale_month") == "2025-03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_month" in plan
    assert written.count() == consolidation.consolidate_plan(spark, folder).count()


def test_archive_split_puts_each_sale_in_one_part(spark):
    folder = table_folder("odd")
    parts = extracts.archive_split(spark, folder)
    assert parts.count() == parts.select("sale_id").distinct().count()
    bad = parts.where(
        ((F.col("part") == "archive") & ~(F.col("sale_date") < F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")))
    ).count()
    assert bad == 0


def test_approx_queries_within_bounds(spark):
    folder = table_folder("odd")
    con = duck(folder)
    approx = {r["month"]: r for r in reports.approx_monthly_unique_customers(spark, folder).collect()}
    exact = dict(
        con.sql(
            "WITH " + reference_sql("executive_summary").split("WITH ", 1)[1].split("SELECT strftime")[0]
            + "SELECT strftime(sale_date, '%Y-%m'), count(DISTINCT customer_id) FROM m_sales "
            "WHERE status = 'Completed' AND sale_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for month, n in exact.items():
        assert abs(approx[month]["unique_customers_approx"] - n) <= 0.05 * n
    pct = reports.approx_product_revenue_percentile(spark, folder).collect()
    exact_rank = {r["product_id"]: r["revenue_percentile"] for r in reports.product_performance(spark, folder).collect()}
    ordered = sorted(pct, key=lambda r: r["total_revenue"])
    for a, b in zip(ordered, ordered[1:]):
        assert a["revenue_percentile_approx"] <= b["revenue_percentile_approx"]
    for r in pct:
        assert abs(r["revenue_percentile_approx"] - exact_rank[r["product_id"]]) <= 0.01




def test_consolidation_run_logs_the_stage_counts(spark, tmp_path):
    folder = table_folder("odd")
    run = consolidation.run_consolidation(spark, folder, str(tmp_path / "out"))
    want = {
        (e, s): n
        for e, s, n in duck(folder).sql(reference_sql("stage_counts")).fetchall()
    }
    got = {k: v for k, v in run.counts.items() if k in want}
    assert got == want
    fact, customers, products = consolidation.read_run(spark, run)
    assert fact.count() == want[("sales", "final")]
    assert customers.count() == want[("customers", "dedup")]
    assert products.count() == want[("products", "dedup")]


def test_reconcile_report_has_ten_sections_matching_compare_stages(spark):
    from ledgerline.plans import reconciliation

    folder = table_folder("odd")
    report = reconciliation.reconcile_report(spark, folder)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {
        "customers_comparison", "products_comparison", "sales_comparison",
        "customer_mismatches", "product_mismatches", "sales_mismatches",
        "customer_fk_analysis", "product_fk_analysis",
        "sales_status_distribution", "product_category_distribution",
    }
    stages = {r["entity"]: r for r in reconciliation.compare_stages(spark, folder).collect()}
    got = {
        (r["section"], r["metric"]): r["value"]
        for r in report.where(F.col("section").endswith("_comparison")).collect()
    }
    for entity, row in stages.items():
        for metric in ("raw_record_count", "transformed_record_count", "null_values_raw"):
            assert got[(f"{entity}_comparison", metric)] == row[metric]


def test_nightly_refresh_second_run_resumes_from_the_mark(spark):
    folder = table_folder("odd")
    state = os.path.join(tempfile.mkdtemp(prefix="nightly-"), "state")
    first = extracts.nightly_refresh(spark, folder, state)
    mark = extracts.read_mark(spark, state)
    con = duck(folder)
    assert mark == con.sql("SELECT max(last_modified) FROM sale_changes").fetchall()[0][0]
    second = extracts.nightly_refresh(spark, folder, state)
    assert _rows(second, "sale_id") == _rows(first, "sale_id")
    assert extracts.read_mark(spark, state) == mark


def test_each_run_adds_a_committed_version(spark, tmp_path):
    from ledgerline.sources.versions import latest_committed

    folder = table_folder(SF)
    output = str(tmp_path / "fact")
    first = consolidation.run_consolidation(spark, folder, output)
    assert latest_committed(spark, output) == first.fact_path.rsplit("/", 1)[0]
    second = consolidation.run_consolidation(spark, folder, output)
    assert latest_committed(spark, output) == second.fact_path.rsplit("/", 1)[0]
    # The earlier version is kept, untouched.
    assert spark.read.parquet(first.fact_path).count() == spark.read.parquet(second.fact_path).count()
