"""Hand-built cases for merging, joining, filtering, sorting and scoring."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numeric import exact_percent_2dp
from ledgerline.functions.text import standardize_name
from ledgerline.operators import quality, reconcile
from ledgerline.operators.clean import clean_customers
from ledgerline.operators.incremental import upsert
from ledgerline.operators.merge import merge_sources, stack_sources
from ledgerline.operators.windows import number_within, sequence
from ledgerline.plans.checks import log_failed_checks
from ledgerline.schemas import CUSTOMERS, SALES_STAMPED
from ledgerline.sources.versions import latest_committed
from ledgerline.sources.warehouse import load_batch
from ledgerline.streaming.refresh import refresh_sales_target


def _customers(spark, rows):
    full = [(cid, name, email) + (None,) * 7 for cid, name, email in rows]
    return spark.createDataFrame(full, CUSTOMERS)


def test_dedup_then_defaults(spark):
    # Names and addresses made up for the test.
    a = _customers(spark, [(1, "ann", "A@X.COM"), (2, "bob", None), (3, "cy", "c@x.com")])
    b = _customers(spark, [(3, "cy old", "old@x.com")])
    stacked = stack_sources([a, b])
    assert stacked.count() == 4
    merged = clean_customers(merge_sources([a, b], "customer_id"))
    rows = {r["customer_id"]: r for r in merged.collect()}
    assert len(rows) == 3
    assert rows[2]["email"] == "unknown@domain.com"
    assert rows[1]["email"] == "a@x.com"
    assert rows[3]["customer_name"] == "Cy"


def test_filtered_merge_keeps_the_primary_source_in_charge(spark):
    primary = spark.createDataFrame([(7, "Pending"), (8, "Completed")], "k long, status string")
    backup = spark.createDataFrame(
        [(7, "Completed"), (9, "Completed"), (9, "Completed"), (10, None)], "k long, status string"
    )
    done = merge_sources([primary, backup], "k", rows=lambda s: s.where("status = 'Completed'"))
    assert sorted(r.k for r in done.collect()) == [8, 9]


def test_enriched_sales_drop_unknown_parents(spark):
    sales = spark.createDataFrame([(i, c, p) for i, c, p in ((1, 31, 70), (2, 99, 70), (3, 31, None))], "sale_id long, customer_id long, product_id long")
    parents = spark.createDataFrame([(31,), (32,)], "customer_id long")
    orphans = quality.orphan_keys(sales, parents, "customer_id", "customer_id", "customer_id").first()
    assert (orphans["orphan_keys"], orphans["sample_keys"]) == (1, [99])


def test_scores_of_uneven_columns(spark):
    left = spark.createDataFrame([(5,), (6,), (7,)], "id long")
    right = spark.createDataFrame([(5,), (5,), (5,), (7,)], "id long")
    assert quality.join_cardinality(left, left.join(right, "id")).first()["outcome"] == "extra"
    codes = spark.createDataFrame([(c,) for c in ("x", "x", "y", None)], "code string")
    score = quality.column_quality(codes, "t").first()
    assert (score["null_percent"], score["uniqueness_pct"]) == (25.0, 50.0)
    cells = spark.createDataFrame([(None, None), (1, None)], "a int, b int")
    assert quality.table_completeness(cells, "t").first()["completeness_pct"] == 25.0


@pytest.mark.parametrize(
    ("name", "titled"),
    [
        ("\u01c6emal o'neil", "\u01c5emal O'Neil"),
        ("\u00dfeta 3rd", "Sseta 3Rd"),
        ("MARY-ANN", "Mary-Ann"),
        ("  \u00e9lan\t", "\u00c9lan"),
        ("", ""),
        (None, None),
    ],
)
def test_names_in_title_case_stay_as_they_are(spark, name, titled):
    names = spark.createDataFrame([(name,)], "n string").select(standardize_name("n").alias("n"))
    assert names.first().n == titled
    assert names.select(standardize_name("n")).first()[0] == titled


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [("1234499.97", "10000000.00", 12.34), ("0.05", "1000.00", 0.01), ("-0.05", "1000.00", -0.01), ("1", "0", None), ("0", "3", 0.0), (None, "1", None)],
)
def test_percentages_are_rounded_once(spark, part, whole, expected):
    row = spark.sql(f"SELECT CAST({part or 'NULL'} AS DECIMAL(20, 2)) n, CAST({whole} AS DECIMAL(20, 2)) d")
    assert row.select(exact_percent_2dp("n", "d")).first()[0] == expected


def test_a_second_load_of_a_batch_adds_nothing(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    load = [load_batch(spark, batch, f"{tmp_path}/t", batch.schema, "k", "t") for _ in range(2)]
    assert [r.accepted for r in load] == [True, False]
    assert spark.read.parquet(f"{tmp_path}/t").count() == 2


def test_positions_of_far_timestamps(spark):
    days = [dt.datetime(9999, 12, 31), None, dt.datetime(1, 1, 1), dt.datetime(2025, 5, 5, 1, 2, 3, 4)]
    rows = spark.createDataFrame([(i, t, 2**60 + i) for i, t in enumerate(days)], "i long, t timestamp_ntz, big long")
    found = {r.i: (r.seq_pos, r.t, r.big) for r in sequence(rows, [F.col("t"), F.col("i")], run_key=["t"]).collect()}
    assert found == {i: (pos, days[i], 2**60 + i) for i, pos in ((1, 0), (2, 1), (3, 2), (0, 3))}


def test_numbers_go_on_over_blocks_in_groups_with_nulls(spark):
    groups = ["a", None, "a", None, None, "b", "a", None]
    rows = sequence(spark.createDataFrame(list(enumerate(groups)), "i long, g string"), [F.col("i")])
    numbers = {r.i: r.n for r in number_within(rows, ["g"], "n", block_rows=3).collect()}
    assert numbers == {i: groups[: i + 1].count(g) for i, g in enumerate(groups)}


def test_a_running_sum_beyond_64_bits_fails(spark):
    rows = spark.createDataFrame([(i, 2**62) for i in range(3)], "i long, v long").coalesce(1)
    with pytest.raises(Exception, match="64 bits"):
        sequence(rows, [F.col("i")], value="v", slices=1).collect()


def test_only_a_missing_path_means_no_version(spark, tmp_path):
    assert latest_committed(spark, f"{tmp_path}/none") is None
    with pytest.raises(Exception):
        latest_committed(spark, "nosuchscheme://store/table")


def test_change_feed_of_several_files_resumes(spark, tmp_path):
    def change(sale, status, day):
        row = (sale, 1, 1, dt.datetime(2025, 1, 1), 1, None, None, "Cash", status, dt.datetime(2026, 7, day))
        return spark.createDataFrame([row], SALES_STAMPED)

    feed, start = f"{tmp_path}/changes.parquet", change(1, "Pending", 1)
    change(1, "Completed", 2).write.parquet(feed)
    first = refresh_sales_target(spark, feed, start, f"{tmp_path}/state")
    assert [(r.sale_id, r.status) for r in first.collect()] == [(1, "Completed")]
    change(2, "Pending", 3).union(change(1, "Cancelled", 4)).write.mode("append").parquet(feed)
    second = refresh_sales_target(spark, feed, start, f"{tmp_path}/state")
    batch = upsert(start, spark.read.parquet(feed), "sale_id")
    assert sorted(second.collect()) == sorted(batch.collect())
    assert {(r.sale_id, r.status) for r in second.collect()} == {(1, "Cancelled"), (2, "Pending")}


def test_failed_checks_are_logged_once(spark, caplog):
    report = spark.createDataFrame(
        [("duplicates", "sales", "sale_id", 4, False), ("duplicates", "products", "product_id", 0, True)],
        "check string, table_name string, subject string, observed long, passed boolean",
    )
    with caplog.at_level("ERROR"):
        assert len(log_failed_checks(report)) == 2
    assert [r.getMessage() for r in caplog.records] == ["check duplicates failed on sales.sale_id: observed 4"]


def test_key_diff_and_profiles(spark):
    raw = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    done = spark.createDataFrame([(2,), (3,), (4,)], "k long")
    diff = {(r["key_value"], r["side"]) for r in reconcile.key_diff(raw, done, "k", "e").collect()}
    assert diff == {(1, "missing_in_transformed"), (4, "extra_in_transformed")}
    df = spark.createDataFrame(
        [("b",), ("a",), ("b",), (None,), ("c",), ("a",)], "status string"
    )
    prof = [(r["value"], r["value_count"], r["value_rank"]) for r in reconcile.column_profile(df, "status").orderBy("value_rank").collect()]
    assert prof == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    first = reconcile.column_profile(df, "status").first()
    assert (first["total_records"], first["unique_values"], first["null_count"]) == (6, 3, 1)


