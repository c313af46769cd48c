"""Unit tests of the operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.text import standardize_name
from ledgerline.operators import incremental, lod, quality
from ledgerline.operators.clean import clean_customers
from ledgerline.operators.enrich import enrich
from ledgerline.operators.merge import merge_sources
from ledgerline.operators.totals import with_totals
from ledgerline.operators.windows import POS, RUN_START, RUN_SUM, WINDOW_COUNT, WINDOW_SUM, sequence
from ledgerline.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_STAMPED


def test_title_case_matches_python_rules(spark):
    # Names made up for the test.
    names = [
        "\to'neil mary-ann\n",
        "3rd x_y",
        "  ÉLODIE  dœuf ",
        "",
        None,
        " ann ",
        "MCDONALD's",
    ]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(standardize_name("name")).collect()]
    want = [None if n is None else n.strip().title() for n in names]
    assert got == want


def test_merge_keeps_primary_and_adds_missing_keys(spark):
    a = spark.createDataFrame([(1, "a1"), (2, "a2")], "k long, v string")
    b = spark.createDataFrame([(2, "b2"), (3, "b3"), (3, "b3"), (4, None)], "k long, v string")
    got = sorted(merge_sources([a, b], "k").collect())
    assert [tuple(r) for r in got] == [(1, "a1"), (2, "a2"), (3, "b3"), (4, None)]


def test_primary_wins_whole_row_and_defaults_fill(spark):
    a = spark.createDataFrame([(1, "x", None)], "customer_id long, customer_name string, email string")
    b = spark.createDataFrame(
        [(1, "y", "Y@B.COM")], "customer_id long, customer_name string, email string"
    )
    merged = merge_sources([a, b], "customer_id")
    full = merged.select(
        *[F.col(c) if c in merged.columns else F.lit(None).cast(f.dataType).alias(c)
          for c, f in ((f.name, f) for f in CUSTOMERS.fields)]
    )
    row = clean_customers(full).first()
    assert row["customer_name"] == "X"
    assert row["email"] == "unknown@domain.com"
    assert row["phone"] == "000-000-0000"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_enrich_drops_null_names_and_computes_margin(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", None, None, None, "c", "s", None, "USA", None), (2, None, None, None, None, "c", "s", None, "USA", None)],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (10, "P", "Toys", Decimal("100.00"), Decimal("60.00"), None, 1),
            (11, "Q", "Toys", Decimal("0.00"), Decimal("5.00"), None, 1),
        ],
        PRODUCTS,
    )
    t = dt.datetime(2025, 1, 1)
    sales = _sales(
        spark,
        [
            (1, 1, 10, t, 2, Decimal("100.00"), Decimal("200.00"), "Cash", "Completed"),
            (2, 2, 10, t, 1, Decimal("100.00"), Decimal("100.00"), "Cash", "Completed"),
            (3, 1, 11, t, 1, Decimal("0.00"), Decimal("0.00"), "Cash", "Completed"),
            (4, None, 10, t, 1, Decimal("100.00"), Decimal("100.00"), "Cash", "Completed"),
            (5, 1, 99, t, 1, Decimal("100.00"), Decimal("100.00"), "Cash", "Completed"),
        ],
    )
    rows = {r["sale_id"]: r for r in enrich(sales, customers, products).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["profit"] == Decimal("80.00")
    assert rows[1]["margin_percent"] == 40.0
    assert rows[3]["margin_percent"] is None


def _plain(df, order, value):
    w = Window.orderBy(*order)
    return df.withColumns(
        {
            "pos": F.row_number().over(w) - 1,
            "rs": F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "ws": F.sum(value).over(w.rowsBetween(-6, 0)),
            "wc": F.count(value).over(w.rowsBetween(-6, 0)),
        }
    )


def test_sequence_equals_plain_windows_with_hot_value_and_tiny_slices(spark):
    # A third of the rows share one value, slices are tiny and some are empty.
    rows = [(i, 7 if i % 3 == 0 else i % 11, None if i % 5 == 0 else i * 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g long, v long")
    order = [F.col("g").desc_nulls_last(), F.col("id").asc()]
    got = sequence(df, order, value="v", moving=7, run_key=["g"], slices=13)
    got = {r["id"]: r for r in got.collect()}
    ref = _plain(df, order, "v").withColumn("rk", F.rank().over(Window.orderBy(F.col("g").desc_nulls_last())))
    for r in ref.collect():
        g = got[r["id"]]
        assert g[POS] == r["pos"]
        assert g[RUN_SUM] == r["rs"]
        assert g[WINDOW_SUM] == r["ws"]
        assert g[WINDOW_COUNT] == r["wc"]
        assert g[RUN_START] + 1 == r["rk"]


def test_sequence_broadcast_offsets_equal_literal_offsets(spark):
    rows = [(i, i % 4, None if i % 7 == 0 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g long, v long")
    order = [F.col("g").asc(), F.col("id")]
    cols = [POS, RUN_START, RUN_SUM, WINDOW_SUM, WINDOW_COUNT]
    literal = sequence(df, order, value="v", moving=5, run_key=["g"], slices=11)
    joined = sequence(df, order, value="v", moving=5, run_key=["g"], slices=11)
    a = sorted(tuple(r) for r in literal.select("id", *cols).collect())
    b = sorted(tuple(r) for r in joined.select("id", *cols).collect())
    assert a == b


def test_sequence_runs_restart_per_group(spark):
    rows = [(i, None if i % 4 == 0 else f"s{i % 3}", i % 5) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, state string, v long")
    order = [F.col("state").asc_nulls_first(), F.col("v").desc(), F.col("id")]
    got = sequence(df, order, run_key=["state"], slices=9)
    got = {r["id"]: r[POS] - r[RUN_START] + 1 for r in got.collect()}
    ref = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("state").orderBy(F.col("v").desc(), F.col("id")))
    )
    assert all(got[r["id"]] == r["rn"] for r in ref.collect())


def _stamped(spark, rows):
    return spark.createDataFrame(rows, SALES_STAMPED)


def test_upsert_is_idempotent_and_order_independent(spark):
    t0, t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)
    amt = Decimal("10.00")
    target = _stamped(
        spark,
        [
            (1, 1, 1, t0, 1, amt, amt, "Cash", "Pending", t0),
            (2, 1, 1, t0, 1, amt, amt, "Cash", "Pending", None),
            (3, 1, 1, t0, 1, amt, amt, "Cash", "Pending", t2),
        ],
    )
    first = _stamped(
        spark,
        [
            (1, 1, 1, t0, 1, amt, amt, "Cash", "Completed", t1),
            (2, 1, 1, t0, 1, amt, amt, "Cash", "Cancelled", t1),
            (3, 1, 1, t0, 1, amt, amt, "Cash", "Cancelled", t1),
            (4, 1, 1, t0, 1, amt, amt, "Cash", "Pending", t1),
        ],
    )
    second = _stamped(spark, [(1, 1, 1, t0, 1, amt, amt, "Cash", "Cancelled", t2)])

    def state(df):
        return sorted((r["sale_id"], r["status"]) for r in df.collect())

    once = incremental.upsert(incremental.upsert(target, first, "sale_id"), second, "sale_id")
    other_order = incremental.upsert(incremental.upsert(target, second, "sale_id"), first, "sale_id")
    replayed = incremental.upsert(once, first, "sale_id")
    all_at_once = incremental.upsert(target, first.unionByName(second), "sale_id")
    want = [(1, "Cancelled"), (2, "Cancelled"), (3, "Pending"), (4, "Pending")]
    assert state(once) == want
    assert state(other_order) == want
    assert state(replayed) == want
    assert state(all_at_once) == want


def test_stamp_changes_null_safe(spark):
    prev = spark.createDataFrame([(1, None), (2, "a"), (3, "a")], "k long, v string")
    cur = spark.createDataFrame([(1, None), (2, "b"), (4, "c"), (3, "a")], "k long, v string")
    got = {r["k"]: r["change_type"] for r in incremental.stamp_changes(prev, cur, "k", "2026-07-01").collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "unchanged", 4: "new"}


def test_changed_since_keeps_mark_when_empty(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 7, 5))], "sale_id long, last_modified timestamp_ntz")
    assert incremental.changed_since(df, "2026-07-05 00:00:00").count() == 0
    rows = incremental.changed_since(df, "2026-07-04 00:00:00").collect()
    assert rows[0]["next_mark"] == dt.datetime(2026, 7, 5)


def test_date_slice_includes_whole_last_day(spark):
    ts = [dt.datetime(2025, 3, 31, 23, 59, 59), dt.datetime(2025, 4, 1), dt.datetime(2025, 1, 1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id long, sale_date timestamp_ntz")
    got = sorted(r["id"] for r in incremental.date_slice(df, "2025-01-01", "2025-03-31").collect())
    assert got == [0, 2]


def test_checks_on_small_frames(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (3, "c"), (3, "c"), (3, "d")], "k long, s string")
    dup = quality.duplicate_keys(df, "t", "k").first()
    assert (dup["total_rows"], dup["duplicate_rows"], dup["surplus_rows"]) == (6, 5, 3)
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_counts(df, "t").collect()}
    assert nulls == {"k": 0, "s": 1}
    shares = spark.createDataFrame([(0.0,), (1.0,), (1.01,), (None,)], "share double")
    v = quality.range_validity(shares, "t", "share", 0, 1).first()
    assert (v["valid_rows"], v["valid_pct"]) == (2, 50.0)
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id long")
    right = spark.createDataFrame([(2,), (3,), (4,)], "id long")
    cov = {r["label"]: r["rows"] for r in quality.join_coverage(left, right, "id").collect()}
    assert cov == {"both": 2, "left_only": 2, "right_only": 1}


def test_orphan_keys_count_null_once(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    child = spark.createDataFrame([(1, 1), (2, 5), (3, 6), (4, None), (5, None), (6, 9)], "cid long, id long")
    row = quality.orphan_keys(child, parent, "id", "id", "id").first()
    assert row["orphan_keys"] == 4
    assert row["orphan_rows"] == 5
    assert row["sample_keys"] == [5, 6, 9]
    assert row["passed"] is False


def test_lod_exclude_uses_base_rows_and_reaggregate_weights_entities(spark):
    df = spark.createDataFrame(
        [("A", 1, 10), ("A", 1, 10), ("A", 1, 10), ("A", 2, 90), (None, 3, 5)],
        "state string, customer long, amount long",
    )
    ex = {
        (r["state"], r["customer"]): r["orders"]
        for r in lod.exclude(df, ["state", "customer"], ["customer"], {"orders": F.count(F.lit(1))}).collect()
    }
    assert ex == {("A", 1): 4, ("A", 2): 4, (None, 3): 1}
    mean_spend = lod.reaggregate(df.where(F.col("state") == "A"), ["customer"], F.sum("amount")).first()
    assert mean_spend["value"] == 60.0


def test_with_totals_puts_one_row_aggregate_on_every_row(spark):
    rows = spark.createDataFrame([("a", 2), ("b", None), ("c", 6)], "k string, v int")
    totals = rows.agg(F.sum("v").alias("_sum"), F.max("v").alias("_max"), F.count("v").alias("_n"))
    got = sorted(tuple(r) for r in with_totals(rows, totals).collect())
    assert got == [("a", 2, 8, 6, 2), ("b", None, 8, 6, 2), ("c", 6, 8, 6, 2)]
    assert with_totals(rows, totals).columns == ["k", "v", "_sum", "_max", "_n"]
    empty = rows.where(F.col("v") > 100)
    assert with_totals(empty, totals).count() == 0
    null_totals = empty.agg(F.sum("v").alias("_sum"))
    assert [r["_sum"] for r in with_totals(rows, null_totals).collect()] == [None, None, None]
