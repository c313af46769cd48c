"""Property tests: whole-table orders and upserts do not depend on partitioning,
batching or replays, and grand totals equal plain sums over any partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import incremental
from ledgerline.operators.totals import with_totals
from ledgerline.operators.windows import POS, RUN_START, RUN_SUM, WINDOW_SUM, sequence

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=rows_strategy, slices=st.integers(1, 9), moving=st.integers(2, 5))
def test_sequence_matches_plain_windows(spark, rows, slices, moving):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    order = [F.col("g").asc_nulls_first(), F.col("id")]
    got = {
        r["id"]: r
        for r in sequence(df, order, value="v", moving=moving, run_key=["g"], slices=slices).collect()
    }
    w = Window.orderBy(*order)
    ref = df.select(
        "id",
        (F.row_number().over(w) - 1).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.sum("v").over(w.rowsBetween(-(moving - 1), 0)).alias("ws"),
        (F.rank().over(Window.orderBy(F.col("g").asc_nulls_first())) - 1).alias("rk"),
    ).collect()
    for r in ref:
        g = got[r["id"]]
        assert (g[POS], g[RUN_SUM], g[WINDOW_SUM], g[RUN_START]) == (r["pos"], r["rs"], r["ws"], r["rk"])


change_strategy = st.lists(
    st.tuples(st.integers(1, 8), st.integers(0, 5), st.sampled_from(["Completed", "Cancelled", "Pending"])),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(changes=change_strategy, cut=st.integers(0, 25))
def test_upsert_batches_in_any_split_and_replays_agree(spark, changes, cut):
    base = dt.datetime(2026, 7, 1)
    # A sale's version is fixed by its stamp, so equal stamps are equal rows.
    rows = {(sid, stamp): (sid, f"{status}-{sid}-{stamp}") for sid, stamp, status in changes}
    change_rows = [(sid, status, base + dt.timedelta(days=stamp)) for (sid, stamp), (_, status) in rows.items()]
    schema = "sale_id long, status string, last_modified timestamp_ntz"
    target = spark.createDataFrame(
        [(i, "orig", base + dt.timedelta(days=2)) for i in range(1, 5)], schema
    )
    all_changes = spark.createDataFrame(change_rows, schema)
    first = spark.createDataFrame(change_rows[:cut], schema)
    second = spark.createDataFrame(change_rows[cut:], schema)

    def state(df):
        return sorted(tuple(r) for r in df.collect())

    at_once = state(incremental.upsert(target, all_changes, "sale_id"))
    split = incremental.upsert(incremental.upsert(target, first, "sale_id"), second, "sale_id")
    reversed_split = incremental.upsert(incremental.upsert(target, second, "sale_id"), first, "sale_id")
    replayed = incremental.upsert(split, all_changes, "sale_id")
    assert state(split) == at_once
    assert state(reversed_split) == at_once
    assert state(replayed) == at_once


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 7))
def test_with_totals_equals_plain_sums(spark, rows, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g long, v long")
    df = df.repartition(parts)
    totals = df.agg(
        F.sum("v").alias("_sum"), F.count("v").alias("_n"), F.count_distinct("g").alias("_groups")
    )
    values = [v for _, v in rows if v is not None]
    expected = (
        sum(values) if values else None,
        len(values),
        len({g for g, _ in rows if g is not None}),
    )
    got = with_totals(df, totals).collect()
    assert sorted(r["id"] for r in got) == list(range(len(rows)))
    assert all((r["_sum"], r["_n"], r["_groups"]) == expected for r in got)
