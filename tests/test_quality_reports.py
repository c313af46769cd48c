"""Quality reports over the odd tables against brute-force pandas counts."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from ledgerline.plans import checks
from tests.conftest import SOURCE_TABLES, table_folder


def _frames(folder):
    return {t: pq.read_table(f"{folder}/{t}.parquet").to_pandas() for t in SOURCE_TABLES}


def test_null_counts_column_quality_and_completeness(spark):
    folder = table_folder("odd")
    frames = _frames(folder)
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in checks.null_counts(spark, folder).collect()}
    quality = {(r["table_name"], r["column_name"]): r for r in checks.column_quality(spark, folder).collect()}
    complete = {r["table_name"]: r for r in checks.table_completeness(spark, folder).collect()}
    for table, df in frames.items():
        rows = len(df)
        cells = 0
        for col in df.columns:
            n_null = int(df[col].isna().sum())
            assert nulls[(table, col)] == n_null
            distinct = df[col].dropna().nunique()
            q = quality[(table, col)]
            assert q["total_rows"] == rows
            assert math.isclose(q["null_percent"], 100 * n_null / rows)
            assert math.isclose(q["uniqueness_pct"], 100 * distinct / rows)
            cells += rows - n_null
        c = complete[table]
        assert c["total_cells"] == rows * len(df.columns)
        assert c["non_null_cells"] == cells


def test_schema_diff_reads_the_stored_schemas(spark):
    folder = table_folder("odd")
    frames = _frames(folder)
    got = {(r["left_table"], r["right_table"], r["column_name"], r["side"]) for r in checks.schema_diff(spark, folder).collect()}
    want = set()
    for left, right in checks.SCHEMA_PAIRS:
        lc, rc = set(frames[left].columns), set(frames[right].columns)
        want |= {(left, right, c, "only_left") for c in lc - rc}
        want |= {(left, right, c, "only_right") for c in rc - lc}
    assert got == want
    assert ("purchases_a", "purchases_b", "last_modified", "only_left") in got


def test_join_cardinality_counts_the_left_join(spark):
    folder = table_folder("odd")
    frames = _frames(folder)
    joined = frames["purchases_a"].merge(frames["customers_b"][["customer_id"]], on="customer_id", how="left")
    # pandas joins null keys to each other; the report's join does not.
    sales_nulls = frames["purchases_a"]["customer_id"].isna().sum()
    right_nulls = frames["customers_b"]["customer_id"].isna().sum()
    expected = len(joined) - sales_nulls * max(right_nulls, 1) + sales_nulls
    row = checks.join_cardinality(spark, folder).first()
    assert row["original_rows"] == len(frames["purchases_a"])
    assert row["joined_rows"] == expected
    assert row["outcome"] == ("extra" if expected > row["original_rows"] else "lost" if expected < row["original_rows"] else "intact")


