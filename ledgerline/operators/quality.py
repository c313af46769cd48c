"""Data-quality checks.  Each returns a small report DataFrame, never a driver-side value.

Checks aggregate with partial (map-side) aggregation, so a key or value that
holds a large share of the rows is collapsed before any shuffle, and key sets
are compared with joins, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.numeric import percent
from ledgerline.operators.totals import with_totals


def _missing(df: DataFrame, name: str) -> Column:
    return F.col(name).isNull()


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, column_name, null_count, passed)``, one per column."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def null_cells(df: DataFrame) -> Column:
    """Aggregate: null cells over all columns of ``df``."""
    total = None
    for c in df.columns:
        term = F.count_if(F.col(c).isNull())
        total = term if total is None else total + term
    return total


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: total rows, rows whose key repeats (every copy counted) and
    surplus rows beyond the first per key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias(
            "duplicate_rows"
        ),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
    ).withColumn("passed", F.col("duplicate_rows") == 0)


SCHEMA_DIFF_SCHEMA = StructType(
    [
        StructField("left_table", StringType(), False),
        StructField("right_table", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("side", StringType(), False),
    ]
)


def schema_diff(
    spark: SparkSession, left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Column names found in only one of two tables (case-sensitive; types and
    order ignored).  Reads only the schemas."""
    left_cols, right_cols = set(left.columns), set(right.columns)
    rows = [(left_name, right_name, c, "only_left") for c in sorted(left_cols - right_cols)]
    rows += [(left_name, right_name, c, "only_right") for c in sorted(right_cols - left_cols)]
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def orphan_values(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Distinct values of ``child.fk`` with no parent row, and how many child rows
    carry each; all nulls form one value, and null is never a parent key."""
    per_value = child.groupBy(fk).agg(F.count(F.lit(1)).alias("orphaned_record_count"))
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return per_value.join(parents, fk, "left_anti")


def orphan_keys(
    child: DataFrame, parent: DataFrame, fk: str, pk: str, relation: str, sample: int = 5
) -> DataFrame:
    """One row: distinct orphan values, rows carrying them, the ``sample`` smallest
    non-null orphan values ascending, and whether there are none."""
    orphans = orphan_values(child, parent, fk, pk)
    totals = orphans.agg(
        F.count(F.lit(1)).alias("orphan_keys"),
        F.coalesce(F.sum("orphaned_record_count"), F.lit(0)).cast("long").alias("orphan_rows"),
    )
    smallest = orphans.where(F.col(fk).isNotNull()).orderBy(fk).limit(sample)
    samples = smallest.agg(F.sort_array(F.collect_list(fk)).alias("sample_keys"))
    return with_totals(totals, samples).select(
        F.lit(relation).alias("relation"),
        "orphan_keys",
        "orphan_rows",
        F.coalesce(F.col("sample_keys"), F.array().cast("array<bigint>")).alias("sample_keys"),
        (F.col("orphan_keys") == 0).alias("passed"),
    )


def orphan_key_count(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """One row, column ``observed``: distinct child values with no parent, null counting once."""
    return orphan_values(child, parent, fk, pk).agg(F.count(F.lit(1)).alias("observed"))


def join_cardinality(original: DataFrame, joined: DataFrame) -> DataFrame:
    """Row counts before and after a join, and whether rows were lost or multiplied."""
    before = original.agg(F.count(F.lit(1)).alias("original_rows"))
    after = joined.agg(F.count(F.lit(1)).alias("joined_rows"))
    change = F.col("joined_rows") - F.col("original_rows")
    return with_totals(before, after).select(
        "original_rows",
        "joined_rows",
        change.alias("row_change"),
        F.when(change > 0, "extra").when(change < 0, "lost").otherwise("intact").alias("outcome"),
    )


def left_join_row_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows a left join on ``key`` would produce, counted from per-key row counts
    (so a hot key is never materialised as a product of rows)."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, key, "left").agg(
        F.coalesce(F.sum(F.col("_l") * F.coalesce(F.col("_r"), F.lit(1))), F.lit(0))
        .cast("long")
        .alias("joined_rows")
    )


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, percent null and percent distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_distinct_{i}"))
    row = df.agg(*aggs)
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null_{i}").alias("nulls"),
            F.col(f"_distinct_{i}").alias("distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    exploded = row.select("_rows", F.explode(F.array(*parts)).alias("p"))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        F.col("_rows").alias("total_rows"),
        percent("p.nulls", "_rows").alias("null_percent"),
        percent("p.distinct", "_rows").alias("uniqueness_pct"),
    )


def table_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """One row: cells, non-null cells and percent complete."""
    width = len(df.columns)
    filled = None
    for c in df.columns:
        term = F.count(F.col(c))
        filled = term if filled is None else filled + term
    row = df.agg(F.count(F.lit(1)).alias("_rows"), filled.alias("non_null_cells"))
    return row.select(
        F.lit(table_name).alias("table_name"),
        (F.col("_rows") * F.lit(width)).cast("long").alias("total_cells"),
        F.col("non_null_cells").cast("long").alias("non_null_cells"),
        percent("non_null_cells", F.col("_rows") * F.lit(width)).alias("completeness_pct"),
    )


def range_validity(df: DataFrame, table_name: str, column: str, lo: float, hi: float) -> DataFrame:
    """One row: rows, rows with ``lo <= value <= hi`` (null invalid) and percent valid."""
    row = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).between(F.lit(lo), F.lit(hi))).alias("valid_rows"),
    )
    return row.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(float(lo)).alias("lo"),
        F.lit(float(hi)).alias("hi"),
        "total_rows",
        "valid_rows",
        percent("valid_rows", "total_rows").alias("valid_pct"),
    )


def join_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of a full outer join on ``key`` labelled ``both``, ``left_only`` and
    ``right_only``, counted from per-key row counts so a hot key costs one row."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    # Null keys match nothing: they stay on their own side.
    joined = lc.join(rc, lc[key] == rc[key], "full")
    sums = joined.agg(
        F.sum(F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), F.col("_l") * F.col("_r"))).alias(
            "both"
        ),
        F.sum(F.when(F.col("_r").isNull(), F.col("_l"))).alias("left_only"),
        F.sum(F.when(F.col("_l").isNull(), F.col("_r"))).alias("right_only"),
    )
    stacked = sums.unpivot([], ["both", "left_only", "right_only"], "label", "rows")
    return stacked.select("label", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def check_rows(
    check: str, table_name: str, subject: str, observed: DataFrame
) -> DataFrame:
    """Report row ``(check, table_name, subject, observed, passed)`` from a one-row
    DataFrame with column ``observed``."""
    return observed.select(
        F.lit(check).alias("check"),
        F.lit(table_name).alias("table_name"),
        F.lit(subject).alias("subject"),
        F.col("observed").cast("long").alias("observed"),
        (F.col("observed") == 0).alias("passed"),
    )


def verdict(checks: DataFrame) -> DataFrame:
    """The checks plus an ``overall`` row: failed checks, and whether all passed."""
    overall = checks.agg(
        F.lit("overall").alias("check"),
        F.lit("all").alias("table_name"),
        F.lit("all").alias("subject"),
        F.count_if(~F.col("passed")).cast("long").alias("observed"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
    )
    return checks.unionByName(overall)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


