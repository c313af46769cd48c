"""Reconciliation of raw and transformed tables: key differences, stage comparison,
orphan profiles and value distributions.

Key sets stay distributed: differences come from joins of distinct keys, and
only bounded samples (a top-10) are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.quality import null_cells, orphan_values
from ledgerline.operators.totals import with_totals
from ledgerline.sources.versions import staged


def key_diff(raw: DataFrame, transformed: DataFrame, key: str, entity: str) -> DataFrame:
    """Rows ``(entity, key_value, side)`` for every distinct key found on one side only."""
    r = raw.select(F.col(key).alias("key_value")).distinct().withColumn("_raw", F.lit(True))
    t = (
        transformed.select(F.col(key).alias("key_value"))
        .distinct()
        .withColumn("_transformed", F.lit(True))
    )
    both = r.join(t, r["key_value"].eqNullSafe(t["key_value"]), "full").select(
        F.coalesce(r["key_value"], t["key_value"]).alias("key_value"), "_raw", "_transformed"
    )
    return both.where(F.col("_raw").isNull() | F.col("_transformed").isNull()).select(
        F.lit(entity).alias("entity"),
        F.col("key_value").cast("long").alias("key_value"),
        F.when(F.col("_transformed").isNull(), "missing_in_transformed")
        .otherwise("extra_in_transformed")
        .alias("side"),
    )


def compare_stages(raw: DataFrame, transformed: DataFrame, entity: str) -> DataFrame:
    """One row: row counts of both sides, net rows added or removed, and null cells."""
    r = raw.agg(F.count(F.lit(1)).alias("raw_record_count"), null_cells(raw).alias("null_values_raw"))
    t = transformed.agg(
        F.count(F.lit(1)).alias("transformed_record_count"),
        null_cells(transformed).alias("null_values_transformed"),
    )
    delta = F.col("transformed_record_count") - F.col("raw_record_count")
    return with_totals(r, t).select(
        F.lit(entity).alias("entity"),
        "raw_record_count",
        "transformed_record_count",
        F.greatest(F.lit(0), delta).cast("long").alias("records_added"),
        F.greatest(F.lit(0), -delta).cast("long").alias("records_removed"),
        F.col("null_values_raw").cast("long").alias("null_values_raw"),
        F.col("null_values_transformed").cast("long").alias("null_values_transformed"),
    )


def source_conflicts(first: DataFrame, second: DataFrame, key: str, entity: str) -> DataFrame:
    """One row per key that both sources have and shared column in which they differ.

    Repeated keys of ``second`` are copies.  Values compare as typed, nulls as equal to each
    other, and are returned as text.  ``conflict`` says which source lacks a value, if one does."""
    columns = [c for c in first.columns if c in second.columns and c != key]
    other = second.select(key, F.struct(*columns).alias("_other")).dropDuplicates([key])
    both = first.select(key, F.struct(*columns).alias("_own")).join(other, key)

    def compared(name: str) -> Column:
        a, b = F.col("_own")[name], F.col("_other")[name]
        conflict = F.when(a.isNull(), "missing_in_a").when(b.isNull(), "missing_in_b").otherwise("different")
        texts = [a.cast("string").alias("value_a"), b.cast("string").alias("value_b")]
        return F.when(~a.eqNullSafe(b), F.struct(F.lit(name).alias("column_name"), conflict.alias("conflict"), *texts))

    differences = F.array_compact(F.array(*map(compared, columns)))
    return both.select(F.lit(entity).alias("entity"), F.col(key).alias("key_value"), F.inline(differences))


def orphan_profile(
    child: DataFrame, parent: DataFrame, fk: str, pk: str, relation: str
) -> DataFrame:
    """One row per child value with no parent (null is one value), with the rows
    carrying it and the distinct parent and non-null child key counts."""
    orphans = orphan_values(child, parent, fk, pk)
    counts = with_totals(
        parent.agg(F.count_distinct(pk).alias("parent_key_count")),
        child.agg(F.count_distinct(fk).alias("child_key_count")),
    )
    return with_totals(orphans, counts).select(
        F.lit(relation).alias("relation"),
        F.col(fk).cast("long").alias("foreign_key_value"),
        "orphaned_record_count",
        "parent_key_count",
        "child_key_count",
    )


def column_profile(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """Up to ``top`` most frequent non-null values with their counts and rank (ties by
    value), plus the column's total rows, distinct non-null values and nulls."""
    freq = staged(df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("value_count")))
    totals = freq.agg(
        F.sum("value_count").cast("long").alias("total_records"),
        F.count("value").alias("unique_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("value_count"))), F.lit(0))
        .cast("long")
        .alias("null_count"),
    )
    # The top values are a bounded top-k: a per-task heap, then one small merge.
    top_values = (
        freq.where(F.col("value").isNotNull())
        .orderBy(F.col("value_count").desc(), F.col("value").asc())
        .limit(top)
    )
    ranked = top_values.withColumn(
        "value_rank",
        F.row_number().over(Window.orderBy(F.col("value_count").desc(), F.col("value").asc())),
    )
    return with_totals(ranked, totals).select(
        F.lit(column).alias("column_name"),
        F.col("value").cast("string").alias("value"),
        "value_count",
        F.col("value_rank").cast("int").alias("value_rank"),
        "total_records",
        "unique_values",
        "null_count",
    )
