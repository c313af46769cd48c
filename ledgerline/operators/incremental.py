"""Extracts and incremental loads: date slices, change stamping, high-water marks,
upserts, version histories and archive splits.

An upsert keeps, per key, the version with the greatest ``last_modified``
across the target and the changes, so applying changes is idempotent and
order-independent: a replayed or late change can never overwrite a newer one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, day_start, month_label, timestamp_literal
from ledgerline.operators.totals import with_totals


def date_slice(sales: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "sale_date") -> DataFrame:
    """Rows from ``start`` 00:00 up to, not including, the day after ``end`` 00:00,
    so every time on the last day is included."""
    upper = as_date(end) + dt.timedelta(days=1)
    c = F.col(column)
    return sales.where((c >= day_start(start)) & (c < day_start(upper)))


def recent(sales: DataFrame, as_of: dt.date | str, days: int, column: str = "sale_date") -> DataFrame:
    """Rows from midnight ``days`` days before ``as_of`` onward (later times kept)."""
    since = as_date(as_of) - dt.timedelta(days=days)
    return sales.where(F.col(column) >= day_start(since))


def not_cancelled_since(sales: DataFrame, as_of: dt.date | str, years: int = 2) -> DataFrame:
    """Sales of the last ``years`` calendar years before ``as_of`` that are not ``Cancelled``."""
    since = F.add_months(F.lit(as_date(as_of)), -12 * years).cast("timestamp_ntz")
    return sales.where((F.col("sale_date") >= since) & (F.col("status") != F.lit("Cancelled")))


def monthly_extract(sales: DataFrame) -> DataFrame:
    """Revenue and order count per (month, customer_id, product_id); nulls are groups."""
    return sales.groupBy(
        month_label("sale_date").alias("month"), "customer_id", "product_id"
    ).agg(F.sum("total_amount").alias("monthly_revenue"), F.count(F.lit(1)).alias("order_count"))


def _differs(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def stamp_changes(
    previous: DataFrame,
    current: DataFrame,
    key: str,
    batch_time: dt.datetime | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Label each current row ``new``, ``changed`` or ``unchanged`` against the
    previous snapshot and stamp new and changed rows with ``batch_time``."""
    columns = list(columns or current.columns)
    others = [c for c in columns if c != key]
    prev = previous.select(key, *[F.col(c).alias(f"_prev_{c}") for c in others]).dropDuplicates([key])
    joined = current.select(*columns).join(
        prev.withColumn("_seen", F.lit(True)), key, "left"
    )
    changed = None
    for c in others:
        term = _differs(F.col(c), F.col(f"_prev_{c}"))
        changed = term if changed is None else changed | term
    change_type = (
        F.when(F.col("_seen").isNull(), "new").when(changed, "changed").otherwise("unchanged")
    )
    return joined.select(*columns, change_type.alias("change_type")).withColumn(
        "last_modified",
        F.when(F.col("change_type") != "unchanged", timestamp_literal(batch_time)),
    )


def changed_since(changes: DataFrame, mark: dt.datetime | str, column: str = "last_modified") -> DataFrame:
    """Rows modified strictly after ``mark`` and the next mark on every row: the
    greatest stamp returned, or ``mark`` itself when nothing is returned."""
    mark_col = timestamp_literal(mark)
    rows = changes.where(F.col(column) > mark_col)
    nxt = rows.agg(F.max(column).alias("_max")).select(
        F.coalesce(F.col("_max"), mark_col).alias("next_mark")
    )
    return with_totals(rows, nxt)


def latest_versions(changes: DataFrame, key: str, stamp: str = "last_modified") -> DataFrame:
    """One row per key: the version with the greatest stamp.

    A grouped ``max_by`` aggregates partially on each task before the shuffle,
    so a key changed millions of times costs one row per task."""
    cols = changes.columns
    picked = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(stamp)).alias("_v")
    )
    return picked.select(*[F.col(f"_v.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, changes: DataFrame, key: str, stamp: str = "last_modified") -> DataFrame:
    """Apply changes to a target: per key the greatest stamp wins; a target row with a
    null stamp loses to any change and the change wins a tie; unchanged rows stay;
    new keys are inserted; nothing is deleted.

    The target is read once as rows, left-joined to the staged changes (one
    row per key; broadcast when measured small, so the target is not
    shuffled), and once more as keys only, to find the inserted sales."""
    cols = target.columns
    staged = latest_versions(changes.select(*cols), key, stamp)
    s = staged.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    joined = target.join(s, target[key] == s[f"_s_{key}"], "left")
    changed = s[f"_s_{key}"].isNotNull()
    take_change = changed & (
        target[stamp].isNull() | (s[f"_s_{stamp}"].isNotNull() & (s[f"_s_{stamp}"] >= target[stamp]))
    )
    kept = joined.select(
        *[F.when(take_change, s[f"_s_{c}"]).otherwise(target[c]).alias(c) for c in cols]
    )
    inserted = staged.join(target.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(inserted)


def version_history(
    target: DataFrame, changes: DataFrame, key: str, tracked: str, stamp: str = "last_modified"
) -> DataFrame:
    """Every version of each row: ``target``'s own and those in ``changes``, by stamp.

    Adds ``version`` (1, 2, ...), ``valid_to`` (the next version's stamp), ``is_current``
    and ``previous_<tracked>``.  Rows with equal key and stamp are one version, and a change
    replaces the target row of its stamp.  A null stamp, possible in the target only, comes
    first.  Rows without changes have one version; only the others are shuffled and sorted."""
    columns = target.columns
    versions = changes.select(*columns).dropDuplicates([key, stamp])
    changed = versions.select(key).distinct()
    single = target.join(changed, key, "left_anti").select(
        *columns,
        F.lit(1).alias("version"),
        F.lit(None).cast(target.schema[stamp].dataType).alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(None).cast(target.schema[tracked].dataType).alias(f"previous_{tracked}"),
    )
    own = target.join(changed, key, "left_semi").join(versions.select(key, stamp), [key, stamp], "left_anti")
    by_stamp = Window.partitionBy(key).orderBy(F.col(stamp).asc_nulls_first())
    following = F.lead(stamp).over(by_stamp)  # null for the newest only, as null stamps come first
    several = own.select(*columns).unionByName(versions).select(
        *columns,
        F.row_number().over(by_stamp).alias("version"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        F.lag(tracked).over(by_stamp).alias(f"previous_{tracked}"),
    )
    return single.unionByName(several)


def label_archive(sales: DataFrame, cutoff: dt.date | str, column: str = "sale_date") -> DataFrame:
    """Add ``part``: ``archive`` before ``cutoff`` 00:00, else ``current`` (null dates too)."""
    return sales.withColumn(
        "part", F.when(F.col(column) < day_start(cutoff), "archive").otherwise("current")
    )
