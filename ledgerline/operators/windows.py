"""Positions, ranks and running figures over a total order of a large table.

A window with an ORDER BY but no PARTITION BY puts every row into one task.
``sequence`` computes the same results across the cluster:

1. The rows are range-partitioned on the order into *slices* and sorted inside
   each slice (one shuffle; Spark samples the boundaries, and because the order
   ends in a unique key, a hot leading value is spread over many slices).
2. One vectorised pass per slice (Arrow batches, numpy cumulative sums) gives
   each row its local index, local running sum and count, its local moving
   window, and the local start of its run of equal "run key" values.
3. The result is written once as a stage table in the job's run folder, which
   fixes the slice numbers and cuts the lineage.  While it is written, each
   slice reports a small summary (rows, totals, first and last run keys and
   its last few rows) through an accumulator.
4. From the summaries (one per slice: their number is the slice count, a
   setting, not the data) the driver derives each slice's offsets and what the
   first rows of each slice take into their moving windows from earlier
   slices.  They are applied to the stage table through a broadcast of the
   slice-sized table, so there is no further shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ledgerline.session import run_folder

# The per-slice pass runs in Python workers, which need not have this package
# installed: ship this module's functions by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POS = "seq_pos"
RUN_START = "seq_run_start"
RUN_SUM = "seq_sum"
RUN_COUNT = "seq_count"
WINDOW_SUM = "seq_window_sum"
WINDOW_COUNT = "seq_window_count"
TOTAL = "seq_total"

_SLICE = "_seq_slice"
_LOCAL = "_seq_local"
_V = "_seq_v"
_F = "_seq_f"
_RSUM = "_seq_rsum"
_RCNT = "_seq_rcnt"
_WSUM = "_seq_wsum"
_WCNT = "_seq_wcnt"
_RUNLOC = "_seq_runloc"


def sequence(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    value: str | None = None,
    moving: int = 0,
    run_key: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add the position of every row in a total order, and figures along it.

    ``order_by`` must be a total order (end it with a unique key).  ``slices``
    fixes the number of range partitions; by default the shuffle uses
    ``spark.sql.shuffle.partitions`` and adaptive execution merges small
    neighbouring slices.  Columns of ``df`` are carried through unchanged.  Sums
    are kept in 64 bits; one that does not fit raises an error.  Added columns:

    * ``seq_pos``: 0-based position in the order.
    * ``seq_total``: the number of rows.
    * ``seq_run_start`` (with ``run_key``): position of the first row of the
      row's run of consecutive rows with equal ``run_key`` values (nulls equal).
      For a rank with ties ``1 + seq_run_start`` is the rank; for a row number
      within groups ``seq_pos - seq_run_start + 1`` is the number.
    * ``seq_sum``, ``seq_count`` (with ``value``, an integral column): sum and
      count of non-null values over this row and all earlier rows.
    * ``seq_window_sum``, ``seq_window_count`` (with ``moving``): the same over
      this row and up to ``moving - 1`` rows immediately before it.
    """
    spark = df.sparkSession
    run_key = list(run_key)
    carry = list(df.columns)
    if value is not None:
        kind = df.schema[value].dataType
        number = _unscaled(value, kind) if isinstance(kind, DecimalType) else F.col(value).cast("long")
        held = {_V: F.coalesce(number, F.lit(0).cast("long")), _F: F.col(value).isNotNull().cast("long")}
    else:
        held = {_V: F.lit(0).cast("long"), _F: F.lit(0).cast("long")}
    # Without an explicit slice count, adaptive execution merges adjacent range
    # partitions up to its advisory size; merged slices stay contiguous in the
    # order, which is all the offsets below rely on.
    partitioned = (
        df.repartitionByRange(*order_by) if slices is None else df.repartitionByRange(slices, *order_by)
    )
    ranged = partitioned.sortWithinPartitions(*order_by).withColumn(_SLICE, F.spark_partition_id())
    out_schema = StructType(
        ranged.schema.fields
        + [StructField(name, LongType(), False) for name in (_LOCAL, _RSUM, _RCNT, _WSUM, _WCNT, _RUNLOC)]
    )
    # Each slice reports its summary (rows, totals, first and last run keys,
    # last rows) through an accumulator keyed by slice: the summaries arrive
    # with the write itself, and a re-run task only rewrites its own entry.
    summaries_acc = spark.sparkContext.accumulator({}, _SliceSummaries())
    lookback = max(moving, 1) - 1
    local_pass = _make_local_pass(run_key, max(moving, 1), summaries_acc)
    # The values are only held for the pass: neither the shuffle nor the stage table has them.
    staged_plan = ranged.withColumns(held).mapInArrow(local_pass, out_schema)
    stage_path = run_folder(spark, "sequence")
    staged_plan.write.option("compression", "zstd").parquet(stage_path)
    staged = spark.read.schema(out_schema).parquet(stage_path)

    # One summary per slice: their number is the slice count, a setting, not
    # the data.  The offsets are computed here and broadcast as a table.
    summaries = [summaries_acc.value[k] for k in sorted(summaries_acc.value)]
    offsets = _slice_offsets(summaries, lookback)
    head = F.col(_LOCAL) < lookback
    table = spark.createDataFrame(
        [
            (
                o["slice"],
                o["off_n"],
                o["off_sum"],
                o["off_cnt"],
                o["first_run_global"],
                [fs for fs, _ in o["head_fix"]],
                [fc for _, fc in o["head_fix"]],
            )
            for o in offsets
        ],
        f"{_SLICE} int, _off_n long, _off_sum long, _off_cnt long, _first_run_global long, "
        "_fix_sums array<long>, _fix_cnts array<long>",
    )
    at = (F.col(_LOCAL) + 1).cast("int")
    result = (
        staged.join(F.broadcast(table), _SLICE)
        .withColumns(
            {
                "_fix_sum": F.when(head, F.element_at("_fix_sums", at)).otherwise(0),
                "_fix_cnt": F.when(head, F.element_at("_fix_cnts", at)).otherwise(0),
            }
        )
        .drop("_fix_sums", "_fix_cnts")
    )
    total_rows = sum(r["n"] for r in summaries)
    added: dict[str, Column] = {
        POS: F.col("_off_n") + F.col(_LOCAL),
        TOTAL: F.lit(total_rows).cast("long"),
    }
    if run_key:
        added[RUN_START] = F.when(F.col(_RUNLOC) == 0, F.col("_first_run_global")).otherwise(
            F.col("_off_n") + F.col(_RUNLOC)
        )
    if value is not None:
        total_cnt = F.col("_off_cnt") + F.col(_RCNT)
        added[RUN_COUNT] = total_cnt
        added[RUN_SUM] = F.when(total_cnt > 0, F.col("_off_sum") + F.col(_RSUM))
    if value is not None and moving > 1:
        wcnt = F.col(_WCNT) + F.col("_fix_cnt")
        added[WINDOW_COUNT] = wcnt
        added[WINDOW_SUM] = F.when(wcnt > 0, F.col(_WSUM) + F.col("_fix_sum"))
    result = result.withColumns(added)
    if value is not None and isinstance(kind, DecimalType):
        wide = DecimalType(38, kind.scale)
        result = result.withColumns(
            {name: _rescaled(name, wide) for name in (RUN_SUM, WINDOW_SUM) if name in added}
        )
    return result.select(*carry, *added.keys())


def number_within(
    ordered: DataFrame, group: Sequence[str], name: str, block_rows: int = 100_000
) -> DataFrame:
    """Number the rows of each group by :data:`POS`, from 1, in column ``name``.

    ``ordered`` comes from :func:`sequence` in any order, so it need not be sorted by group.
    Rows are numbered within blocks of neighbouring positions, and go on from the count of
    their group in all earlier blocks; so a group that holds most rows is spread over tasks."""
    # As one value, groups with nulls are equal too, and the join needs no shuffle of its own.
    rows = ordered.withColumns({"_block": F.floor(F.col(POS) / block_rows), "_group": F.struct(*group)})
    sizes = rows.groupBy("_block", "_group").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy("_block", "_group").orderBy(POS))
    numbered = rows.withColumn("_local", local).join(starts, ["_block", "_group"])
    return numbered.select(*ordered.columns, (F.col("_start") + F.col("_local")).cast("int").alias(name))


def _same(a, b) -> bool:
    return (a is None and b is None) or (a is not None and b is not None and a == b)


def _slice_offsets(summaries: list[dict], lookback: int) -> list[dict]:
    """Offsets of each slice from the summaries of all slices, in slice order:
    rows, value sum and value count before it, the global position where its
    first run of equal run-key values starts (runs may span slices), and what
    its first ``lookback`` rows take into their moving windows from the last
    rows of earlier slices."""
    out = []
    off_n = off_sum = off_cnt = 0
    prev = None
    prev_last_run_global = 0
    carry_v: list[int] = []
    carry_f: list[int] = []
    for r in summaries:
        continues = prev is not None and all(
            _same(a, b) for a, b in zip(r["first"], prev["last"])
        )
        first_run_global = prev_last_run_global if continues else off_n
        if r["last_runloc"] > 0 or not continues:
            last_run_global = off_n + r["last_runloc"]
        else:
            last_run_global = prev_last_run_global
        head_fix = []
        for i in range(lookback):
            take = lookback - i
            vs, fs = carry_v[-take:] if carry_v else [], carry_f[-take:] if carry_f else []
            head_fix.append((sum(vs), sum(fs)))
        out.append(
            {
                "slice": r["slice"],
                "off_n": off_n,
                "off_sum": off_sum,
                "off_cnt": off_cnt,
                "first_run_global": first_run_global,
                "head_fix": head_fix,
            }
        )
        off_n += r["n"]
        off_sum += r["tsum"]
        off_cnt += r["tcnt"]
        if lookback:
            carry_v = (carry_v + r["tail_v"])[-lookback:]
            carry_f = (carry_f + r["tail_f"])[-lookback:]
        prev = r
        prev_last_run_global = last_run_global
    return out


class _SliceSummaries(AccumulatorParam):
    """Accumulates ``{slice: summary}`` dictionaries."""

    def zero(self, value):
        return {}

    def addInPlace(self, value1, value2):
        value1.update(value2)
        return value1


def _unscaled(name: str, t: DecimalType) -> Column:
    return (F.col(name) * F.lit(10**t.scale)).cast("long")


def _rescaled(name: str, t: DecimalType) -> Column:
    return (F.col(name).cast(DecimalType(38, 0)) / F.lit(10**t.scale)).cast(t)


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are equal."""
    now, before = column[1:], column[:-1]
    null = pc.xor(pc.is_null(now), pc.is_null(before))
    return pc.or_(null, pc.fill_null(pc.not_equal(now, before), False)).to_numpy(zero_copy_only=False)


def _make_local_pass(run_key: list[str], moving: int, summaries):
    lookback = moving - 1

    def local_pass(batches):
        slice_id = None
        first_key = None
        local = 0
        rsum = 0
        rcnt = 0
        tail_v = np.zeros(0, dtype=np.int64)
        tail_f = np.zeros(0, dtype=np.int64)
        last_key = None
        run_start = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(k) for k in run_key]
            if slice_id is None:
                slice_id = batch.column(_SLICE)[0].as_py()
                first_key = [k[0].as_py() for k in keys]
            v, f = batch.column(_V).to_numpy(), batch.column(_F).to_numpy()
            if np.abs(v.astype(float)).sum() + abs(rsum) >= 2.0**63:
                raise OverflowError("a running sum does not fit into 64 bits")
            idx = np.arange(local, local + n, dtype=np.int64)
            cum_v = np.cumsum(v) + rsum
            cum_f = np.cumsum(f) + rcnt
            ext_v = np.concatenate([tail_v, v])
            ext_f = np.concatenate([tail_f, f])
            p = len(tail_v)
            cs_v = np.concatenate([[0], np.cumsum(ext_v)])
            cs_f = np.concatenate([[0], np.cumsum(ext_f)])
            ends = np.arange(p + 1, p + n + 1)
            starts = np.maximum(ends - moving, 0)
            win_v = cs_v[ends] - cs_v[starts]
            win_f = cs_f[ends] - cs_f[starts]
            if run_key:
                new_run = np.zeros(n, dtype=bool)
                for k in keys:
                    new_run[1:] |= _changes(k)
                new_run[0] = last_key is None or not all(
                    _same(k[0].as_py(), last) for k, last in zip(keys, last_key)
                )
                starts_at = np.where(new_run, idx, -1)
                starts_at[0] = idx[0] if new_run[0] else run_start
                runloc = np.maximum.accumulate(starts_at)
                run_start = int(runloc[-1])
                last_key = [k[n - 1].as_py() for k in keys]
            else:
                runloc = np.zeros(n, dtype=np.int64)
            figures = (idx, cum_v, cum_f, win_v, win_f, runloc.astype(np.int64))
            rows = batch.drop_columns([_V, _F])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *map(pa.array, figures)],
                names=[*rows.schema.names, _LOCAL, _RSUM, _RCNT, _WSUM, _WCNT, _RUNLOC],
            )
            local += n
            rsum = int(cum_v[-1])
            rcnt = int(cum_f[-1])
            if lookback > 0:
                tail_v = ext_v[-lookback:]
                tail_f = ext_f[-lookback:]
        if slice_id is not None:
            summaries.add(
                {
                    slice_id: {
                        "slice": slice_id,
                        "n": local,
                        "tsum": rsum,
                        "tcnt": rcnt,
                        "last_runloc": run_start,
                        "first": first_key,
                        "last": last_key or [],
                        "tail_v": [int(x) for x in tail_v],
                        "tail_f": [int(x) for x in tail_f],
                    }
                }
            )

    return local_pass
