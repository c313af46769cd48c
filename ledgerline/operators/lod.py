"""Level-of-detail aggregation: FIXED, INCLUDE, EXCLUDE and re-aggregation.

The four keywords of BI level-of-detail expressions, as DataFrame functions:

* :func:`fixed` aggregates at given dimensions whatever the view and puts the
  value on every row.
* :func:`include` aggregates at the view plus extra dimensions, then rolls the
  inner values up to the view.
* :func:`exclude` aggregates the base rows at the view minus some dimensions
  and repeats the value on each view row; it never averages view-level values.
* :func:`reaggregate` aggregates a fixed value once per entity, not once per row.

Null is a group of its own, so values are attached back with null-safe joins.
Aggregation always happens on the base rows with partial (map-side)
aggregation; nothing is computed with a window over a whole dimension value,
which would put a hot value (one country, one category) into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import mean
from ledgerline.operators.totals import with_totals
from ledgerline.sources.versions import staged


def attach(rows: DataFrame, values: DataFrame, dims: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``values`` (one row per ``dims``) onto ``rows`` with null-safe equality."""
    dims = list(dims)
    if not dims:
        return with_totals(rows, values)
    right = values.select(*[F.col(d).alias(f"_lod_{d}") for d in dims], *[
        c for c in values.columns if c not in dims
    ])
    cond = None
    for d in dims:
        term = rows[d].eqNullSafe(right[f"_lod_{d}"])
        cond = term if cond is None else cond & term
    return rows.join(right, cond, how).drop(*[f"_lod_{d}" for d in dims])


def fixed(df: DataFrame, levels: Sequence[tuple[Sequence[str], Mapping[str, Column]]]) -> DataFrame:
    """Every row of ``df`` plus the measures of each level: its dimensions (none for a grand
    total) and what to aggregate over the rows of ``df`` that share them."""
    rows = df
    for dims, measures in levels:
        rows = attach(rows, fixed_values(df, dims, measures), dims)
    return rows


def fixed_values(df: DataFrame, dims: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """The measures at ``dims``, one row per dims value (the table :func:`fixed` joins back)."""
    return df.groupBy(*dims).agg(*[m.alias(name) for name, m in measures.items()])


def exclude(
    df: DataFrame, view: Sequence[str], drop: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """One row per view key present in ``df``, carrying each measure computed from
    the base rows at the view minus ``drop``.

    Both levels are grouping sets of one pass over ``df``, staged as a table of their size."""
    coarser = [d for d in view if d not in set(drop)]
    both = df.groupingSets([list(view), coarser], *view).agg(
        (F.grouping_id() > 0).alias("_coarser"), *[m.alias(name) for name, m in measures.items()]
    )
    both = staged(both)
    return attach(both.where("not _coarser").select(*view), both.where("_coarser").select(*coarser, *measures), coarser)


def include(
    df: DataFrame,
    view: Sequence[str],
    extra: Sequence[str],
    inner: Mapping[str, Column],
    outer=mean,
) -> DataFrame:
    """One row per view key: each inner measure at ``view + extra``, rolled up to the
    view by ``outer`` (by default the plain mean of the non-null inner values)."""
    inner_rows = df.groupBy(*view, *extra).agg(*[m.alias(name) for name, m in inner.items()])
    return inner_rows.groupBy(*view).agg(*[outer(name).alias(name) for name in inner])


def reaggregate(
    df: DataFrame,
    dims: Sequence[str],
    measure: Column,
    outer=mean,
    view: Sequence[str] = (),
    name: str = "value",
) -> DataFrame:
    """Aggregate ``measure`` once per entity (``dims``) and then ``outer`` over the
    entities of each view key, so heavy entities are not weighted by their rows."""
    per_entity = df.groupBy(*view, *dims).agg(measure.alias("_entity_value"))
    return per_entity.groupBy(*view).agg(outer("_entity_value").alias(name))
