"""Merge one entity delivered by several ranked source systems.

The first source wins on every key it holds; a later source only adds keys
that no earlier source has.  Instead of stacking all sources and ranking
every row by key (which shuffles every row of every source), each later
source is reduced to one row per key and anti-joined against the keys seen
so far.  The primary source is not shuffled at all (only its key column is),
and copies inside a later source collapse map-side before the shuffle, so a
key repeated millions of times costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def merge_sources(
    sources: Sequence[DataFrame],
    key: str,
    columns: Sequence[str] | None = None,
    dedupe_primary: bool = False,
    rows: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """All rows of ``sources[0]`` plus, from each later source, one row for every key
    absent from all earlier sources.

    ``columns`` defaults to the columns of the first source that every source
    has, in the first source's order.  Rows of one later source that share a
    key are expected to be copies of each other; one of them is kept.  Set
    ``dedupe_primary`` when the first source does not enforce its key.
    ``rows`` filters the rows of every source, so that filters reach each scan; the
    keys that decide which source wins are never filtered.
    Null keys never match an earlier source, and all null keys of one source
    form a single group.
    """
    if not sources:
        raise ValueError("merge_sources needs at least one source")
    if columns is None:
        shared = set.intersection(*(set(s.columns) for s in sources))
        columns = [c for c in sources[0].columns if c in shared]
    columns = list(columns)
    chosen = [rows(s.select(*columns)) if rows else s.select(*columns) for s in sources]
    first = chosen[0]
    if dedupe_primary:
        first = first.dropDuplicates([key])
    merged = first
    seen = sources[0].select(key)
    for source, own in zip(sources[1:], chosen[1:]):
        extra = (
            own.dropDuplicates([key])
            .join(seen, on=key, how="left_anti")
            .select(*columns)
        )
        merged = merged.unionByName(extra)
        seen = seen.unionByName(source.select(key))
    return merged


def stack_sources(sources: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union of the sources by column name over their shared columns, repeats kept."""
    if columns is None:
        shared = set.intersection(*(set(s.columns) for s in sources))
        columns = [c for c in sources[0].columns if c in shared]
    stacked = sources[0].select(*columns)
    for source in sources[1:]:
        stacked = stacked.unionByName(source.select(*columns))
    return stacked
