"""Grand totals attached to every row without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """``rows`` with the columns of the one-row ``totals`` appended to every row.

    ``totals`` becomes one struct-valued scalar subquery: Spark computes it once,
    shares it between the fields that read it and inlines the result as a value.
    A grand total (sum, mean, maximum, count) so reaches every row with no join,
    no shuffle of ``rows`` and no window over a single partition.  ``totals``
    must hold exactly one row, as an aggregate without grouping does."""
    value = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    return rows.select("*", *[value.getField(c).alias(c) for c in totals.columns])
