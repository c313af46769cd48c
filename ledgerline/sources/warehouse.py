"""Typed target tables and checked batch loads.

A batch is appended only when it passes its key rules: no repeated primary
key and, for the fact, no foreign key missing from the dimension rows loaded
in the same run.  A rejected batch writes nothing, so a table never holds a
partial batch that breaks its constraints.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

log = logging.getLogger(__name__)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` unless one exists; return it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        return spark.read.schema(schema).parquet(path)


def has_repeated_key(df: DataFrame, key: str) -> bool:
    """Whether any key value occurs twice (stops at the first repeated key found)."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return len(repeated.limit(1).collect()) > 0


def has_unknown_reference(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> bool:
    """Whether a non-null ``child.fk`` value is missing from ``parent.pk``."""
    refs = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    unknown = refs.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return len(unknown.limit(1).collect()) > 0


@dataclass(frozen=True)
class BatchResult:
    table_name: str
    rows_in: int
    rows_loaded: int
    accepted: bool


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    schema: StructType,
    key: str,
    table_name: str,
    references: tuple[tuple[str, DataFrame, str], ...] = (),
) -> BatchResult:
    """Check ``batch`` and append it to the table at ``target`` if it passes.

    A key must be new: neither repeated in the batch nor held by the target."""
    held = ensure_table(spark, target, schema).select(key)
    rows_in = batch.count()
    accepted = not has_repeated_key(batch, key) and batch.join(held, key, "left_semi").isEmpty()
    for fk, parent, pk in references:
        if accepted and has_unknown_reference(batch, fk, parent, pk):
            accepted = False
    if accepted:
        batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
            "append"
        ).parquet(target)
    else:
        log.error("batch for %s rejected: repeated or known key, or unknown reference", table_name)
    return BatchResult(table_name, rows_in, rows_in if accepted else 0, accepted)
