"""Read the source tables of both systems with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import SOURCE_SCHEMAS


# Where jobs and reports find the source tables: a folder, or DataFrames by table name.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: Source, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema, or take the
    DataFrame of that name if ``folder`` holds DataFrames.

    A declared schema keeps types stable across files and lets a missing or
    unreadable table fail the job at once instead of being inferred.
    """
    if not isinstance(folder, str):
        return folder[name]
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourcePair:
    """One entity as delivered by the primary (``a``) and secondary (``b``) system."""

    primary: DataFrame
    secondary: DataFrame


def read_entity(spark: SparkSession, folder: str, table_prefix: str) -> SourcePair:
    return SourcePair(
        read_table(spark, folder, f"{table_prefix}_a"),
        read_table(spark, folder, f"{table_prefix}_b"),
    )
