"""Written stage tables, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it from there."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
