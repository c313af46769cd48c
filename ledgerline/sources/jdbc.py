"""JDBC extraction and loading for the operational databases.

Reads are partitioned on the table's numeric key so each executor pulls one
key range over its own connection; writes are batched and append by column
name.  Credentials and URLs come from the caller.  A database driver jar for
the chosen dialect must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    schema: StructType | None = None,
) -> DataFrame:
    """Scan a table.  With ``key``, the key's range is read first and split into
    ``num_partitions`` parallel range reads; filters and column selections
    later applied to the result are pushed into the database queries."""
    options = dict(properties)
    options["fetchsize"] = str(fetch_size)
    if key is not None:
        bounds = (
            spark.read.jdbc(
                url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=options
            )
            .first()
        )
        if bounds is not None and bounds["lo"] is not None:
            df = spark.read.jdbc(
                url,
                table,
                column=key,
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions,
                properties=options,
            )
        else:
            df = spark.read.jdbc(url, table, properties=options)
    else:
        df = spark.read.jdbc(url, table, properties=options)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000
) -> None:
    """Append ``df`` to an existing table by column name, in batches; failures raise."""
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    df.write.mode("append").jdbc(url, table, properties=options)


def mysql_url(host: str, database: str, port: int = 3306) -> str:
    return f"jdbc:mysql://{host}:{port}/{database}"


def postgres_url(host: str, database: str, port: int = 5432) -> str:
    return f"jdbc:postgresql://{host}:{port}/{database}"
