"""CSV export and import for BI tools.

Fields holding a comma, quote or line break are quoted with inner quotes
doubled (no backslash escapes); surrounding white space is kept; null and
empty string are both written as an empty field.  Reading always uses a
declared schema, so zip-like text such as ``00501`` keeps its zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import SOURCE_SCHEMAS
from ledgerline.sources.tables import Source, read_table

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header.  ``path`` must not exist;
    a failed write raises."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_tables(spark: SparkSession, folder: Source, names: Sequence[str], target: str) -> None:
    """Write source tables as CSV folders ``<target>/<name>.csv``."""
    for name in names:
        write_csv(read_table(spark, folder, name), f"{target}/{name}.csv")


def import_tables(spark: SparkSession, exports: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read CSV folders written by :func:`export_tables` with the tables' declared schemas.

    A missing folder fails at once, a malformed record when it is read.  Empty fields are null."""
    return {name: read_csv(spark, f"{exports}/{name}.csv", SOURCE_SCHEMAS[name]) for name in names}
