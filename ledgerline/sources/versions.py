"""Versioned outputs: a job never deletes or overwrites what it is given.

Each run writes a new ``version=<stamp>`` folder under the output path and
commits it once every part is written; the newest committed version is the
current one.  Earlier versions stay until an operator
expires them, so a reader of the previous version is never cut off and a
failed write leaves the current version untouched.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_folder

_VERSION = re.compile(r"version=([0-9TZ_a-f-]+)")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new run folder and read it from there, for plans that use it
    several times."""
    path = run_folder(df.sparkSession, "staged")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table of a version; fails if there is one already."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def new_version_path(output: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{output.rstrip('/')}/version={stamp}_{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_path: str) -> None:
    """Mark a version folder complete.  Readers of :func:`latest_committed` only see
    versions whose every output was written before the mark.  The mark lives in
    ``_committed``, which Parquet and JSON readers of the version skip."""
    spark.range(1).coalesce(1).write.mode("errorifexists").json(f"{version_path}/_committed")


def latest_committed(spark: SparkSession, base: str) -> str | None:
    """The newest committed ``version=`` folder under ``base``, or None if there is none yet.

    Any other failure to read is raised: taking it for a missing version would start a
    target anew and lose the changes that it holds."""
    try:
        files = spark.read.json(f"{base.rstrip('/')}/version=*/_committed").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    versions = {m.group(1) for f in files for m in [_VERSION.search(f)] if m}
    if not versions:
        return None
    return f"{base.rstrip('/')}/version={max(versions)}"
