"""Streaming refreshes driven by the sale change feed.

Both jobs read the change files as a stream with a declared schema, record
their progress in a checkpoint, and apply each micro-batch with
``foreachBatch``.  A batch replayed after a restart is harmless because every
update keeps, per sale, the version with the greatest ``last_modified``.
Each batch writes a new version of its outputs and never rewrites the version
it read.  ``trigger(availableNow=True)`` processes everything present and
stops, which suits a scheduled run; a continuous trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerline.functions.dates import month_label
from ledgerline.operators.incremental import latest_versions, upsert
from ledgerline.schemas import SALES_STAMPED
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import commit, latest_committed, new_version_path


def change_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed at ``path``, a folder of files or one file, as a stream with the
    declared schema.

    Spark streams folders only, so a single file is picked by name from its folder."""
    reader = spark.readStream.schema(SALES_STAMPED)
    parent, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(SALES_STAMPED).parquet(path).inputFiles()
    if [f.rpartition("/")[2] for f in files] == [name]:
        reader, path = reader.option("pathGlobFilter", name), parent
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything the stream has now through ``handler`` and wait for it."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_sales_target(
    spark: SparkSession,
    changes_path: str,
    initial_target: DataFrame,
    state: str,
    resume: bool = True,
) -> DataFrame:
    """Keep ``<state>/sales`` current by upserting each micro-batch of changes.

    Restarting with the same ``state`` resumes from the checkpoint and from the
    last committed version of the target.  ``resume=False`` declares ``state`` a
    new, empty folder, so nothing is looked up."""
    current = {"path": latest_committed(spark, f"{state}/sales") if resume else None}

    def apply(batch: DataFrame, batch_id: int) -> None:
        path = current["path"]
        target = spark.read.schema(SALES_STAMPED).parquet(path) if path else initial_target
        version = new_version_path(f"{state}/sales")
        upsert(target, batch, "sale_id").write.mode("errorifexists").parquet(version)
        commit(spark, version)
        current["path"] = version

    run_available(change_stream(spark, changes_path), apply, f"{state}/checkpoint")
    if current["path"] is None:
        return initial_target
    return spark.read.schema(SALES_STAMPED).parquet(current["path"])


def incremental_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The sales target (purchases_a) kept current from the sale change stream."""
    resume = state is not None
    state = state or run_folder(spark, "incremental_refresh")
    return refresh_sales_target(
        spark, f"{folder}/sale_changes.parquet", read_table(spark, folder, "purchases_a"), state, resume
    )


EXTRACT_STATE = StructType(
    [
        StructField("month", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("order_count", LongType()),
        StructField("revenue_sum", DecimalType(20, 2)),
        StructField("revenue_values", LongType()),
    ]
)

GROUP = ["month", "customer_id", "product_id"]


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        month_label("sale_date").alias("month"),
        "customer_id",
        "product_id",
        F.lit(sign).cast("long").alias("order_count"),
        (F.col("total_amount") * F.lit(sign)).alias("revenue_sum"),
        F.when(F.col("total_amount").isNotNull(), F.lit(sign)).otherwise(0).cast("long").alias(
            "revenue_values"
        ),
    )


def maintain_monthly_extract(
    spark: SparkSession,
    changes_path: str,
    state: str,
    resume: bool = True,
) -> DataFrame:
    """Keep the (month, customer, product) revenue extract of the newest version of
    every sale current from the change stream.

    Each batch retracts the previous versions of the sales it touches and adds
    their new versions, so only the touched groups change; a group left with
    no sales disappears."""

    committed = {"path": latest_committed(spark, f"{state}/state") if resume else None}

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = committed["path"]
        if current:
            versions = spark.read.schema(SALES_STAMPED).parquet(f"{current}/versions")
            extract = spark.read.schema(EXTRACT_STATE).parquet(f"{current}/extract")
        else:
            versions = spark.createDataFrame([], SALES_STAMPED)
            extract = spark.createDataFrame([], EXTRACT_STATE)
        staged = latest_versions(batch.select(*SALES_STAMPED.fieldNames()), "sale_id")
        keys = staged.select("sale_id")
        refreshed = upsert(versions, staged, "sale_id")
        before = versions.join(keys, "sale_id", "left_semi")
        after = refreshed.join(keys, "sale_id", "left_semi")
        delta = (
            _contributions(before, -1)
            .unionByName(_contributions(after, 1))
            .groupBy(*GROUP)
            .agg(
                F.sum("order_count").alias("d_orders"),
                F.sum("revenue_sum").alias("d_revenue"),
                F.sum("revenue_values").alias("d_values"),
            )
        )
        cond = None
        for g in GROUP:
            term = extract[g].eqNullSafe(delta[g])
            cond = term if cond is None else cond & term
        combined = extract.join(delta, cond, "full").select(
            *[F.coalesce(extract[g], delta[g]).alias(g) for g in GROUP],
            (F.coalesce(extract["order_count"], F.lit(0)) + F.coalesce(F.col("d_orders"), F.lit(0)))
            .cast("long")
            .alias("order_count"),
            (
                F.coalesce(extract["revenue_sum"], F.lit(0))
                + F.coalesce(F.col("d_revenue"), F.lit(0))
            )
            .cast("decimal(20,2)")
            .alias("revenue_sum"),
            (
                F.coalesce(extract["revenue_values"], F.lit(0))
                + F.coalesce(F.col("d_values"), F.lit(0))
            )
            .cast("long")
            .alias("revenue_values"),
        ).where(F.col("order_count") > 0)
        # The sale versions and the extract form one state version, committed
        # together: a batch replayed after a failure starts again from the last
        # committed pair, so its changes are never counted twice.
        version = new_version_path(f"{state}/state")
        refreshed.write.mode("errorifexists").parquet(f"{version}/versions")
        combined.write.mode("errorifexists").parquet(f"{version}/extract")
        commit(spark, version)
        committed["path"] = version

    run_available(change_stream(spark, changes_path), apply, f"{state}/checkpoint")
    current = committed["path"]
    if current is None:
        extract = spark.createDataFrame([], EXTRACT_STATE)
    else:
        extract = spark.read.schema(EXTRACT_STATE).parquet(f"{current}/extract")
    return extract.select(
        *GROUP,
        F.when(F.col("revenue_values") > 0, F.col("revenue_sum")).alias("monthly_revenue"),
        "order_count",
    )


def streaming_monthly_extract(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The monthly revenue extract of the newest version of each changed sale."""
    resume = state is not None
    state = state or run_folder(spark, "streaming_monthly_extract")
    return maintain_monthly_extract(spark, f"{folder}/sale_changes.parquet", state, resume)
