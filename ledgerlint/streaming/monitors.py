"""Stateful stream monitors built on Spark's streaming aggregation.

State lives in the query's checkpoint (the state store), so a restart resumes
the aggregates where they stood. In update mode each micro-batch emits the
current value of every key it touched; the sink writes those rows to a folder
keyed by the micro-batch id (a replay replaces its own folder), and readers
keep each key's latest value. No watermark is set, so no row is ever dropped
for arriving late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlint.operators.reconcile import load_delay_hours

STORE_SCHEMA = (
    "order_id STRING, customer_id STRING, order_date DATE, amount DECIMAL(12,2), status STRING, "
    "batch_date DATE, loaded_at TIMESTAMP"
)


def _update_sink(root: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

    return write


def _start(agg: DataFrame, root: str, name: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_update_sink(root.rstrip("/"), name))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_first_seen(stream: DataFrame, output_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per present order ID, the record with the smallest row number seen so far."""
    first = (
        stream.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("row_number", "batch_date")).alias("first"))
        .select("order_id", "first.row_number", "first.batch_date")
    )
    return _start(first, output_root, "first_seen", checkpoint_dir, available_now)


def read_first_seen(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per order ID: the earliest record's row number and landing day."""
    updates = spark.read.parquet(f"{output_root.rstrip('/')}/first_seen")
    return (
        updates.groupBy("order_id")
        .agg(F.min(F.struct("row_number", "batch_date")).alias("first"))
        .select("order_id", "first.row_number", "first.batch_date")
    )


def store_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
    """A downstream store's load files as a stream."""
    return (
        spark.readStream.schema(STORE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def start_late_load_monitor(
    stream: DataFrame,
    lateness: dt.timedelta,
    output_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Per landing day: rows loaded, rows loaded late, and the greatest delay in hours."""
    delay = load_delay_hours(stream)
    limit_hours = lateness.total_seconds() / 3600.0
    per_day = stream.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(delay >= F.lit(limit_hours)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
    return _start(per_day, output_root, "late_loads", checkpoint_dir, available_now)


def read_late_load_monitor(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest value of every landing day's load counters."""
    updates = spark.read.parquet(f"{output_root.rstrip('/')}/late_loads")
    latest = F.max_by(F.struct("loaded_rows", "late_rows", "max_delay_hours"), F.col("_batch"))
    return updates.groupBy("batch_date").agg(latest.alias("v")).select(
        "batch_date",
        F.col("v.loaded_rows").cast("long").alias("loaded_rows"),
        F.col("v.late_rows").cast("long").alias("late_rows"),
        F.col("v.max_delay_hours").alias("max_delay_hours"),
    )
