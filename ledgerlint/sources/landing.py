"""A date-partitioned landing area for raw batches and published results.

Raw records land under `<root>/raw/orders/date=YYYY-MM-DD/` and validation
results under `<root>/results/date=YYYY-MM-DD/<output>/`. Writing one day goes
straight to that day's folder in overwrite mode, so a rerun replaces that day
only, even when the new batch is empty, and other days are never touched.
Each record keeps its row number, so the order that decides which duplicate
comes first survives any rewrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_AREA = "raw/orders"
RESULTS_AREA = "results"


def day_folder(root: str, area: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{area}/date={day.isoformat()}"


def land_batch(df: DataFrame, root: str, day: dt.date) -> str:
    """Store one day's raw records (every column, as received) under raw/orders/date=D."""
    path = day_folder(root, RAW_AREA, day)
    df.write.mode("overwrite").parquet(path)
    return path


def land_days(df: DataFrame, path: str, day: str = "batch_date", folder: str = "date") -> None:
    """Store records of many days under `path`, one folder per day.

    Each day's records are gathered first, and a large day is split again. So the
    number of files grows with the data, not with the tasks that read it, and no
    task has to sort more than a moderate share of the rows.
    """
    df.withColumn(folder, F.col(day)).hint("rebalance", folder).write.partitionBy(folder).parquet(path)


def read_landed(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Landed raw records; with `day`, only that day's folder is read."""
    if day is not None:
        return spark.read.parquet(day_folder(root, RAW_AREA, day))
    return spark.read.option("basePath", f"{root.rstrip('/')}/{RAW_AREA}").parquet(f"{root.rstrip('/')}/{RAW_AREA}")


def latest_day(df: DataFrame, column: str = "batch_date") -> dt.date:
    """The greatest day present; raises when there are no rows."""
    latest = df.agg(F.max(column).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("no batch has been landed: the feed has no rows")
    return latest


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed data file with its day and size, listed without reading contents.

    An emptied day still holds a schema-only file, so it is listed too.
    """
    base = f"{root.rstrip('/')}/{RAW_AREA}"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", base).load(base)
    return files.select("path", "length", F.col("date").cast("date").alias("date"))


def read_latest_batch(spark: SparkSession, root: str) -> tuple[dt.date, DataFrame]:
    """The newest landed day and its records; raises when nothing has been landed.

    Only that day's folder is read.
    """
    day = latest_day(landed_files(spark, root), "date")
    return day, read_landed(spark, root, day)


def publish_results(outputs: Mapping[str, DataFrame], root: str, day: dt.date) -> dict[str, str]:
    """Write each named output under results/date=D/<name>, replacing only that day."""
    paths = {}
    for name, df in outputs.items():
        path = f"{day_folder(root, RESULTS_AREA, day)}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def landed_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: path, landing day and record count.

    The file of each record comes from the scan's own metadata, so counting is a
    grouped aggregate over the files rather than a listing loop on the Spark driver.
    """
    landed = read_landed(spark, root)
    return landed.groupBy(F.col("_metadata.file_path").alias("file_path"), F.col("date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed data file: file_path, batch_date, size_bytes and record_count.

    Sizes come from the file listing and record counts from a grouped scan, so
    an emptied day (a schema-only file) is listed with 0 records.
    """
    files = landed_files(spark, root).select(
        F.col("path").alias("file_path"), F.col("date").alias("batch_date"), F.col("length").alias("size_bytes")
    )
    counts = landed_inventory(spark, root).select("file_path", "record_count")
    return files.join(counts, "file_path", "left").select(
        "file_path", "batch_date", "size_bytes", F.coalesce("record_count", F.lit(0)).alias("record_count")
    )


def batch_inventory(feed: DataFrame) -> DataFrame:
    """One row per distinct source object named by the feed, with its day and record count.

    The day comes from the object's date=YYYY-MM-DD path segment.
    """
    day = F.to_date(F.regexp_extract("source_file", r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count")).select(
        "source_file", day.alias("batch_date"), "record_count"
    )
