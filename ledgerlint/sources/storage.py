"""Where jobs keep their outputs, and how tables are written and read back.

Jobs write under a folder every executor can reach. By default that is the
folder the cluster names in `spark.checkpoint.dir`, read from the session, or
else a folder under the session's warehouse. Writes go through Spark's commit
protocol, so a lost executor only causes its tasks to be retried.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    It is the folder in `spark.checkpoint.dir`. Where that is unset, a folder
    under the session's warehouse is set as the checkpoint folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgerlint/{label}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at `path` with `df` (an empty frame still replaces it)."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_tables(tables: Mapping[str, DataFrame], target: str, fmt: str = "parquet") -> dict[str, str]:
    """Replace each named table under `target`; returns the paths written."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{target.rstrip('/')}/{name}"
        replace_table(df, paths[name], fmt)
    return paths


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
