"""Sets of tables that readers see whole or not at all, one version for each batch.

The tables of some batches are written into a new folder. Only when all are
complete does one small file list these batches with that folder; Spark's
commit moves it into place in a single step. Readers go by the lists, so they
never see half a version, and nothing that they may be reading is changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.storage import replace_table


def new_edition(root: str) -> str:
    """A fresh folder for the tables of some batches."""
    return f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"


def write_batches(tables: Mapping[str, DataFrame], edition: str, by: str = "batch_date") -> None:
    """Write tables into an edition's folder, split by batch."""
    for name, df in tables.items():
        df.write.mode("overwrite").partitionBy(by).parquet(f"{edition}/{name}")


def published(spark: SparkSession, root: str, by: str = "batch_date") -> DataFrame | None:
    """The entry of each batch's current version, or null if nothing was ever published."""
    try:
        entries = spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/published")
    except AnalysisException:
        return None
    payload = F.struct(*[c for c in entries.columns if c != by])
    return entries.groupBy(by).agg(F.max_by(payload, F.struct("number", "edition")).alias("entry")).select(by, "entry.*")


def publish(spark: SparkSession, entries: DataFrame, root: str, edition: str) -> None:
    """Make an edition the current version of its batches. `entries` has one row for each batch, with any facts to keep."""
    before = published(spark, root)
    number = 1 + (before.agg(F.max("number")).first()[0] if before is not None else 0)
    replace_table(entries.withColumns({"edition": F.lit(edition), "number": F.lit(number)}).coalesce(1), f"{root.rstrip('/')}/published/{edition.rsplit('/', 1)[1]}")


def read_version(spark: SparkSession, root: str, schemas: Mapping[str, str], batch: dt.date | None = None, by: str = "batch_date") -> dict[str, DataFrame]:
    """All tables of one batch's version: that of the greatest published batch, or of the one asked for."""
    entries = published(spark, root, by)
    if entries is not None:
        entries = entries.where(F.col(by) == F.lit(batch)) if batch else entries.orderBy(F.desc(by))
    entry = entries.first() if entries is not None else None
    if entry is None:
        raise LookupError(f"no version is published for {batch or 'any batch'}")
    return {name: read_edition(spark, entry["edition"], name, schema).where(F.col(by) == F.lit(entry[by])) for name, schema in schemas.items()}


def read_edition(spark: SparkSession, edition: str, name: str, schema: str) -> DataFrame:
    """One table of an edition, with the columns of its schema in order; the table may be empty."""
    df = spark.read.schema(schema).parquet(f"{edition}/{name}")
    return df.select(*[part.split()[0] for part in schema.split(", ")])
