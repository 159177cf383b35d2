"""Validate an order feed continuously as its files land.

Each micro-batch is validated in `foreachBatch`. Row rules need only the batch.
The keep-first duplicate rule needs every record seen so far, in any arrival
order: the job keeps, per well-formed ID, the earliest record seen (its row
number, fields and whether it failed another rule) as state deltas written per
micro-batch and folded into a snapshot every few micro-batches. A record that arrives after an earlier copy fails R05 at once; an
earlier copy arriving late displaces the stored first record, which then gets
its R05 log row and, if it had been valid, a retraction of its valid row.

Every output of micro-batch N is written to folders keyed by N in overwrite
mode, so a batch replayed after a restart replaces its own output; the stream's
progress lives in the checkpoint, so a restart neither loses nor repeats rows.
Once all files are read, the log sink holds exactly the batch violation log and
the valid sink, less its retractions, exactly the batch valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlint.operators import validation as V
from ledgerlint.operators.joins import lookup_join
from ledgerlint.operators.rules import KeepFirstRule, Rule, RowRule
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources.feed import FEED_COLUMNS, FEED_SCHEMA, apply_missing_tokens

LOG_COLUMNS = ("row_number", "rule_id", "rule_name", "dimension", *ORDER_FIELDS)
VALID_COLUMNS = ("row_number", "batch_date", "source_file", "order_id", "customer_id", "order_date", "amount", "status", "note")


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
    """The landed feed files under `source_dir` as a stream, fields as read."""
    stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    return apply_missing_tokens(stream.select(*FEED_COLUMNS))


class FeedStreamValidator:
    """foreachBatch handler that validates micro-batches and keeps keep-first state."""

    def __init__(self, output_root: str, rules: Sequence[Rule] | None = None, compact_every: int = 50):
        self.root = output_root.rstrip("/")
        self.compact_every = compact_every
        self.rules = list(rules or order_rules())
        keep_first = [r for r in self.rules if isinstance(r, KeepFirstRule)]
        if len(keep_first) != 1:
            raise ValueError("the stream validator expects exactly one keep-first rule")
        self.unique = keep_first[0]
        self.row_rules = [r for r in self.rules if isinstance(r, RowRule)]

    def path(self, output: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{output}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    STATE_SCHEMA = (
        "key STRING, first_row BIGINT, other_failed BOOLEAN, batch_date DATE, "
        + ", ".join(f"{c} STRING" for c in ORDER_FIELDS)
    )

    def _read_state(self, spark: SparkSession, output: str, column: str) -> DataFrame:
        try:
            return spark.read.schema(f"{self.STATE_SCHEMA}, {column} BIGINT").parquet(self.path(output))
        except AnalysisException:
            return spark.createDataFrame([], f"{self.STATE_SCHEMA}, {column} BIGINT")

    def _latest_snapshot(self, spark: SparkSession, batch_id: int) -> int | None:
        """The newest compacted snapshot usable by micro-batch `batch_id` (listed, not read)."""
        base = self.path("snapshot")
        try:
            listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(base)
        except AnalysisException:
            return None
        latest = listing.where(F.col("upto") <= batch_id).agg(F.max("upto").alias("s")).first()["s"]
        return None if latest is None else int(latest)

    def _state_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """State rows covering micro-batches before `batch_id`: the newest snapshot plus later deltas."""
        snapshot = self._latest_snapshot(spark, batch_id)
        deltas = self._read_state(spark, "state", "batch_id").where(F.col("batch_id") < batch_id)
        if snapshot is None:
            return deltas.drop("batch_id")
        base = self._read_state(spark, "snapshot", "upto").where(F.col("upto") == snapshot).drop("upto")
        return base.unionByName(deltas.where(F.col("batch_id") >= snapshot).drop("batch_id"))

    @staticmethod
    def _earliest(state: DataFrame) -> DataFrame:
        payload = F.struct(*[F.col(c) for c in ("other_failed", "batch_date", *ORDER_FIELDS)])
        return state.groupBy("key").agg(
            F.min("first_row").alias("prior_row"), F.min_by(payload, F.col("first_row")).alias("prior")
        )

    def _prior_firsts(self, spark: SparkSession, batch_id: int, keys: DataFrame) -> DataFrame:
        """The earliest stored record of every key of this micro-batch."""
        return self._earliest(self._state_before(spark, batch_id).join(keys, "key", "left_semi"))

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold every delta before `batch_id` into one snapshot keyed by `batch_id`."""
        folded = self._earliest(self._state_before(spark, batch_id)).select(
            "key",
            F.col("prior_row").alias("first_row"),
            F.col("prior.other_failed").alias("other_failed"),
            F.col("prior.batch_date").alias("batch_date"),
            *[F.col(f"prior.{c}").alias(c) for c in ORDER_FIELDS],
        )
        folded.write.mode("overwrite").parquet(f"{self.path('snapshot')}/upto={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._compact(spark, batch_id)
        u = self.unique
        flagged = V.flag_rows(batch, self.row_rules).withColumn("_eligible", F.coalesce(u.eligible, F.lit(False)))
        other_failed = V.any_failed(self.row_rules)
        flagged = flagged.withColumn("_other_failed", other_failed).persist()

        eligible = flagged.where("_eligible")
        payload = F.struct(*[F.col(c) for c in ("_other_failed", "batch_date", *ORDER_FIELDS)])
        batch_firsts = eligible.groupBy(F.col(u.key).alias("key")).agg(
            F.min(u.order_by).alias("batch_row"),
            F.min_by(payload, F.col(u.order_by)).alias("first"),
            F.count(F.lit(1)).alias("batch_copies"),
        )
        prior = self._prior_firsts(spark, batch_id, batch_firsts.select("key"))
        merged = batch_firsts.join(prior, "key", "left").persist()

        # Rows of this batch fail R05 when an earlier copy exists anywhere so far. A key seen once can't have one.
        first_rows = merged.where((F.col("batch_copies") > 1) | F.col("prior_row").isNotNull()).select(
            F.col("key").alias("_key"),
            F.least(F.col("batch_row"), F.coalesce(F.col("prior_row"), F.col("batch_row"))).alias("_first_row"),
            "batch_copies",
        )
        probe_key = F.when(F.col("_eligible"), F.col(u.key)).otherwise(
            F.concat(F.lit("\u0001"), F.col(u.order_by).cast("string"))
        )
        judged = lookup_join(flagged, first_rows, probe_key, "_key", "batch_copies", F.col(u.order_by))
        judged = judged.withColumn(
            u.flag_column, F.coalesce(F.col("_eligible") & (F.col(u.order_by) > F.col("_first_row")), F.lit(False))
        ).persist()
        log = V.violations(judged, self.rules, ("batch_date", *ORDER_FIELDS))

        # Stored first records displaced by an earlier copy in this batch.
        displaced = merged.where(F.col("prior_row").isNotNull() & (F.col("batch_row") < F.col("prior_row")))
        displaced_log = displaced.select(
            F.col("prior_row").alias("row_number"),
            F.lit(u.rule_id).alias("rule_id"),
            F.lit(u.rule_name).alias("rule_name"),
            F.lit(u.dimension).alias("dimension"),
            F.col("prior.batch_date").alias("batch_date"),
            *[F.col(f"prior.{c}").alias(c) for c in ORDER_FIELDS],
        )
        retractions = displaced.where(~F.col("prior.other_failed")).select(F.col("prior_row").alias("row_number"))
        all_log = log.unionByName(displaced_log).persist()
        counts = all_log.groupBy("batch_date", "rule_id", "rule_name").agg(F.count(F.lit(1)).alias("failed_count"))
        valid = judged.where(~V.any_failed(self.rules)).select(*VALID_COLUMNS)
        improved = merged.where(F.col("prior_row").isNull() | (F.col("batch_row") < F.col("prior_row"))).select(
            "key",
            F.col("batch_row").alias("first_row"),
            F.col("first._other_failed").alias("other_failed"),
            F.col("first.batch_date").alias("batch_date"),
            *[F.col(f"first.{c}").alias(c) for c in ORDER_FIELDS],
        )

        all_log.select(*LOG_COLUMNS).write.mode("overwrite").parquet(self.path("log", batch_id))
        valid.write.mode("overwrite").parquet(self.path("valid", batch_id))
        retractions.write.mode("overwrite").parquet(self.path("retracted", batch_id))
        counts.write.mode("overwrite").parquet(self.path("counts", batch_id))
        # State goes last: a replay of this batch reads only earlier deltas.
        improved.write.mode("overwrite").parquet(self.path("state", batch_id))
        all_log.unpersist()
        judged.unpersist()
        merged.unpersist()
        flagged.unpersist()


def start_validation(
    stream: DataFrame,
    output_root: str,
    checkpoint_dir: str,
    rules: Sequence[Rule] | None = None,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start validating `stream` into the sinks under `output_root`.

    Every `compact_every` micro-batches the keep-first state deltas are folded
    into a snapshot, so a micro-batch reads one snapshot and a few deltas.
    """
    handler = FeedStreamValidator(output_root, rules, compact_every)
    writer = stream.writeStream.foreachBatch(handler.process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log(spark: SparkSession, output_root: str) -> DataFrame:
    """The violation log accumulated by the stream."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/log").select(*LOG_COLUMNS)


def read_valid(spark: SparkSession, output_root: str) -> DataFrame:
    """The valid rows accumulated by the stream, less retracted ones, without row numbers."""
    root = output_root.rstrip("/")
    valid = spark.read.parquet(f"{root}/valid").select(*VALID_COLUMNS)
    retracted = spark.read.parquet(f"{root}/retracted").select("row_number")
    return valid.join(retracted, "row_number", "left_anti").drop("row_number")


def read_rule_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Running failure counts per landing day and rule: the sum of every micro-batch's increments."""
    increments = spark.read.parquet(f"{output_root.rstrip('/')}/counts")
    return increments.groupBy("batch_date", "rule_id", "rule_name").agg(
        F.sum("failed_count").cast("long").alias("failed_count")
    )
