"""Continuous payment processing with Structured Streaming.

Two streams work hand in hand:

1. ``take_payments`` reads payment files as they land, in arrival order. Valid
   payments are merged into the ledger, copies dropped by ``payment_id``;
   invalid rows go to the quarantine once each, with a reason. What the new
   payments add to each customer and hour is handed on.
2. ``follow_customers`` keeps every customer's running totals as state (see
   ``totals``), logs the totals that a batch changed, and emits the activation
   instructions of closed hours that differ from the last one emitted.

An hour is closed once a row that arrived at or after its end has been read, or
when the clock says so (``close_hours``). Files, totals and clock share one
order of runs (see ``Journal``), so a correction always follows what it
corrects, whichever of them started it. A stopped job resumes from its
checkpoints; a batch that is run again skips what it has written.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebill import schemas
from leasebill.functions.dates import hour_start, lit_ntz
from leasebill.operators import activation
from leasebill.operators import ledger as ledger_ops
from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.sources import ingest
from leasebill.sources.journal import Journal
from leasebill.sources.sinks import append_new, read_table
from leasebill.streaming import totals
from leasebill.streaming.stateful import state_on_disk

QUARANTINE = T.StructType([*schemas.PAYMENTS.fields, T.StructField("reason", T.StringType())])
LEDGER = T.StructType([*schemas.PAYMENTS.fields, T.StructField("run", T.LongType()), T.StructField("paid_month", T.DateType())])
HOUR_KEY = ["customer_id", "payment_hour"]
WINDOW_VALUES = ["light_start_date", "light_end_date", "days_of_light", "activates"]
TOTAL_VALUES = ["last_payment_date", "cumulative_paid_before", "cumulative_paid_so_far"]
LOGS = {"totals": (schemas.RUNNING_TOTALS, HOUR_KEY), "instructions": (schemas.LIGHT_WINDOWS, HOUR_KEY),
        "collections": (schemas.COLLECTIONS, ["window_start", "channel"])}
# What closes hours: rows read from files, and the clock.
FILES, CLOCK, TOTALS = "files", "clock", "totals"
BYTES_PER_BATCH = 1 << 30


def collections_by_channel(ledger: DataFrame) -> DataFrame:
    """Hourly collections per payment channel: count, amount, distinct payers."""
    return (ledger.groupBy(hour_start(F.col("paid_at")).alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"),
                 F.countDistinct("customer_id").alias("payers")))


@dataclass
class PaymentPipeline:
    spark: SparkSession
    base: str
    terms: DataFrame
    policy: Policy = DEFAULT_POLICY
    compact_every: int = 50
    journal: Journal = field(init=False)

    def __post_init__(self):
        self.journal = Journal(self.spark, f"{self.base}/journal", LOGS)
        self._one_at_a_time = threading.RLock()  # the two streams' batches run in threads of their own

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    # ------------------------------------------------------------ tables

    def _ledger(self) -> DataFrame:
        table = read_table(self.spark, self.path("ledger"), LEDGER)
        return table if table is not None else self.spark.createDataFrame([], LEDGER)

    def ledger(self) -> DataFrame:
        return self._ledger().select(*schemas.PAYMENTS.names)

    def quarantine(self) -> DataFrame | None:
        return read_table(self.spark, self.path("quarantine"), QUARANTINE)

    # ------------------------------------------------------------ payments

    def take_payments(self, batch: DataFrame, batch_id: int) -> None:
        """Merges one micro-batch of deliveries and hands on what it adds."""
        with self._one_at_a_time:
            run, ids = self.journal.claim(FILES, batch_id), self.terms.select("customer_id")
            month = F.trunc(F.col("paid_at").cast("date"), "month")
            rows = ingest.valid_payments(batch, ids).withColumn("paid_month", month).withColumn("run", F.lit(run))
            append_new(rows, self.path("ledger"), ["payment_id"], partition_by="paid_month")
            append_new(ingest.payment_quarantine(batch, ids), self.path("quarantine"), ["payment_id"])
            stats = batch.agg(F.max("ingested_at").alias("read"), F.collect_set(month).alias("months")).first()
            paid_into = self._ledger().where(F.col("paid_month").isin(stats.months)) if stats.months else self._ledger()
            new = paid_into.where(F.col("run") == run)
            append_new(totals.added(ledger_ops.hourly_buckets(new, ids)), self.path(f"added/run={run}"), ["customer_id", "hour"])
            hours = new.select(hour_start(F.col("paid_at")).alias("window_start"), "channel").distinct()
            self.journal.append("collections", collections_by_channel(
                paid_into.withColumn("window_start", hour_start(F.col("paid_at")))
                .join(hours, ["window_start", "channel"], "left_semi").drop("window_start")), run)
            # Last: a batch that stopped half way has to find its hours still open.
            self.journal.finish(run, FILES, stats.read)

    # ------------------------------------------------------------ totals and instructions

    def follow_customers(self, batch: DataFrame, batch_id: int) -> None:
        """Logs the changed totals of one micro-batch and the instructions that follow from them."""
        with self._one_at_a_time:
            run = self.journal.claim(TOTALS, batch_id)
            now = totals.cumulative(totals.running_totals(batch))
            self.journal.append("totals", self._changed("totals", now, TOTAL_VALUES), run)
            self._instruct(run, TOTALS, self.journal.through(FILES, CLOCK))
            if batch_id and batch_id % self.compact_every == 0:
                self.journal.compact()

    def close_hours(self, through: dt.datetime | None = None) -> None:
        """Closes every hour that ends at or before ``through`` (the clock, when no newer file arrives), or
        those that the rows read so far have closed."""
        with self._one_at_a_time:
            run = self.journal.claim(CLOCK)
            through = max((t for t in (through, self.journal.through(FILES, CLOCK)) if t is not None), default=None)
            self._instruct(run, CLOCK, through)

    def _instruct(self, run: int, source: str, through: dt.datetime | None) -> None:
        """Emits the windows of hours closed by ``through``: those whose totals this run changed, and those
        that were still open when instructions were last emitted."""
        if through is None:
            return
        before = self.journal.through(TOTALS, CLOCK, before=run)
        end = F.col("payment_hour") + F.expr("INTERVAL 1 HOUR")
        due = (F.col("run") == run) if before is None else (F.col("run") == run) | (end > lit_ntz(before))
        rows = self.journal.latest("totals", keep_run=True).where(end <= lit_ntz(through))
        rows = (rows if before is None else rows.where(due)).drop("run")
        windows = activation.light_windows(ledger_ops.payment_coverage(rows, self.terms, self.policy), self.policy)
        self.journal.append("instructions", self._changed("instructions", windows, WINDOW_VALUES), run)
        self.journal.finish(run, source, through)

    def _changed(self, log: str, rows: DataFrame, values: list[str]) -> DataFrame:
        """Those of ``rows`` that say something else than the last row of their hour in ``log``."""
        told = self.journal.latest(log).select(*HOUR_KEY, F.struct(*values).alias("_told"))
        return (rows.select(*HOUR_KEY, *values).join(told, HOUR_KEY, "left")
                .where(~F.col("_told").eqNullSafe(F.struct(*values))).drop("_told"))

    # ------------------------------------------------------------ driving

    def start(self, landing: str, checkpoint: str, files_per_batch: int | None = None) -> list:
        """Starts the two streams over ``landing``, to run until stopped; returns their queries."""
        with state_on_disk(self.spark):
            return [stream.trigger(processingTime="1 minute").start()
                    for stream in (self._payments(landing, checkpoint, files_per_batch), self._customers(checkpoint))]

    def _payments(self, landing: str, checkpoint: str, files_per_batch: int | None):
        # By size, unless told otherwise: a batch has a price of its own, however small its files are.
        most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
        stream = self.spark.readStream.schema(schemas.PAYMENTS).option(*most).parquet(landing)
        return stream.writeStream.foreachBatch(self.take_payments).option("checkpointLocation", f"{checkpoint}/payments")

    def _customers(self, checkpoint: str):
        additions = self.spark.readStream.schema(schemas.ADDED).parquet(self.path("added/run=*"))
        return (totals.paid_so_far(additions).writeStream.outputMode("update").foreachBatch(self.follow_customers)
                .option("checkpointLocation", f"{checkpoint}/customers"))

    def run_available(self, landing: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Processes every file that has landed, then stops."""
        self._payments(landing, checkpoint, files_per_batch).trigger(availableNow=True).start().awaitTermination()
        with state_on_disk(self.spark):
            self._customers(checkpoint).trigger(availableNow=True).start().awaitTermination()
        self.close_hours()

    # ------------------------------------------------------------ views

    def coverage_view(self) -> DataFrame:
        """``payment_coverage`` of everything read so far."""
        return ledger_ops.payment_coverage(self.journal.latest("totals"), self.terms, self.policy).select(
            *HOUR_KEY, "cumulative_paid_before", "cumulative_paid_so_far", "months_covered_before", "months_covered_after")

    def collections_view(self) -> DataFrame:
        return self.journal.latest("collections")

    def instructions_view(self) -> DataFrame:
        """The last instruction of every closed customer hour."""
        return self.journal.latest("instructions")
