"""Hourly payment buckets as a stateful Structured Streaming aggregation.

The stream is de-duplicated on ``payment_id`` and aggregated per customer and
one-hour event-time window. There is no watermark: a payment counts in its hour
however late it arrives and in whatever order files are read. The state, one
entry per payment and per bucket, therefore never expires and is kept on disk.
Each micro-batch emits the buckets it changed (update mode) into a change log
keyed by bucket and batch; the latest row per bucket is the current state.

Event-time windows are aligned to whole hours of the session time zone's UTC
offset, so the session must run in UTC (as ``RECOMMENDED_CONF`` sets) for
windows to equal local clock hours.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebill import schemas
from leasebill.sources.ingest import row_is_valid
from leasebill.sources.sinks import append_new, read_table

KEY = ["customer_id", "payment_hour"]
_STATE = "spark.sql.streaming.stateStore."
# State on disk, without the megabytes that each of many small stores would reserve ahead.
_ON_DISK = {_STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            _STATE + "rocksdb.allowFAllocate": "false"}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state on disk."""
    before = {k: spark.conf.get(k, None) for k in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def hourly_stream(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """Streaming hourly buckets of valid payments (a streaming DataFrame)."""
    rows = (payments.where(row_is_valid(payments))
            .join(contract_ids.select("customer_id"), "customer_id", "left_semi")
            .withColumn("event_time", F.col("paid_at").cast("timestamp"))
            .dropDuplicates(["payment_id"]))
    return (rows.groupBy("customer_id", F.window("event_time", "1 hour").alias("w"))
            .agg(F.sum("amount").cast(schemas.MONEY).alias("amount_in_hour"),
                 F.count(F.lit(1)).cast("int").alias("payments_in_hour"),
                 F.max("paid_at").alias("last_payment_date"))
            .withColumn("payment_hour", F.col("w.start").cast("timestamp_ntz"))
            .drop("w"))


def run_hourly_stream(spark: SparkSession, landing: str, contract_ids: DataFrame, log_path: str,
                      checkpoint: str) -> None:
    """Process every landed payment file in one micro-batch, appending changed
    buckets to the change log, then stop (a restart resumes from the
    checkpoint)."""
    stream = spark.readStream.schema(schemas.PAYMENTS).parquet(landing)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), log_path, [*KEY, "batch_id"],
                   partition_by="batch_id")

    with state_on_disk(spark):
        q = (hourly_stream(stream, contract_ids).writeStream.outputMode("update")
             .foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()


def hourly_view(spark: SparkSession, log_path: str) -> DataFrame | None:
    """Current hourly buckets: the latest logged row per bucket."""
    log = read_table(spark, log_path)
    if log is None:
        return None
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("customer_id", "payment_hour", "amount_in_hour", "payments_in_hour", "last_payment_date"))
