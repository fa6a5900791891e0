"""How customers and devices respond: payments after messages, light after payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import hour_start, lit_ntz, month_start
from leasebill.operators.medians import exact_medians
from leasebill.schemas import WIDE_MONEY
from leasebill.sources.ingest import row_is_valid

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # in microseconds


def delivered(message_log: DataFrame) -> DataFrame:
    """Messages that reached the customer, each once."""
    return message_log.where(F.upper(F.trim("delivery_status")) == "DELIVERED").dropDuplicates(["message_id"])


def answered_messages(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Each payment with the id and time of the message it answers: the customer's latest one sent until then (of
    several at once, the largest id). Payments before any message are left out.

    The latest message before a day is looked up once for each customer and day. Only within a day are payments and
    messages put in order, so a customer with very many payments is spread over the days of its history."""
    said = F.struct(F.col("sent_at").alias("sent_at"), F.col("message_id").alias("message_id"))
    m = messages.select("customer_id", F.col("sent_at").cast("date").alias("day"), F.col("sent_at").alias("at"), said.alias("said"))
    p = payments.select("customer_id", F.col("paid_at").cast("date").alias("day"), F.col("paid_at").alias("at"), "amount")
    days = (m.groupBy("customer_id", "day").agg(F.max("said").alias("said"))
            .unionByName(p.select("customer_id", "day").distinct(), allowMissingColumns=True)
            .groupBy("customer_id", "day").agg(F.max("said").alias("said")))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("customer_id", "day", F.max("said").over(earlier).alias("said_before"))
    until = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = m.unionByName(p.withColumn("pays", F.lit(True)), allowMissingColumns=True)
    return (both.withColumn("said", F.max("said").over(until)).where("pays")
            .join(before, ["customer_id", "day"]).withColumn("said", F.coalesce("said", "said_before")).where("said is not null")
            .select("customer_id", F.col("at").alias("paid_at"), "amount", "said.message_id", "said.sent_at"))


def message_response(payments: DataFrame, message_log: DataFrame) -> DataFrame:
    """Per message type and month: messages delivered, how many were followed by a payment, and how soon."""
    messages = delivered(message_log)
    answers = (answered_messages(payments, messages).groupBy("message_id")
               .agg(F.count(F.lit(1)).alias("paid"), F.sum("amount").alias("sum"), F.min("paid_at").alias("first_paid_at")))
    rows = (messages.select("message_id", "message_type", "sent_at", month_start(F.col("sent_at")).alias("month_start"))
            .join(answers, "message_id", "left")
            .withColumn("wait", F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("first_paid_at"))))
    key = ["message_type", "month_start"]
    medians = exact_medians(rows, key, "wait", 10 * MINUTE, "median")
    return (rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("messages"), F.count("paid").alias("answered"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("payments"),
                 F.coalesce(F.sum("sum"), F.lit(0)).cast(WIDE_MONEY).alias("amount"))
            .join(medians, key, "left")
            .select(*key, "messages", "answered", (F.col("answered") / F.col("messages")).alias("answered_share"), "payments",
                    "amount", (F.col("median") / DAY).alias("median_days")))


def reactivation_latency(windows: DataFrame, payments: DataFrame, calls: DataFrame, since: dt.datetime) -> DataFrame:
    """Per month: payment hours that settled a customer's arrears, and how soon the control API accepted the
    instruction to light the device.

    A call answers an hour only if it was made after the hour's last payment had arrived; an earlier one did not
    know of it. ``windows`` are light windows with their coverage columns; calls are kept from ``since`` on."""
    key = ["customer_id", "payment_hour"]
    covering = F.add_months("first_billable_month_start", F.col("months_covered_before"))
    settling = windows.where(F.col("activates") & (F.col("payment_hour") >= lit_ntz(since))
                             & (month_start(F.col("last_payment_date")) > covering)
                             & (F.col("cumulative_paid_before") < F.col("unlock_price"))).select(*key, "last_payment_date")
    arrived = (payments.where(row_is_valid(payments) & (F.col("paid_at") >= lit_ntz(since)))
               .groupBy("customer_id", hour_start(F.col("paid_at")).alias("payment_hour")).agg(F.max("ingested_at").alias("arrived_at")))
    accepted = (calls.where((F.upper(F.trim("status")) == "ACCEPTED") & F.col("responded_at").isNotNull())
                .select(*key, "sent_at", "responded_at"))
    answers = (accepted.join(arrived, key).where(F.col("sent_at") >= F.col("arrived_at"))
               .groupBy(*key).agg(F.min("responded_at").alias("answered_at")))
    rows = (settling.join(answers, key, "left").withColumn("month_start", month_start(F.col("payment_hour")))
            .withColumn("latency", F.timestamp_diff("MICROSECOND", F.col("last_payment_date"), F.col("answered_at"))))
    medians = exact_medians(rows, ["month_start"], "latency", MINUTE, "median")
    hours = lambda c: c.cast("double") / HOUR
    return (rows.groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("settled"), F.count("latency").alias("accepted"),
                 F.count(F.when(F.col("latency") <= HOUR, True)).alias("within_hour"),
                 (F.avg("latency") / HOUR).alias("mean_hours"), hours(F.max("latency")).alias("max_hours"))
            .join(medians, "month_start", "left")
            .select("month_start", "settled", "accepted", "within_hour", "mean_hours", hours(F.col("median")).alias("median_hours"), "max_hours"))
