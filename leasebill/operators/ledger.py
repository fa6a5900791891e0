"""Payment ledger: hourly buckets, running totals and coverage.

Plan shape. Raw payment rows are checked row by row, then hash-partitioned by
(customer_id, clock hour), where copies of a payment are dropped and the hour
is aggregated without a further exchange. Only then are the buckets matched
to contracts. A customer holding a large share of all payments is therefore
spread over many tasks by hour, and the per-customer running-total window
sees at most one row per clock hour of history, a bound set by the calendar
rather than by payment volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import hour_start, month_start
from leasebill.functions.money import money, months_covered, zero_money
from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.sources.ingest import row_is_valid


def _in_order(function, column: str) -> F.Column:
    """``function`` (min or max) of a column, in an aggregation that reads its groups in order.

    Spark hashes plain aggregates: a task then holds an entry for each of its
    groups, once for partial and once for final results. Aggregates over a
    struct are sorted instead, and a task holds one group at a time."""
    return function(F.struct(column))[column]


def _bucketed(payments: DataFrame, bucket: F.Column, name: str) -> DataFrame:
    """Valid-looking payment rows, one per payment_id, co-partitioned by
    (customer_id, bucket). Copies of a payment share the bucket, so the
    de-duplication needs no exchange of its own."""
    rows = (payments.where(row_is_valid(payments))
            .select("payment_id", "customer_id", "paid_at", "amount", bucket.alias(name)))
    return (rows.repartition("customer_id", name)
            .groupBy("customer_id", name, "payment_id").agg(F.first(F.struct("paid_at", "amount")).alias("_first"))
            .select("payment_id", "customer_id", "_first.*", name))


HOURLY_COLUMNS = ["customer_id", "payment_hour", "amount_in_hour", "payments_in_hour", "last_payment_date"]


def hourly_buckets(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """One row per customer and clock hour with payments: amount, count and
    the earliest and latest payment time in the hour. Every other payment
    aggregate (days, months, totals) is rolled up from these buckets, so one
    job scans and shuffles the raw payments once."""
    # The first payment is asked for even where only amounts are used: it keeps the aggregation in order.
    in_order = lambda total: F.when(_in_order(F.min, "paid_at").isNotNull(), total)
    hourly = (_bucketed(payments, hour_start(F.col("paid_at")), "payment_hour")
              .groupBy("customer_id", "payment_hour")
              .agg(in_order(money(F.sum("amount"))).alias("amount_in_hour"),
                   F.count(F.lit(1)).cast("int").alias("payments_in_hour"),
                   _in_order(F.min, "paid_at").alias("first_payment_date"),
                   _in_order(F.max, "paid_at").alias("last_payment_date")))
    return hourly.join(contract_ids.select("customer_id"), "customer_id", "left_semi")


def hourly_payments(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """Hourly buckets with the published columns."""
    return hourly_buckets(payments, contract_ids).select(*HOURLY_COLUMNS)


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """One row per customer and calendar day with payments (the grain of
    as-of lookups: "paid before D" never splits a day). A day holds at most
    24 buckets, so this roll-up is cheap and co-partitioned with its input."""
    return (hourly.groupBy("customer_id", F.col("payment_hour").cast("date").alias("paid_date"))
            .agg(money(F.sum("amount_in_hour")).alias("day_amount"),
                 F.sum("payments_in_hour").cast("int").alias("day_payments"),
                 _in_order(F.min, "first_payment_date").alias("day_first_paid_at"),
                 _in_order(F.max, "last_payment_date").alias("day_last_paid_at")))


def daily_payments(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    return daily_from_hourly(hourly_buckets(payments, contract_ids))


def cumulative_payments(hourly: DataFrame) -> DataFrame:
    """Running total after and before every payment hour (before is null on a
    customer's first hour)."""
    w = Window.partitionBy("customer_id").orderBy("payment_hour")
    return hourly.select(
        "customer_id", "payment_hour", "last_payment_date", "amount_in_hour",
        money(F.sum("amount_in_hour").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .alias("cumulative_paid_so_far"),
        money(F.sum("amount_in_hour").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("cumulative_paid_before"))


def payment_coverage(cumulative: DataFrame, terms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whole months covered before and after each payment hour, with the
    customer's terms needed by activation."""
    t = terms.select("customer_id", "first_billable_amount", "monthly_emi", "unlock_price",
                     "free_days_end", "first_billable_month_start")
    j = cumulative.join(t, "customer_id")
    before = F.coalesce(F.col("cumulative_paid_before"), zero_money())
    return (j.withColumn("cumulative_paid_before", before)
            .withColumn("months_covered_before",
                        months_covered(before, F.col("first_billable_amount"), F.col("monthly_emi"), policy))
            .withColumn("months_covered_after",
                        months_covered(F.col("cumulative_paid_so_far"), F.col("first_billable_amount"),
                                       F.col("monthly_emi"), policy)))


COVERAGE_COLUMNS = ["customer_id", "payment_hour", "last_payment_date", "cumulative_paid_before",
                    "cumulative_paid_so_far", "first_billable_amount", "monthly_emi",
                    "months_covered_before", "months_covered_after"]


def credit_after(total: F.Column, covered: F.Column, first_amount: F.Column, instalment: F.Column) -> F.Column:
    """Money parked toward the next month once ``covered`` months are paid."""
    return money(F.when(covered.isNull(), F.lit(None))
                 .when(covered == 0, total)
                 .otherwise(total - first_amount - (covered - F.lit(1)).cast("decimal(10,0)") * instalment))


def customer_totals(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """Per paying customer: total paid, number of payments, last payment time.
    Aggregated per day first, so a customer with a huge share of payments
    reaches the final aggregation as one partial row per day and task."""
    return totals_from_daily(daily_payments(payments, contract_ids))


def totals_from_daily(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("customer_id")
            .agg(money(F.sum("day_amount")).alias("total_paid"),
                 F.sum("day_payments").cast("long").alias("payment_count"),
                 F.max("day_last_paid_at").alias("last_paid_at")))


def with_totals(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Every usable contract with its totals; non-payers get 0."""
    return (terms.join(totals, "customer_id", "left")
            .withColumn("total_paid", F.coalesce("total_paid", zero_money()))
            .withColumn("payment_count", F.coalesce("payment_count", F.lit(0).cast("long"))))


def payment_attribution(coverage: DataFrame) -> DataFrame:
    """Month a payment was made against the first month it starts to cover."""
    pm = month_start(F.col("last_payment_date"))
    covering = F.add_months(F.col("first_billable_month_start"), F.col("months_covered_before"))
    return (coverage.select("customer_id", "payment_hour", pm.alias("payment_month"),
                            covering.alias("covering_month_start"))
            .withColumn("timing", F.when(F.col("payment_month") < F.col("covering_month_start"), "EARLY")
                        .when(F.col("payment_month") == F.col("covering_month_start"), "ON_TIME")
                        .when(F.col("payment_month") > F.col("covering_month_start"), "ARREARS")))


def monthly_payments(calendar: DataFrame, buckets: DataFrame) -> DataFrame:
    """Every calendar month with the payments made in it (0 when none), straight from the hourly buckets: each
    roll-up in between would sort them once more."""
    per_month = (buckets.groupBy("customer_id", month_start(F.col("payment_hour")).alias("billing_month_start"))
                 .agg(money(F.sum("amount_in_hour")).alias("month_paid"),
                      F.sum("payments_in_hour").cast("int").alias("payments_count"),
                      _in_order(F.min, "first_payment_date").alias("first_payment_at")))
    return (calendar.select("customer_id", "billing_month_start")
            .join(per_month, ["customer_id", "billing_month_start"], "left")
            .select("customer_id", "billing_month_start",
                    F.coalesce("month_paid", zero_money()).alias("month_paid"),
                    F.coalesce("payments_count", F.lit(0)).alias("payments_count"),
                    "first_payment_at"))
