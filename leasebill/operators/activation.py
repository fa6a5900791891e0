"""Device activation windows after payments.

After every customer payment hour the device's light window is decided by
six ordered cases on the cumulative total (the first that holds wins):

1. the unlock price is reached: light from the day after the free period,
   open-ended;
2. the payment month is after the first month not yet covered (arrears):
   light from the payment date;
3. paid on days 1-5 of that month: light from its 6th;
4. paid later in that month: light from the next month's 1st;
5. paid before the first billable month while the free period reaches into
   it, with nothing covered before: light from the day after the free period;
6. otherwise the 1st of the first uncovered month.

The window ends on the last day of the last covered month. A payment that
does not raise coverage, or yields no day of light, does not activate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import hour_start, lit_ntz, month_start
from leasebill.functions.money import money, months_covered, zero_money
from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.sources.ingest import row_is_valid


def light_windows(coverage: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Start case, start and end date, days of light and the activation flag
    for every payment_coverage row (terms columns included).

    The case, its start date, the end date and the days of light come out of
    one CASE expression that yields a struct per branch, so that each input
    expression is written once and the generated code stays compact."""
    fbm = F.col("first_billable_month_start")
    after, before = F.col("months_covered_after"), F.col("months_covered_before")
    covering = F.add_months(fbm, before)
    lpd = F.col("last_payment_date")
    pm = month_start(lpd)
    f0 = F.col("free_days_end")
    end = F.when(after > 0, F.last_day(F.add_months(fbm, after - F.lit(1))))

    def branch(case: int, start: F.Column, end_date: F.Column | None) -> F.Column:
        if end_date is None:
            return F.struct(F.lit(case).alias("case"), start.alias("start"), F.lit(None).cast("date").alias("end"),
                            F.lit(None).cast("int").alias("days"))
        days = F.coalesce(F.greatest(F.lit(0), F.datediff(end_date, start) + F.lit(1)), F.lit(0))
        return F.struct(F.lit(case).alias("case"), start.alias("start"), end_date.alias("end"),
                        days.cast("int").alias("days"))

    window = (F.when(F.col("cumulative_paid_so_far") >= F.col("unlock_price"), branch(1, F.date_add(f0, 1), None))
              .when(pm > covering, branch(2, lpd.cast("date"), end))
              .when((pm == covering) & (F.dayofmonth(lpd) <= policy.grace_days),
                    branch(3, F.date_add(pm, policy.grace_days), end))
              .when(pm == covering, branch(4, F.add_months(covering, 1), end))
              .when((pm < fbm) & (f0 >= fbm) & (before == 0), branch(5, F.date_add(f0, 1), end))
              .otherwise(branch(6, covering, end)))
    w = F.col("_window")
    return (coverage.withColumn("_window", window)
            .withColumn("start_case", w["case"])
            .withColumn("light_start_date", w["start"])
            .withColumn("light_end_date", w["end"])
            .withColumn("days_of_light", w["days"])
            .withColumn("activates", (w["case"] == 1) | F.coalesce((after > before) & (w["days"] > 0), F.lit(False)))
            .drop("_window"))


LIGHT_WINDOW_COLUMNS = ["customer_id", "payment_hour", "start_case", "light_start_date", "light_end_date",
                        "days_of_light", "activates"]


def coverage_since(recent: DataFrame, earlier: DataFrame, terms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Coverage rows for the ``recent`` hourly buckets only.

    ``earlier`` holds what their customers paid before (customer_id, amount;
    several rows of a customer add up), so the running window covers just the
    recent hours, whatever the length of the history.
    """
    prior = earlier.groupBy("customer_id").agg(F.sum("amount").alias("_prior"))
    w = Window.partitionBy("customer_id").orderBy("payment_hour")
    running = (recent.join(prior, "customer_id", "left")
               .withColumn("_prior", F.coalesce("_prior", zero_money()))
               .withColumn("_in_window", F.sum("amount_in_hour").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("cumulative_paid_so_far", money(F.col("_prior") + F.col("_in_window")))
               .withColumn("cumulative_paid_before",
                           money(F.col("cumulative_paid_so_far") - F.col("amount_in_hour")))
               .drop("_prior", "_in_window"))
    t = terms.select("customer_id", "first_billable_amount", "monthly_emi", "unlock_price",
                     "free_days_end", "first_billable_month_start", "account_number")
    return (running.join(t, "customer_id")
            .withColumn("months_covered_before", months_covered(
                F.col("cumulative_paid_before"), F.col("first_billable_amount"), F.col("monthly_emi"), policy))
            .withColumn("months_covered_after", months_covered(
                F.col("cumulative_paid_so_far"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)))


def addressed(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """Those of ``windows`` (with ``coverage_since`` columns) that activate, each with the installed device."""
    return (windows.where(F.col("activates"))
            .join(devices.select("customer_id", "device_serial"), "customer_id", "left")
            .select("customer_id", "payment_hour", "account_number", "light_start_date", "light_end_date",
                    "days_of_light", "months_covered_after",
                    F.lit("PAYMENT").alias("activation_reason"), "device_serial"))


def _day(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd")


def with_instruction(rows: DataFrame, devices: DataFrame, key: list[Column]) -> DataFrame:
    """Adds the installed device, an id that follows from ``key`` alone, and
    the JSON body for the device control API. Rows without a device stay."""
    payload = F.to_json(F.struct(
        F.col("device_serial"), F.col("activation_reason").alias("reason"), _day("light_start_date").alias("start"),
        _day("light_end_date").alias("end")), {"ignoreNullFields": "false"})
    told = F.concat_ws("|", *[F.coalesce(k.cast("string"), F.lit("-")) for k in key])
    return (rows.join(devices.select("customer_id", "device_serial"), "customer_id", "left")
            .withColumn("instruction_id", F.sha2(told, 256)).withColumn("payload", payload))


def device_payloads(payment_rows: DataFrame, grace_rows: DataFrame, devices: DataFrame) -> DataFrame:
    """One device instruction per (customer, reason, start, end), with its first trigger."""
    key = ["customer_id", "activation_reason", "light_start_date", "light_end_date"]
    rows = triggers(payment_rows, "payment_hour").unionByName(triggers(grace_rows, "trigger_date"))
    rows = rows.groupBy(*key).agg(F.min("trigger_at").alias("trigger_at"))
    told = [F.col("customer_id"), F.col("activation_reason"), _day("light_start_date"), _day("light_end_date")]
    return with_instruction(rows, devices, told).select(*key, "trigger_at", "device_serial", "instruction_id", "payload")


def triggers(rows: DataFrame, at: str) -> DataFrame:
    """Activation or grace windows with the time that triggered them; a date means its 00:00."""
    return rows.select("customer_id", "activation_reason", F.col(at).cast("timestamp_ntz").alias("trigger_at"),
                       "light_start_date", "light_end_date")


def instructions(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """One device instruction per row of ``windows`` (see ``triggers``), in the instruction outbox's schema."""
    told = [F.col("customer_id"), F.col("activation_reason"), F.col("trigger_at"), _day("light_start_date"),
            _day("light_end_date")]
    return with_instruction(windows, devices, told).select(*INSTRUCTION_COLUMNS)


INSTRUCTION_COLUMNS = ["customer_id", "activation_reason", "trigger_at", "light_start_date", "light_end_date",
                       "device_serial", "instruction_id", "payload"]


def activation_reconciliation(activations: DataFrame, acks: DataFrame) -> DataFrame:
    """Activations that no acknowledgement shows as accepted, with the number
    of attempts and the latest status."""
    # One row per acknowledged window, so that repeated windows do not multiply with their acknowledgements.
    a = (acks.where(F.col("activation_reason") == "PAYMENT")
         .groupBy("customer_id", F.col("light_start_date").alias("_s"), F.col("light_end_date").alias("_e"))
         .agg(F.count("ack_id").cast("int").alias("attempts"),
              F.max_by(F.upper("status"), F.struct("sent_at", "ack_id")).alias("last_status"),
              F.max(F.coalesce(F.upper(F.trim("status")) == "ACCEPTED", F.lit(False))).alias("_accepted")))
    cond = ((activations["customer_id"] == a["customer_id"])
            & (activations["light_start_date"] == a["_s"])
            & activations["light_end_date"].eqNullSafe(a["_e"]))
    j = activations.join(a, cond, "left").drop(a["customer_id"])
    return j.where(~F.coalesce("_accepted", F.lit(False))).select(
        "customer_id", "payment_hour", "light_start_date", "light_end_date",
        F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def late_payment_restatement(first: DataFrame, final: DataFrame) -> DataFrame:
    """Customer hours whose window as first seen (payments ingested before the
    hour closed) is missing or differs from the window on all payments."""
    f = first.select("customer_id", "payment_hour", F.lit(True).alias("first_seen"),
                     F.col("light_start_date").alias("first_light_start_date"),
                     F.col("light_end_date").alias("first_light_end_date"),
                     F.col("days_of_light").alias("_fd"), F.col("activates").alias("_fa"))
    j = final.join(f, ["customer_id", "payment_hour"], "left")
    same = (F.col("first_light_start_date").eqNullSafe(F.col("light_start_date"))
            & F.col("first_light_end_date").eqNullSafe(F.col("light_end_date"))
            & F.col("_fd").eqNullSafe(F.col("days_of_light"))
            & F.col("_fa").eqNullSafe(F.col("activates")))
    return (j.where(F.col("first_seen").isNull() | ~same)
            .withColumn("first_seen", F.coalesce("first_seen", F.lit(False)))
            .select("customer_id", "payment_hour", "first_seen", "first_light_start_date", "first_light_end_date",
                    "light_start_date", "light_end_date", "days_of_light", "activates"))


def first_view_coverage(payments: DataFrame, terms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Coverage of every customer hour as the hourly job first saw it: from
    the valid payments that had reached the source table before the hour
    closed.

    A payment counts for hour h when both its payment time and its arrival
    are before h + 1 hour, i.e. when the clock hour of the later of the two
    (its "effective hour") is at most h. The first-view running total is
    then a running sum ordered by effective hour, read at each hour as an
    as-of lookup: one bounded window per customer, no pairs of hours."""
    # Copies are dropped and hours summed up before the join to contracts, so that a customer with very many
    # payments reaches it as a few rows an hour.
    rows = (payments.where(row_is_valid(payments))
            .select("payment_id", "customer_id", "paid_at", "amount", hour_start(F.col("paid_at")).alias("payment_hour"),
                    hour_start(F.greatest("paid_at", "ingested_at")).alias("_effective"))
            .repartition("customer_id", "payment_hour").dropDuplicates(["customer_id", "payment_hour", "payment_id"])
            .groupBy("customer_id", "payment_hour", "_effective")
            .agg(F.sum("amount").alias("amount"), F.max("paid_at").alias("paid_at"))
            .join(terms.select("customer_id"), "customer_id", "left_semi"))
    on_time = (rows.where(F.col("_effective") == F.col("payment_hour"))
               .select("customer_id", "payment_hour", F.col("amount").alias("_on_time"), F.col("paid_at").alias("last_payment_date"))
               .withColumn("_kind", F.lit(1)).withColumn("_amount", F.lit(0).cast("decimal(18,2)"))
               .withColumn("_at", F.col("payment_hour")))
    arrivals = (rows.groupBy("customer_id", F.col("_effective").alias("_at")).agg(F.sum("amount").alias("_amount"))
                .withColumn("_kind", F.lit(0)))
    w = (Window.partitionBy("customer_id").orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (on_time.unionByName(arrivals, allowMissingColumns=True)
            .withColumn("cumulative_paid_so_far", money(F.sum("_amount").over(w)))
            .where(F.col("_kind") == 1)
            .withColumn("cumulative_paid_before", money(F.col("cumulative_paid_so_far") - F.col("_on_time")))
            .select("customer_id", "payment_hour", "last_payment_date", "cumulative_paid_so_far",
                    "cumulative_paid_before"))
    t = terms.select("customer_id", "first_billable_amount", "monthly_emi", "unlock_price",
                     "free_days_end", "first_billable_month_start")
    return (seen.join(t, "customer_id")
            .withColumn("months_covered_before", months_covered(
                F.col("cumulative_paid_before"), F.col("first_billable_amount"), F.col("monthly_emi"), policy))
            .withColumn("months_covered_after", months_covered(
                F.col("cumulative_paid_so_far"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)))
