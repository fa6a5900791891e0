"""Dues: months billed minus months covered by everything paid.

Dues restate history: every month of a customer uses the customer's whole
total as of the evaluation date, so a late payment clears earlier months too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import lit_date
from leasebill.functions.money import charges_through, money, months_covered, wide_money
from leasebill.operators.calendar import months_billed_at
from leasebill.policy import DEFAULT_POLICY, Policy


def dues_count(months_billed: F.Column, covered: F.Column) -> F.Column:
    """Months billed not covered, floored at 0; 0 when coverage is undefined
    (a zero instalment)."""
    return F.when(covered.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), months_billed - covered)).cast("int")


def with_dues_at(df: DataFrame, date_col: str, paid_col: str = "paid",
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add months_billed, months_covered and outstanding_dues as of the date
    in ``date_col`` to rows carrying billing terms and the amount paid before
    that date."""
    return (df.withColumn("months_billed",
                          months_billed_at(F.col(date_col), F.col("first_billable_month_start")).cast("int"))
            .withColumn("months_covered", months_covered(F.col(paid_col), F.col("first_billable_amount"),
                                                         F.col("monthly_emi"), policy))
            .withColumn("outstanding_dues", dues_count(F.col("months_billed"), F.col("months_covered"))))


def outstanding_dues(calendar: DataFrame, totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per contract and billed month: running months billed against the
    months covered by the customer's total to date."""
    rows = (calendar.where(F.col("billing_month_start") >= F.col("first_billable_month_start"))
            .join(totals.select("customer_id", "total_paid"), "customer_id", "left")
            .withColumn("cumulative_paid_to_date", money(F.coalesce("total_paid", F.lit(0))))
            .withColumn("months_covered", months_covered(F.col("cumulative_paid_to_date"),
                                                         F.col("first_billable_amount"),
                                                         F.col("monthly_emi"), policy)))
    return rows.select("customer_id", "billing_month_start", "cumulative_months_billed",
                       "cumulative_paid_to_date", "months_covered",
                       dues_count(F.col("cumulative_months_billed"), F.col("months_covered"))
                       .alias("outstanding_dues"))


def dues_snapshot(terms_with_paid: DataFrame, run_date: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Months and money owed on ``run_date``, from terms and ``paid`` (valid
    payments made before the run date)."""
    d = (terms_with_paid.withColumn("_run", lit_date(run_date))
         .transform(lambda x: with_dues_at(x, "_run", "paid", policy)))
    charges = charges_through(F.col("months_billed"), F.col("first_billable_amount"), F.col("monthly_emi"))
    return (d.withColumn("charges_to_date", money(charges))
            .withColumn("balance", money(F.col("charges_to_date") - F.col("paid")))
            .drop("_run"))


DUES_SNAPSHOT_COLUMNS = ["customer_id", "months_billed", "paid", "months_covered", "outstanding_dues",
                         "charges_to_date", "balance"]


def first_missed_month(snapshot: DataFrame, run_date: dt.date) -> DataFrame:
    """First month not covered, for customers with dues, and days since."""
    fmm = F.add_months(F.col("first_billable_month_start"), F.col("months_covered"))
    return (snapshot.where(F.col("outstanding_dues") > 0)
            .withColumn("first_missed_month", fmm)
            .withColumn("days_overdue", F.datediff(lit_date(run_date), F.col("first_missed_month"))))


def with_first_missed_month(snapshot: DataFrame, run_date: dt.date) -> DataFrame:
    """``snapshot`` with first_missed_month and days_overdue, null without dues.

    The same rows as a left join with ``first_missed_month`` on customer_id,
    but the payments behind the snapshot are summed up once, not twice."""
    fmm = F.add_months(F.col("first_billable_month_start"), F.col("months_covered"))
    missed = F.struct(fmm.alias("first_missed_month"), F.datediff(lit_date(run_date), fmm).alias("days_overdue"))
    owing = F.when((F.col("outstanding_dues") > 0) & F.col("customer_id").isNotNull(), missed)
    return (snapshot.withColumn("_missed", F.collect_list(owing).over(Window.partitionBy("customer_id")))
            .select(*snapshot.columns, F.explode_outer("_missed").alias("_missed")).select(*snapshot.columns, "_missed.*"))


def bad_actors(missed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers at or beyond the exclusion threshold who still owe money for
    the system, tiered for final notice or recovery."""
    return (missed.where((F.col("outstanding_dues") >= policy.exclusion_dues)
                         & (F.col("paid") < F.col("unlock_price")))
            .withColumn("tier", F.when(F.col("outstanding_dues") >= policy.recovery_dues, F.lit("RECOVERY"))
                        .otherwise(F.lit("FINAL_NOTICE"))))


def wide(c: F.Column) -> F.Column:
    return wide_money(c)
