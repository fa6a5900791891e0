"""Free period, first billable month and the billing calendar.

The first billable month has a closed form: the month in which the free
period ends if more than ``max_unbilled_tail`` days of it remain, otherwise
the following month in full. Every later month is billed in full, so the
running count of months billed is a month difference, not a window. The
calendar itself (one row per contract and month) is a map-side ``explode``
with no shuffle; it grows by 12 rows per contract per year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.dates import lit_date, months_from
from leasebill.functions.money import money, prorated_amount
from leasebill.policy import DEFAULT_POLICY, Policy


def free_days_end(registration_date: F.Column, policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Last free day: registration is day 0, followed by the free days."""
    return F.date_add(registration_date, policy.free_days)


def with_billing_terms(contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the free period and the first billable month's start, length,
    billable days and (prorated) amount to usable contracts (which carry
    ``registration_date`` and the resolved ``monthly_emi``)."""
    f0 = free_days_end(F.col("registration_date"), policy)
    tail = F.datediff(F.last_day(f0), f0)
    billed_in_f0_month = tail > policy.max_unbilled_tail
    start = F.when(billed_in_f0_month, F.trunc(f0, "month")).otherwise(F.add_months(F.trunc(f0, "month"), 1))
    return (contracts
            .withColumn("free_days_end", f0)
            .withColumn("tail_days", tail)
            .withColumn("first_billable_month_start", start)
            .withColumn("first_billable_month_days", F.dayofmonth(F.last_day(start)))
            .withColumn("first_billable_days",
                        F.when(billed_in_f0_month, tail).otherwise(F.col("first_billable_month_days")))
            .withColumn("first_billable_amount",
                        prorated_amount(F.col("first_billable_days"), F.col("first_billable_month_days"),
                                        F.col("monthly_emi"))))


def months_billed_at(month: F.Column, first_start: F.Column) -> F.Column:
    """Billable months whose start is on or before ``month`` (any date in the
    month counts as the month)."""
    return F.greatest(F.lit(0), months_from(month, first_start) + F.lit(1))


def free_period(terms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Free period end, the days left in its month, and whether those days
    are a short unbilled tail that rolled days bridge."""
    return terms.select(
        "customer_id", "registration_date", "free_days_end", "tail_days",
        F.col("tail_days").between(1, policy.max_unbilled_tail).alias("has_rolled_days"))


def first_billable_month(terms: DataFrame) -> DataFrame:
    return terms.select("customer_id", "first_billable_month_start", "first_billable_month_days",
                        "first_billable_days", "first_billable_amount")


def month_charge(month: F.Column, terms_prefix: str = "") -> F.Column:
    """Charge of a month under flat year-1 pricing: 0 before the first billable
    month, the prorated first amount in it, the instalment after it."""
    first = F.col(terms_prefix + "first_billable_month_start")
    return money(F.when(month < first, F.lit(0))
                 .when(month == first, F.col(terms_prefix + "first_billable_amount"))
                 .otherwise(F.col(terms_prefix + "monthly_emi")))


def billing_calendar(terms: DataFrame, through: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract and month from the registration month through
    ``through``, with month length, billable days, whether the month is
    billed, its charge and the running count of months billed."""
    months = (terms.where(F.trunc("registration_date", "month") <= lit_date(through))
              .withColumn("billing_month_start", F.explode(F.sequence(
                  F.trunc("registration_date", "month"), lit_date(through).cast("date"),
                  F.expr("INTERVAL 1 MONTH")))))
    m = F.col("billing_month_start")
    month_days = F.dayofmonth(F.last_day(m))
    billable = F.greatest(F.lit(0), F.least(month_days, F.datediff(F.last_day(m), F.col("free_days_end"))))
    return (months
            .withColumn("month_days", month_days)
            .withColumn("billable_days", billable)
            .withColumn("is_billable", F.col("billable_days") > policy.max_unbilled_tail)
            .withColumn("charge", money(F.when(F.col("is_billable"), prorated_amount(
                F.col("billable_days"), F.col("month_days"), F.col("monthly_emi"))).otherwise(F.lit(0))))
            .withColumn("cumulative_months_billed",
                        months_billed_at(m, F.col("first_billable_month_start")).cast("int")))


def next_month_figures(calendar: DataFrame) -> DataFrame:
    """Each calendar month with next month's charge and months billed. Next
    month follows the same closed-form rules, so the last calendar month still
    gets figures without a ``lead`` window (and without a shuffle)."""
    nxt = F.add_months(F.col("billing_month_start"), 1)
    return calendar.select(
        "customer_id", "billing_month_start", "charge",
        nxt.alias("next_billing_month_start"),
        month_charge(nxt).alias("next_charge"),
        months_billed_at(nxt, F.col("first_billable_month_start")).cast("int").alias("next_cumulative_months_billed"))
