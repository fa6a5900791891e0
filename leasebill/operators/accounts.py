"""Customers' accounts month by month, and payments that missed their account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import lit_date, lit_ntz, month_start
from leasebill.functions.money import money, months_covered, wide_money, zero_money
from leasebill.operators.dues import with_dues_at
from leasebill.operators.ledger import credit_after
from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.sources.ingest import PAYMENT_COLUMNS, distinct_payments


def customer_ledger(calendar: DataFrame, daily: DataFrame, run_date: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract and month of ``calendar``: what was owed before, charged, paid and owed after, and the
    money parked toward the next month, as known on ``run_date``.

    Months and payments go through one window per customer, which holds two rows a month at most. Payments made
    before the first calendar month count in its opening balance."""
    paid = (daily.where(F.col("paid_date") < lit_date(run_date))
            .groupBy("customer_id", month_start(F.col("paid_date")).alias("billing_month_start")).agg(F.sum("day_amount").alias("_paid")))
    months = Window.partitionBy("customer_id").orderBy(F.unix_date("billing_month_start"))
    upto = lambda c, last: F.coalesce(F.sum(c).over(months.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    rows = (calendar.withColumn("_charged", F.lit(True)).unionByName(paid, allowMissingColumns=True)
            .withColumn("paid", F.coalesce(F.sum("_paid").over(months.rangeBetween(0, 0)), F.lit(0)))
            .withColumn("opening_balance", wide_money(upto("charge", -1) - upto("_paid", -1)))
            .withColumn("_total", money(upto("_paid", 0))).where("_charged"))
    covered = months_covered(F.col("_total"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    return rows.select(
        "customer_id", "billing_month_start", "account_number", "owner_name", "opening_balance", "charge",
        money(F.col("paid")).alias("paid"),
        wide_money(F.col("opening_balance") + F.col("charge") - F.col("paid")).alias("closing_balance"),
        credit_after(F.col("_total"), covered, F.col("first_billable_amount"), F.col("monthly_emi")).alias("credit"))


def account_key(c: Column) -> Column:
    """An account number or typed reference without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def repairable_payments(payments: DataFrame, contracts: DataFrame, usable: DataFrame, run_date: dt.date) -> DataFrame:
    """Payments without a known customer whose reference names exactly one contract, a usable one, with that
    contract as their customer. A number that two contracts share names neither."""
    lost = distinct_payments(payments.where((F.col("amount") > 0) & (F.col("paid_at") < lit_ntz(run_date))))
    # Without a customer, or with one that does not exist; null ones never reach the join.
    unknown = lost.where("customer_id is not null").join(contracts.select("customer_id"), "customer_id", "left_anti")
    lost = lost.where("customer_id is null").unionByName(unknown.select(*lost.columns))
    named = (contracts.groupBy(account_key(F.col("account_number")).alias("_account"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("_owner")).where("_n = 1 and _account is not null"))
    named = named.join(usable.select(F.col("customer_id").alias("_owner")), "_owner", "left_semi")
    return (lost.drop("customer_id").withColumn("_account", account_key(F.col("account_ref"))).join(named, "_account")
            .withColumnRenamed("_owner", "customer_id").select(*PAYMENT_COLUMNS))


def repair_effect(repaired: DataFrame, terms_with_paid: DataFrame, run_date: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the repaired payments change for each of their contracts: months owed, and the last day paid for."""
    added = repaired.groupBy("customer_id").agg(F.count(F.lit(1)).alias("repaired_payments"), money(F.sum("amount")).alias("repaired_amount"))
    rows = (terms_with_paid.join(added, "customer_id").withColumn("_run", lit_date(run_date))
            .withColumn("paid_after", money(F.col("paid") + F.coalesce("repaired_amount", zero_money()))))
    for when, paid in (("before", "paid"), ("after", "paid_after")):
        months = F.col("months_covered")
        last = F.last_day(F.add_months("first_billable_month_start", months - F.lit(1)))
        rows = (with_dues_at(rows, "_run", paid, policy).withColumn(f"covered_until_{when}", F.when(months > 0, last))
                .withColumnRenamed("outstanding_dues", f"dues_{when}").drop("months_covered", "months_billed"))
    return rows.select("customer_id", "repaired_payments", "repaired_amount", "dues_before", "dues_after",
                       "covered_until_before", "covered_until_after")
