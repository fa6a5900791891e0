"""Calendar, proration and coverage against hand-derived cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import D, contract, write
from leasebill.functions.money import months_covered
from leasebill.plans import queries as Q

K = {  # registered: (first billable month, days, month days, amount, rolled days)
    D(2026, 4, 23): (D(2026, 5, 1), 8, 31, "1122.58", None),
    D(2026, 4, 24): (D(2026, 5, 1), 7, 31, "982.26", None),
    D(2026, 4, 25): (D(2026, 6, 1), 30, 30, "4350.00", (D(2026, 5, 26), D(2026, 5, 31))),
    D(2026, 5, 1): (D(2026, 6, 1), 30, 30, "4350.00", None),
    D(2026, 4, 3): (D(2026, 5, 1), 28, 31, "3929.03", None),
    D(2026, 4, 22): (D(2026, 5, 1), 9, 31, "1262.90", None),
    D(2028, 1, 15): (D(2028, 2, 1), 15, 29, "2250.00", None),
    D(2026, 4, 30): (D(2026, 6, 1), 30, 30, "4350.00", (D(2026, 5, 31), D(2026, 5, 31))),
}


@pytest.fixture(scope="module")
def k_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("k"))
    rows = [contract(i + 1, reg) for i, reg in enumerate(K)]
    return write(spark, folder, rows)


def test_first_billable_month(spark, k_tables):
    got = {r.customer_id: r for r in Q.first_billable_month(spark, k_tables).collect()}
    for i, (reg, (start, days, mdays, amount, _)) in enumerate(K.items()):
        r = got[i + 1]
        assert (r.first_billable_month_start, r.first_billable_days, r.first_billable_month_days) == (start, days, mdays)
        assert r.first_billable_amount == Decimal(amount)


def test_calendar_closed_form_matches_exploded_calendar(spark, k_tables):
    cal = Q.billing_calendar(spark, k_tables, dt.date(2028, 6, 1))
    first = (cal.where("is_billable").groupBy("customer_id")
             .agg(F.min("billing_month_start").alias("m"), F.min_by("charge", "billing_month_start").alias("c")))
    fbm = Q.first_billable_month(spark, k_tables)
    j = first.join(fbm, "customer_id")
    assert j.where((F.col("m") != F.col("first_billable_month_start"))
                   | (F.col("c") != F.col("first_billable_amount"))).count() == 0
    # Running count of billed months equals the window count over the calendar.
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("billing_month_start")
    chk = cal.withColumn("n", F.sum(F.col("is_billable").cast("int")).over(w))
    assert chk.where(F.col("n") != F.col("cumulative_months_billed")).count() == 0


def test_rolled_days(spark, k_tables):
    rows = Q.rolled_days(spark, k_tables, dt.date(2026, 1, 1), dt.date(2029, 1, 1)).collect()
    got = {r.customer_id: (r.light_start_date, r.light_end_date, r.trigger_date) for r in rows}
    for i, (reg, (*_, rolled)) in enumerate(K.items()):
        if rolled is None:
            assert i + 1 not in got
        else:
            assert got[i + 1][:2] == rolled
            assert got[i + 1][2] == rolled[0].replace(day=5)


@pytest.mark.parametrize("paid,months,credit", [
    ("0.00", 0, "0.00"), ("1122.57", 0, "1122.57"), ("1122.58", 1, "0.00"), ("5472.57", 1, "4349.99"),
    ("5472.58", 2, "0.00"), ("8000.00", 2, "2527.42"), ("9350.00", 2, "3877.42")])
def test_coverage_cases(spark, paid, months, credit):
    from leasebill.operators.ledger import credit_after
    df = spark.range(1).select(F.lit(paid).cast("decimal(18,2)").alias("p"),
                               F.lit("1122.58").cast("decimal(18,2)").alias("f"),
                               F.lit("4350.00").cast("decimal(18,2)").alias("e"))
    cov = months_covered(F.col("p"), F.col("f"), F.col("e"))
    r = df.select(cov.alias("m"), credit_after(F.col("p"), cov, F.col("f"), F.col("e")).alias("c")).first()
    assert (r.m, r.c) == (months, Decimal(credit))


def test_exact_instalment_covers_one_month(spark):
    df = spark.range(1).select(months_covered(F.lit("4350.00").cast("decimal(18,2)"),
                                              F.lit("4350.00").cast("decimal(18,2)"),
                                              F.lit("4350.00").cast("decimal(18,2)")).alias("m"))
    assert df.first().m == 1


def test_zero_instalment_coverage_is_null(spark):
    df = spark.range(1).select(months_covered(F.lit("10.00").cast("decimal(18,2)"),
                                              F.lit("0.00").cast("decimal(18,2)"),
                                              F.lit("0.00").cast("decimal(18,2)")).alias("m"))
    assert df.first().m is None
