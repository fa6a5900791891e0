"""Laws checked on generated inputs and against brute-force versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import support
from fixtures import TS, contract, payment, write
from leasebill.functions.money import months_covered
from leasebill.operators.prefix import chunked_running_totals
from leasebill.plans import queries as Q

cents = st.integers(min_value=0, max_value=10_000_000)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=2, max_size=8), st.integers(1, 2_000_000), st.integers(1, 2_000_000))
def test_coverage_never_falls_as_payments_grow(spark, amounts, first, emi):
    totals = sorted(amounts)
    rows = [(Decimal(t) / 100,) for t in totals]
    df = spark.createDataFrame(rows, "p decimal(18,2)")
    got = [r.m for r in df.select(months_covered(F.col("p"), F.lit(Decimal(first) / 100).cast("decimal(18,2)"),
                                                 F.lit(Decimal(emi) / 100).cast("decimal(18,2)")).alias("m"))
           .collect()]
    expected = [0 if t < first else 1 + (t - first) // emi for t in totals]
    assert sorted(got) == got and got == expected


def test_chunked_running_totals_equal_a_plain_window(spark):
    rows = [(c, TS(2026, 1, 1 + (i % 20), i % 24, i % 60), i, Decimal(i % 97) + Decimal("0.25"))
            for c in (1, 2, 3) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, at timestamp_ntz, id long, v decimal(18,2)")
    got = chunked_running_totals(df.withColumn("day", F.col("at").cast("date")), "k", "day", ["at", "id"], "v",
                                 "total", "pos")
    w = Window.partitionBy("k").orderBy("at", "id")
    want = df.withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("pos", F.row_number().over(w))
    a = sorted((r.k, r.id, r.total, r.pos) for r in got.collect())
    b = sorted((r.k, r.id, r.total, r.pos) for r in want.collect())
    assert a == b


def test_statement_balance_ends_at_balance(spark):
    path = support.data_dir("sf0.01")
    st_rows = Q.customer_statement(spark, path)
    w = Window.partitionBy("customer_id").orderBy(F.col("seq").desc())
    last = st_rows.withColumn("r", F.row_number().over(w)).where("r = 1")
    cal = Q.billing_calendar(spark, path).where("billing_month_start <= date'2026-06-01'") \
        .groupBy("customer_id").agg(F.sum("charge").alias("c"))
    paid = Q.paid_to_date(spark, path)
    j = last.join(cal, "customer_id").join(paid, "customer_id")
    assert j.where(F.col("balance") != F.col("c") - F.col("cumulative_paid_to_date")).count() == 0
    seqs = st_rows.groupBy("customer_id").agg(F.max("seq").alias("m"), F.count("*").alias("n"))
    assert seqs.where(F.col("m") != F.col("n")).count() == 0


def test_streaming_free_views_agree_with_reports(spark):
    path = support.data_dir("sf0.01")
    a = {r.customer_id: r.months_covered for r in Q.credit_balance(spark, path).collect()}
    b = {r.customer_id: r.months_covered for r in Q.dues_snapshot(spark, path).collect()}
    assert a == b


def test_lit_days_use_only_the_report_months_grace(spark):
    from leasebill.operators import reports
    from leasebill.plans.book import Book
    path = support.data_dir("sf0.001")
    b = Book(spark, path)
    full = reports.lit_days_by_month(b.ids, Q.entitlement_windows(b, Q.MONTH_LAST), Q.HALF_YEAR_FIRST, Q.MONTH_FIRST)
    fast = Q.light_days_by_month(spark, path)
    assert sorted(fast.collect()) == sorted(full.collect())
    assert fast.where(F.col("lit_days") > F.dayofmonth(F.last_day("month_start"))).count() == 0
