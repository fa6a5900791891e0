"""Physical plans: no Python in the hot path, no Cartesian products, no
window over an unpartitioned input, scans read only the columns they need."""

from __future__ import annotations

import datetime as dt
import re

import pytest

import support
from leasebill import schemas
from leasebill.operators import dues, ledger
from leasebill.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_scan_is_pruned_and_filtered(spark):
    plan = _plan(Q.hourly_payments(spark, support.data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "payments.parquet" in line][0]
    assert "ingested_at" not in scan and "receipt_code" not in scan
    assert "GreaterThan(amount" in plan


def test_top_k_limits_before_the_shuffle(spark):
    df = Q.top_arrears(spark, support.data_dir("sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in _plan(df)


def test_price_plan_is_the_only_forced_broadcast(spark):
    from leasebill.plans.book import Book
    b = Book(spark, support.data_dir("sf0.001"))
    logical = b.terms._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("broadcast") <= 1


def test_payment_buckets_hold_one_group_at_a_time(spark):
    rows = spark.createDataFrame([], schemas.PAYMENTS)
    hourly = ledger.hourly_buckets(rows, spark.createDataFrame([], "customer_id long"))
    for df in (hourly, ledger.daily_from_hourly(hourly)):
        plan = _plan(df)
        assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_amounts_by_hour_are_summed_in_order_where_times_are_unused(spark):
    rows = spark.createDataFrame([], schemas.PAYMENTS)
    hourly = ledger.hourly_buckets(rows, spark.createDataFrame([], "customer_id long"))
    plan = _plan(hourly.select("customer_id", "amount_in_hour"))
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_months_are_rolled_up_from_hours_without_days_between(spark):
    plan = _plan(Q.monthly_payments(spark, support.data_dir("sf0.001")))
    keys = {key for key in re.findall(r"SortAggregate\(key=\[(.*?)\]", plan) if "customer_id" in key}
    # Copies of a payment, its hour, its month.
    assert len(keys) == 3


def test_portfolio_reads_payments_once(spark):
    plan = _plan(Q.portfolio_at_risk(spark, support.data_dir("sf0.001")))
    assert sum("payments.parquet" in line for line in plan.splitlines()) == 1


def test_first_missed_months_equal_a_join_by_customer(spark):
    """Also where a customer comes twice or is unknown."""
    start, run = dt.date(2026, 1, 1), dt.date(2026, 6, 1)
    snapshot = spark.createDataFrame([(1, start, 2, 3), (1, start, 5, 0), (2, start, 1, 4), (2, start, 2, 3), (3, start, 5, 0), (None, start, 1, 4)],
                                     "customer_id long, first_billable_month_start date, months_covered int, outstanding_dues int")
    missed = dues.first_missed_month(snapshot, run).select("customer_id", "first_missed_month", "days_overdue")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(dues.with_first_missed_month(snapshot, run)) == rows(snapshot.join(missed, "customer_id", "left"))
