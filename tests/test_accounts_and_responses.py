"""Ledger exports, repaired payments, answers to messages and calls, and the risk of a missed month, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixtures as fx
import support
from leasebill import schemas
from leasebill.operators import responses, risk
from leasebill.operators.medians import exact_medians
from leasebill.plans import queries as Q
from leasebill.plans.book import Book

TS, D = dt.datetime, dt.date


def test_exact_medians(spark):
    r = random.Random(2)
    rows = [(g, r.choice([None, 5, 5, r.randint(-50, 900)])) for g in "abcde" for _ in range(r.randint(1, 40))] + [("f", None), ("g", 7)]
    found = {x.g: x.m for x in exact_medians(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", 10, "m").collect()}
    values = {g: [v for k, v in rows if k == g and v is not None] for g, _ in rows}
    assert found == {g: statistics.median(v) for g, v in values.items() if v}


def message(i, at, status="DELIVERED", customer=1):
    return (i, customer, "INVOICE", "SMS", None, at.date(), at, status, "made up")


def test_every_payment_answers_the_latest_message_before_it(spark):
    sent = [message(1, TS(2026, 1, 1, 9)), message(2, TS(2026, 1, 5, 9)), message(3, TS(2026, 1, 5, 9)), message(3, TS(2026, 1, 5, 9)),
            message(4, TS(2026, 1, 6, 9), "FAILED"), message(5, TS(2026, 2, 1, 9), " delivered "), message(6, TS(2026, 1, 1), customer=2)]
    paid = [TS(2025, 12, 31), TS(2026, 1, 1, 8, 59), TS(2026, 1, 1, 9), TS(2026, 1, 3), TS(2026, 1, 5, 8), TS(2026, 1, 5, 9, 1),
            TS(2026, 1, 7, 9), TS(2026, 2, 1, 10)]
    payments = spark.createDataFrame([fx.payment(1, at, 10) for at in paid], schemas.PAYMENTS)
    log = spark.createDataFrame(sent, schemas.MESSAGE_LOG)
    found = responses.answered_messages(payments, responses.delivered(log)).collect()
    assert {r.paid_at: r.message_id for r in found} == dict(zip(paid[2:], [1, 1, 1, 3, 3, 5]))
    january, february = sorted(responses.message_response(payments, log).collect(), key=lambda r: r.month_start)
    assert (january.messages, january.answered, january.payments, january.amount) == (4, 2, 5, Decimal(50))
    assert january.median_days == pytest.approx((0 + 1 / 1440) / 2)
    assert (february.messages, february.payments) == (1, 1)


def test_answers_of_all_rows_add_up(spark):
    b = Book(spark, support.data_dir("sf0.001"))
    first = responses.delivered(b.sources.message_log()).groupBy("customer_id").agg(F.min("sent_at").alias("first"))
    following = b.ledger.join(first, "customer_id").where("paid_at >= first").count()
    assert Q.message_response(spark, support.data_dir("sf0.001")).agg(F.sum("payments")).first()[0] == following > 0


def test_reactivation_counts_calls_that_knew_of_the_payment(spark, scratch):
    """Arrears since February are settled in May. The first call fails, the second does not know of a late payment."""
    payments = [fx.payment(1, TS(2026, 5, 2, 9, 10), 30_000), fx.payment(1, TS(2026, 5, 2, 9, 20), 5000, ingested=TS(2026, 5, 2, 11, 30)),
                fx.payment(2, TS(2026, 5, 3, 9, 10), 30_000), fx.payment(3, TS(2026, 5, 3, 9, 10), 10)]
    call = lambda i, c, hour, sent, status, answered=True: (i, c, hour, sent, sent + dt.timedelta(seconds=9) if answered else None, status)
    nine, other = TS(2026, 5, 2, 9), TS(2026, 5, 3, 9)
    calls = [call(1, 1, nine, TS(2026, 5, 2, 10, 1), "accepted"), call(2, 1, nine, TS(2026, 5, 2, 12, 1), "TIMEOUT", False),
             call(3, 1, nine, TS(2026, 5, 2, 12, 20), "ACCEPTED "), call(4, 2, other, TS(2026, 5, 3, 10, 1), "REJECTED")]
    tables = fx.write(spark, scratch, [fx.contract(c, D(2025, 12, 20)) for c in (1, 2, 3)], payments, calls=calls)
    row, = Q.reactivation_latency(spark, tables).collect()
    assert (row.month_start, row.settled, row.accepted, row.within_hour) == (D(2026, 5, 1), 2, 1, 0)
    assert row.mean_hours == row.median_hours == row.max_hours == pytest.approx(3 + 9 / 3600)


def test_risk_orders_customers_and_ignores_what_comes_later(spark):
    b = Book(spark, support.data_dir("sf0.1"))
    rows = Q.missed_payment_risk(spark, support.data_dir("sf0.1")).toPandas()
    ranks, missed = rows.miss_probability.rank(), rows.missed
    pairs = missed.sum() * (~missed).sum()
    assert (ranks[missed].sum() - missed.sum() * (missed.sum() + 1) / 2) / pairs >= 0.66
    assert abs(rows.miss_probability.mean() - missed.mean()) < 0.05
    known = b.with_payments(b.payments.where("paid_at < timestamp_ntz'2026-06-01 00:00:00'"))
    again = risk.missed_payment_risk(known.terms, known.daily, D(2026, 6, 1)).toPandas()
    both = rows.merge(again, on="customer_id", how="outer")
    assert len(both) == len(rows) and (both.miss_probability_x - both.miss_probability_y).abs().max() < 1e-6 and again.missed.all()


@pytest.mark.parametrize("registered", [D(2026, 4, 20), D(2026, 5, 1)])
def test_risk_with_next_to_no_history(spark, scratch, registered):
    """One contract, with one month to learn from or none."""
    row, = Q.missed_payment_risk(spark, fx.write(spark, scratch, [fx.contract(1, registered)], [])).collect()
    assert row.missed and 0.5 < row.miss_probability <= 1
