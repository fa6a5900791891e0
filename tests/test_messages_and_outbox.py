"""Overdue notices, statements, milestones, buckets and idempotent writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fixtures import D, TS, contract, payment, write
from leasebill.plans import queries as Q

K1 = D(2026, 4, 23)


@pytest.fixture(scope="module")
def n_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("n"))
    contracts = [contract(c, K1, phone="+999 712-345-678", email=" Someone@Example.TEST ") for c in range(1, 7)]
    pays = [
        payment(1, TS(2026, 5, 20, 9), "1122.58"),
        payment(2, TS(2026, 5, 20, 9), "1122.58"), payment(2, TS(2026, 6, 4, 9), "4350"),
        payment(3, TS(2026, 4, 28, 9), "8000"),
        payment(4, TS(2026, 4, 28, 9), "8000"), payment(4, TS(2026, 6, 26, 9), "1822.58"),
        payment(5, TS(2026, 4, 28, 9), "261000"),
    ]
    return write(spark, folder, contracts, pays)


def _notices(spark, folder, cid):
    rows = Q.dunning_notices(spark, folder, D(2026, 6, 1), D(2026, 9, 30)).where(f"customer_id = {cid}").collect()
    return sorted(r.send_date for r in rows)


def test_overdue_notice_sequence(spark, n_tables):
    assert _notices(spark, n_tables, 1) == [D(2026, 6, 3), D(2026, 6, 5), D(2026, 7, 5), D(2026, 7, 30),
                                            D(2026, 8, 29)]


def test_overdue_notices_restart_after_payment(spark, n_tables):
    got = _notices(spark, n_tables, 2)
    assert [d for d in got if d.month == 6] == [D(2026, 6, 3)]
    assert min(d for d in got if d.month == 7) == D(2026, 7, 3)


def _statements(spark, folder, cid):
    rows = Q.bill_statements(spark, folder, D(2026, 4, 1), D(2026, 7, 31)).where(f"customer_id = {cid}").collect()
    return sorted((r.billing_month_start, r.send_date, r.message_type, r.amount_due) for r in rows)


def test_statements_gate_on_dues_as_of_send_date(spark, n_tables):
    got = _statements(spark, n_tables, 3)
    may = [x for x in got if x[0] == D(2026, 5, 1)]
    assert [(s, t) for _, s, t, _ in may] == [(D(2026, 4, 25), "INVOICE"), (D(2026, 4, 28), "PAYMENT_REMINDER")]
    assert all(a == Decimal("1122.58") for *_, a in may)
    assert [x for x in got if x[0] == D(2026, 6, 1)] == []
    july = [x for x in got if x[0] == D(2026, 7, 1)]
    assert [s for _, s, _, _ in july] == [D(2026, 6, 25), D(2026, 6, 28), D(2026, 7, 1)]
    assert all(a == Decimal("1822.58") for *_, a in july)


def test_statement_cancelled_by_payment(spark, n_tables):
    july = [x for x in _statements(spark, n_tables, 4) if x[0] == D(2026, 7, 1)]
    assert [(s, t) for _, s, t, _ in july] == [(D(2026, 6, 25), "INVOICE")]


def test_invoice_recipient_and_link(spark, n_tables):
    r = Q.invoices(spark, n_tables, D(2026, 4, 1), D(2026, 4, 30)).where("customer_id = 3").first()
    assert r.recipient == "someone@example.test"
    assert r.payment_link == "https://pay.example.invalid/LA000000000003"
    assert (r.period_start, r.period_end, r.due_date) == (D(2026, 5, 1), D(2026, 5, 31), D(2026, 5, 1))


def test_milestones(spark, n_tables):
    rows = Q.lifecycle_messages(spark, n_tables, D(2026, 1, 1), D(2031, 12, 31)).collect()
    owner = sorted(r.send_date for r in rows if r.customer_id == 5)
    assert owner == [D(2026, 4, 24), D(2026, 7, 22), D(2027, 4, 23), D(2028, 10, 9), D(2031, 4, 22)]
    assert sorted(r.message_type for r in rows if r.customer_id == 6) == ["WELCOME"]
    assert {r.recipient for r in rows} == {"+999712345678"}


@pytest.fixture(scope="module")
def t_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("t"))
    late = TS(2026, 4, 29, 10, 30)
    pays = [payment(1, TS(2026, 4, 28, 10, 5), "3000"), payment(1, TS(2026, 4, 28, 10, 59, 59), "5000"),
            payment(1, TS(2026, 4, 28, 11, 0), "100"),
            payment(2, TS(2026, 4, 28, 10, 5), "3000", ingested=late),
            payment(2, TS(2026, 4, 28, 10, 59, 59), "5000"), payment(2, TS(2026, 4, 28, 11, 0), "100")]
    # A re-delivered copy of a payment must count once.
    pays.append(pays[1])
    return write(spark, folder, [contract(1, K1), contract(2, K1)], pays)


def test_hour_buckets(spark, t_tables):
    rows = Q.cumulative_payments(spark, t_tables).where("customer_id = 1").orderBy("payment_hour").collect()
    assert [(r.payment_hour, r.cumulative_paid_so_far) for r in rows] == [
        (TS(2026, 4, 28, 10), Decimal("8000.00")), (TS(2026, 4, 28, 11), Decimal("8100.00"))]
    lw = Q.light_windows(spark, t_tables).where("customer_id = 1").orderBy("payment_hour").collect()
    assert [r.activates for r in lw] == [True, False]


def test_late_payment_restatement(spark, t_tables):
    rows = Q.late_payment_restatement(spark, t_tables).where("customer_id = 2").orderBy("payment_hour").collect()
    ten = rows[0]
    assert ten.payment_hour == TS(2026, 4, 28, 10)
    assert (ten.first_light_end_date, ten.light_end_date) == (D(2026, 5, 31), D(2026, 6, 30))
    assert ten.first_seen
    assert Q.late_payment_restatement(spark, t_tables).where("customer_id = 1").count() == 0


def _content(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=str)
