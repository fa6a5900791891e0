"""Activation windows, dues and grace against hand-derived cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import D, TS, contract, payment, write
from leasebill.plans import queries as Q

K1, K3, K5, K6 = D(2026, 4, 23), D(2026, 4, 25), D(2026, 4, 3), D(2026, 4, 22)
PRIOR = (TS(2026, 5, 20, 9), "1122.58")

# case: (registered, earlier payments, final payment, start case, start, end, days, activates)
L = {
    "L1": (K1, [], (TS(2026, 7, 10, 12), "261000"), 1, D(2026, 5, 24), None, None, True),
    "L2": (K1, [PRIOR], (TS(2026, 7, 10, 12), "8700"), 2, D(2026, 7, 10), D(2026, 7, 31), 22, True),
    "L3": (K1, [PRIOR], (TS(2026, 7, 10, 12), "4350"), 2, D(2026, 7, 10), D(2026, 6, 30), 0, False),
    "L4": (K1, [PRIOR], (TS(2026, 6, 5, 12), "4350"), 3, D(2026, 6, 6), D(2026, 6, 30), 25, True),
    "L5": (K1, [PRIOR], (TS(2026, 6, 6, 12), "4350"), 4, D(2026, 7, 1), D(2026, 6, 30), 0, False),
    "L6": (K1, [PRIOR], (TS(2026, 6, 6, 12), "8700"), 4, D(2026, 7, 1), D(2026, 7, 31), 31, True),
    "L7": (K1, [], (TS(2026, 4, 28, 12), "8000"), 5, D(2026, 5, 24), D(2026, 6, 30), 38, True),
    "L8": (K1, [PRIOR], (TS(2026, 5, 28, 12), "4350"), 6, D(2026, 6, 1), D(2026, 6, 30), 30, True),
    "L9": (K3, [], (TS(2026, 5, 10, 12), "4350"), 6, D(2026, 6, 1), D(2026, 6, 30), 30, True),
    "L10": (K1, [], (TS(2026, 4, 28, 12), "500"), 5, D(2026, 5, 24), None, 0, False),
    "L11": (K1, [PRIOR, (TS(2026, 6, 2, 9), "100")], (TS(2026, 6, 10, 12), "4250"), 4, D(2026, 7, 1),
            D(2026, 6, 30), 0, False),
}


@pytest.fixture(scope="module")
def l_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("l"))
    contracts, pays = [], []
    for i, (reg, prior, last, *_) in enumerate(L.values()):
        cid = 100 + i
        contracts.append(contract(cid, reg))
        pays += [payment(cid, at, amt) for at, amt in prior] + [payment(cid, last[0], last[1])]
    return write(spark, folder, contracts, pays)


def test_light_windows_cases(spark, l_tables):
    rows = Q.light_windows(spark, l_tables).collect()
    for i, (name, (reg, prior, last, case, start, end, days, act)) in enumerate(L.items()):
        hour = last[0].replace(minute=0)
        r = [x for x in rows if x.customer_id == 100 + i and x.payment_hour == hour][0]
        assert (r.start_case, r.light_start_date, r.light_end_date, r.days_of_light, r.activates) == \
            (case, start, end, days, act), name


def test_grace_gap_case(spark, l_tables):
    rows = Q.grace_gap_cases(spark, l_tables).collect()
    assert [(r.customer_id, r.light_start_date, r.light_end_date) for r in rows] == \
        [(110, D(2026, 7, 1), D(2026, 6, 30))]


@pytest.fixture(scope="module")
def m_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("m"))
    contracts = [contract(c, K1) for c in (1, 2, 3)]
    pays = [payment(2, TS(2026, 7, 10, 12), "9822.58"), payment(3, TS(2026, 7, 10, 12), "5472.58")]
    return write(spark, folder, contracts, pays)


@pytest.mark.parametrize("cid,run,expected", [
    (1, D(2026, 7, 31), [1, 2, 3]), (2, D(2026, 7, 31), [0, 0, 0]), (2, D(2026, 7, 5), [1, 2, 3]),
    (3, D(2026, 7, 31), [0, 0, 1])])
def test_outstanding_dues_cases(spark, m_tables, cid, run, expected):
    rows = Q.outstanding_dues(spark, m_tables, run).where(f"customer_id = {cid}").orderBy("billing_month_start").collect()
    assert [r.billing_month_start for r in rows] == [D(2026, 5, 1), D(2026, 6, 1), D(2026, 7, 1)]
    assert [r.outstanding_dues for r in rows] == expected


W = {  # case: (registered, payments, run date, expected (reason, start, end) or None)
    "W1": (K5, [], D(2026, 5, 5), ("MONTHLY_GRACE", D(2026, 5, 6), D(2026, 5, 31))),
    "W2": (K6, [], D(2026, 5, 5), ("MONTHLY_GRACE", D(2026, 5, 23), D(2026, 5, 31))),
    "W3": (K1, [PRIOR], D(2026, 5, 31), ("PAYMENT_GRACE", D(2026, 6, 1), D(2026, 6, 5))),
    "W4": (K1, [PRIOR], D(2026, 6, 5), ("MONTHLY_GRACE", D(2026, 6, 6), D(2026, 6, 30))),
    "W5": (K1, [PRIOR, (TS(2026, 6, 2, 9), "100")], D(2026, 6, 5), None),
    "W6": (K1, [], D(2026, 6, 5), None),
    "W7": (K3, [], D(2026, 5, 5), ("ROLLED_DAYS", D(2026, 5, 26), D(2026, 5, 31))),
}


@pytest.fixture(scope="module")
def w_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("w"))
    contracts, pays = [], []
    for i, (reg, prior, *_) in enumerate(W.values()):
        contracts.append(contract(200 + i, reg))
        pays += [payment(200 + i, at, amt) for at, amt in prior]
    return write(spark, folder, contracts, pays)


def test_grace_cases(spark, w_tables):
    for i, (name, (reg, prior, run, expected)) in enumerate(W.items()):
        rows = Q.grace_trigger(spark, w_tables, run, run).where(f"customer_id = {200 + i}").collect()
        got = [(r.activation_reason, r.light_start_date, r.light_end_date) for r in rows]
        assert got == ([expected] if expected else []), name


def test_grace_range_equals_union_of_days(spark, w_tables):
    first, last = D(2026, 5, 28), D(2026, 6, 6)
    whole = Q.grace_trigger(spark, w_tables, first, last)
    days = None
    d = first
    while d <= last:
        one = Q.grace_trigger(spark, w_tables, d, d)
        days = one if days is None else days.unionByName(one)
        d += dt.timedelta(days=1)
    assert sorted(whole.collect()) == sorted(days.collect())


def test_paid_as_of_equals_cut_off_rerun(spark, l_tables):
    from pyspark.sql import functions as F
    from leasebill.plans.book import Book
    replay = Q.paid_as_of(spark, l_tables, (D(2026, 6, 6), D(2026, 7, 10)))
    for run in (D(2026, 6, 6), D(2026, 7, 10)):
        b = Book(spark, l_tables)
        cut = b.with_payments(b.payments.where(F.col("paid_at") < F.lit(dt.datetime.combine(run, dt.time()))))
        snap = Q.dues.dues_snapshot(cut.paid_before(dt.date(2100, 1, 1)), run).select("customer_id", "paid")
        a = {r.customer_id: r.paid_as_of for r in replay.where(F.col("run_date") == F.lit(run)).collect()}
        b2 = {r.customer_id: r.paid for r in snap.collect()}
        assert a == b2
        assert all(isinstance(v, Decimal) for v in a.values())
