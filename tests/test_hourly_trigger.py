"""Hour by hour, the payment trigger finds what the whole history gives, and reads only what is new."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
import support
from leasebill import schemas
from leasebill.operators import activation
from leasebill.plans.book import Book
from leasebill.plans.hourly_trigger import HourlyTrigger

TS = dt.datetime


def test_runs_add_up_with_late_payments_and_repeated_runs(spark, scratch):
    """Made-up payments; one reaches the table two hours late, one run is repeated before it counted its payments."""
    late = fx.payment(1, TS(2025, 5, 2, 9, 50), 9000, ingested=TS(2025, 5, 2, 11, 30))
    payments = [fx.payment(1, TS(2025, 3, 1, 8), 4350), fx.payment(2, TS(2025, 4, 9, 8), 700), fx.payment(1, TS(2025, 5, 2, 9, 5), 4350),
                late, fx.payment(2, TS(2025, 5, 2, 10, 10), 20_000), fx.payment(1, TS(2025, 5, 2, 11, 1), 100),
                fx.payment(1, TS(2025, 5, 2, 12, 1), 4350), fx.payment(3, TS(2025, 5, 2, 12, 59), 4350)]
    tables = fx.write(spark, f"{scratch}/tables", [fx.contract(c, dt.date(2025, 1, 1)) for c in (1, 2, 3)], payments)
    book = Book(spark, tables)

    def expected(hour):
        """The hour's windows from all payments that had arrived by its end."""
        end = hour + dt.timedelta(hours=1)
        seen = book.with_payments(book.payments.where(f"ingested_at < timestamp_ntz'{end}' and paid_at < timestamp_ntz'{end}'"))
        rows = activation.light_windows(seen.coverage).where("activates").collect()
        return {(r.customer_id, r.payment_hour, r.light_start_date, r.light_end_date) for r in rows if r.payment_hour == hour}

    first = TS(2025, 5, 2, 9)
    HourlyTrigger(book, f"{scratch}/totals").open(first, first)
    found = 0
    for k in range(4):
        hour, end = first + dt.timedelta(hours=k), first + dt.timedelta(hours=k + 1)
        for _ in range(2 if k == 2 else 1):
            series = HourlyTrigger(book, f"{scratch}/totals")
            rows = {(r.customer_id, r.payment_hour, r.light_start_date, r.light_end_date) for r in series.run(end, end).collect()}
            assert rows == expected(hour)
        series.finish(end, end)
        found += len(rows)
    assert found == 2
    totals = {r.customer_id: float(r.paid) for r in series.journal.latest("totals").collect()}
    assert totals == {1: 22_150.0, 2: 20_700.0, 3: 4350.0}


def test_a_run_reads_only_new_payments(spark, scratch):
    """With broadcasts off, the plan shows every scan: payments are read with the hour's bounds, never as a whole."""
    hours = (TS(2026, 6, 30, 10), TS(2026, 6, 30, 11))
    series = HourlyTrigger(Book(spark, support.data_dir("sf0.001")), f"{scratch}/totals")
    series.open(hours[0])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = series.run(hours[1])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert scans and all("Or(GreaterThanOrEqual(paid_at,2026-06-30T10:00)" in s for s in scans)
