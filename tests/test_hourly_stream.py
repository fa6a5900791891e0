"""The hourly stream counts payments however late their files arrive."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from leasebill import schemas
from leasebill.operators import ledger
from leasebill.streaming import stateful


def _payments(spark, rows):
    """Made-up payments (payment_id, customer_id, paid_at, amount)."""
    values = [dict(payment_id=i, customer_id=c, paid_at=t, amount=Decimal(a), ingested_at=t) for i, c, t, a in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schemas.PAYMENTS.fields) for v in values], schemas.PAYMENTS)


def test_payments_months_late_and_their_copies_count_once(spark, scratch):
    june, january = dt.datetime(2024, 6, 1, 9, 30), dt.datetime(2024, 1, 5, 9, 10)
    deliveries = [[(1, 1, june, 10)], [(2, 1, january, 20), (3, 2, january, 5)],
                  [(4, 1, january + dt.timedelta(minutes=5), 7), (2, 1, january, 20), (1, 1, june, 10)]]
    ids = spark.createDataFrame([(1,), (2,)], "customer_id long")
    landing = f"{scratch}/landing"
    for rows in deliveries:
        _payments(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stateful.run_hourly_stream(spark, landing, ids, f"{scratch}/log", f"{scratch}/checkpoint")
    found = stateful.hourly_view(spark, f"{scratch}/log")
    expected = ledger.hourly_payments(_payments(spark, sum(deliveries, [])), ids).select(*found.columns)
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 3
