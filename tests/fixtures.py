"""Small hand-made billing tables written as Parquet, for golden cases.

All names, phone numbers and accounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from leasebill import schemas

D = dt.date
TS = dt.datetime
EMI = Decimal("4350.00")
UNLOCK = Decimal("261000.00")


def contract(cid: int, registered: dt.date, emi=EMI, unlock=UNLOCK, product="SL-HOME",
             phone="0712345678", email=None, county="Testshire"):
    return (cid, f"LA{cid:012d}", f"Test Customer {cid}", phone, email, county, product, registered, emi, unlock)


_pid = [9_000_000]


def payment(cid: int, at: dt.datetime, amount, ingested: dt.datetime | None = None, channel="MOBILE_MONEY",
            payment_id: int | None = None):
    if payment_id is None:
        _pid[0] += 1
        payment_id = _pid[0]
    return (payment_id, f"R{payment_id:09d}", cid, f"LA{cid:012d}", at, Decimal(str(amount)), channel,
            ingested or at)


PLANS = [("SL-HOME", y, Decimal(v), D(2021, 7, 1)) for y, v in
         [(1, "4350.00"), (2, "3915.00"), (3, "3480.00"), (4, "3480.00"), (5, "3480.00")]]


def write(spark, folder: str, contracts, payments=(), devices=(), acks=(), messages=(), plans=PLANS, calls=()):
    data = {"contracts": contracts, "payments": list(payments), "devices": list(devices),
            "device_acks": list(acks), "message_log": list(messages), "price_plans": plans,
            "activation_calls": list(calls)}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
