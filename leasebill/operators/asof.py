"""As-of lookups: the total a customer had paid before given dates.

Scheduled jobs must see the ledger as it stood on their run date ("paid before
D" means paid before 00:00 of D), and one job often replays many run dates.
Probe rows (customer, date) are unioned with the customer's daily payment
totals, and a RANGE window over each customer's day numbers sums the days
strictly before each probe. A partition holds one row per day with payments
plus the probes: bounded by the calendar, whatever the payment volume. No
probe is ever joined to all of a customer's payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.money import money, zero_money


def paid_before(probes: DataFrame, daily: DataFrame, date_col: str = "probe_date",
                out_col: str = "paid", recent_days: int | None = None,
                recent_col: str = "paid_recent", frames: dict[str, int] | None = None) -> DataFrame:
    """Add ``out_col``: the customer's valid payments made before
    ``date_col`` (0 when none). With ``recent_days`` also add ``recent_col``:
    payments in the ``recent_days`` days just before the probe date; each
    entry of ``frames`` (column -> days) adds another such column. All sums
    come from one window pass. ``probes`` keeps all of its columns and rows."""
    p = (probes.withColumn("_kind", F.lit(0)).withColumn("_amount", zero_money())
         .withColumn("_day", F.unix_date(F.col(date_col))))
    d = (daily.select("customer_id", F.unix_date("paid_date").alias("_day"),
                      F.col("day_amount").alias("_amount"))
         .withColumn("_kind", F.lit(1)))
    both = p.unionByName(d, allowMissingColumns=True)
    w = Window.partitionBy("customer_id").orderBy("_day")
    out = both.withColumn(out_col, money(F.coalesce(
        F.sum("_amount").over(w.rangeBetween(Window.unboundedPreceding, -1)), zero_money())))
    extra = dict(frames or {})
    if recent_days:
        extra[recent_col] = recent_days
    for col, days in extra.items():
        out = out.withColumn(col, money(F.coalesce(F.sum("_amount").over(w.rangeBetween(-days, -1)), zero_money())))
    return out.where(F.col("_kind") == 0).drop("_kind", "_amount", "_day")
