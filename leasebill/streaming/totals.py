"""Running totals per customer, kept as keyed state of a stream.

The stream reads what newly arrived payments add to each customer and clock
hour. The state of a customer holds these additions: one entry for every hour
and batch in which the customer's payments arrived. A customer without new
payments costs a batch nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import lit_ntz
from leasebill.functions.money import money


def added(hourly: DataFrame) -> DataFrame:
    """Hourly buckets (see ``hourly_buckets``) as the stream reads them."""
    since = lambda unit, c: F.timestamp_diff(unit, lit_ntz("1970-01-01"), F.col(c)).cast("long")
    return hourly.select("customer_id", since("HOUR", "payment_hour").alias("hour"),
                         (F.col("amount_in_hour") * 100).cast("long").alias("cents"),
                         since("MICROSECOND", "last_payment_date").alias("last_paid"))


def paid_so_far(additions: DataFrame) -> DataFrame:
    """All that was ever added for each customer in ``additions``, a stream of ``added`` rows."""
    return additions.groupBy("customer_id").agg(F.collect_list(F.struct("hour", "cents", "last_paid")).alias("paid"))


def running_totals(paid: DataFrame) -> DataFrame:
    """The totals before and after every hour of the customers in ``paid``, a batch of ``paid_so_far``."""
    hours = (paid.select("customer_id", F.inline("paid")).groupBy("customer_id", "hour")
             .agg(F.sum("cents").alias("cents"), F.max("last_paid").alias("last_paid")))
    upto = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hours.withColumn("so_far", F.sum("cents").over(upto)).withColumn("before", F.col("so_far") - F.col("cents")))


def cumulative(totals: DataFrame) -> DataFrame:
    """Totals in the columns of ``cumulative_payments``."""
    start, as_money = lit_ntz("1970-01-01"), lambda c: money(F.col(c).cast("decimal(18,0)") / 100)
    seconds: Column = (F.col("last_paid") % 3_600_000_000).cast("decimal(18,0)") / 1_000_000
    after = lambda micros: F.make_dt_interval(F.lit(0), (micros / 3_600_000_000).cast("int"), F.lit(0), seconds.cast("decimal(18,6)"))
    return totals.select(
        "customer_id", (start + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("payment_hour"),
        (start + after(F.col("last_paid"))).alias("last_payment_date"), as_money("before").alias("cumulative_paid_before"),
        as_money("so_far").alias("cumulative_paid_so_far"))
