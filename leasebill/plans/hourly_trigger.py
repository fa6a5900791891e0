"""The hourly payment trigger, at the cost of the hour's payments.

Coverage follows from everything a customer has ever paid. So that an hourly
run need not read all of that again, each run leaves behind the total of every
customer it has met, and the next one adds only what is new: payments of the
hours it is asked for, and older ones that have arrived since.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebill import schemas
from leasebill.functions.dates import lit_ntz
from leasebill.functions.money import money, zero_money
from leasebill.operators import activation, devices, ledger
from leasebill.plans.book import Book
from leasebill.sources.journal import Journal

PAID, ARRIVED = "paid", "arrived"
EVERYTHING = dt.datetime(9999, 1, 1)


def _sum(hourly: DataFrame, of: Column) -> DataFrame:
    return hourly.groupBy("customer_id").agg(money(F.sum(F.when(of, F.col("amount_in_hour")))).alias("amount"))


@dataclass
class HourlyTrigger:
    """One series of runs over the payments of ``book``; its totals lie in ``folder``.

    ``arrived_before`` is the time of a run: what arrives later is left to the
    next one. By default a run takes all that is there, and later arrivals for
    its hours are never looked for.
    """

    book: Book
    folder: str
    journal: Journal = field(init=False)

    def __post_init__(self):
        self.journal = Journal(self.book.spark, self.folder, {"totals": (schemas.PAID_TOTALS, ["customer_id"])})

    def open(self, before: dt.datetime, arrived_before: dt.datetime = EVERYTHING) -> None:
        """Starts the series: totals of all that was paid ``before`` the first hour to answer. The only run that
        reads the whole history; a series that has begun is left alone."""
        if self.journal.through(PAID) is not None:
            return
        run = self.journal.claim(PAID, 0)
        paid = self.book.payments.where((F.col("paid_at") < lit_ntz(before)) & (F.col("ingested_at") < lit_ntz(arrived_before)))
        totals = _sum(ledger.hourly_buckets(paid, self.book.ids), F.lit(True))
        self._leave(totals.withColumnRenamed("amount", "paid"), run, before, arrived_before)

    def _leave(self, totals: DataFrame, run: int, before: dt.datetime, arrived_before: dt.datetime) -> None:
        self.journal.append("totals", totals, run)
        self.journal.finish(run, ARRIVED, arrived_before)
        self.journal.finish(run, PAID, before)

    def new_payments(self, end: dt.datetime, arrived_before: dt.datetime = EVERYTHING) -> DataFrame:
        """Payments made before ``end`` that no run has counted yet."""
        paid, arrived = F.col("paid_at"), F.col("ingested_at")
        counted_paid, counted_arrived = self.journal.through(PAID), self.journal.through(ARRIVED)
        new = (paid >= lit_ntz(counted_paid)) | (arrived >= lit_ntz(counted_arrived))
        return self.book.payments.where(new & (paid < lit_ntz(end)) & (arrived < lit_ntz(arrived_before)))

    def coverage(self, end: dt.datetime, arrived_before: dt.datetime = EVERYTHING) -> DataFrame:
        """``payment_coverage`` of the hours from the last run's end to ``end``."""
        start = self.journal.through(PAID)
        new = ledger.hourly_buckets(self.new_payments(end, arrived_before), self.book.ids)
        asked = F.col("payment_hour") >= lit_ntz(start)
        known = self.journal.latest("totals").select("customer_id", F.col("paid").alias("amount"))
        prior = known.join(new.select("customer_id").distinct(), "customer_id", "left_semi").unionByName(_sum(new, ~asked))
        return activation.coverage_since(new.where(asked), prior, self.book.terms, self.book.policy)

    def run(self, end: dt.datetime, arrived_before: dt.datetime = EVERYTHING) -> DataFrame:
        """Activations of all hours since the last run, up to ``end``; see ``finish``."""
        windows = activation.light_windows(self.coverage(end, arrived_before), self.book.policy)
        return activation.addressed(windows, devices.device_assignment(self.book.sources.devices(), end))

    def finish(self, end: dt.datetime, arrived_before: dt.datetime = EVERYTHING) -> None:
        """Counts the run's payments, once its activations are safely written."""
        # Named by the end of its hours, so that a repeated run is known.
        run = self.journal.claim(PAID, int((end - dt.datetime(1970, 1, 1)).total_seconds()))
        new = _sum(ledger.hourly_buckets(self.new_payments(end, arrived_before), self.book.ids), F.lit(True))
        totals = (new.join(self.journal.latest("totals"), "customer_id", "left")
                  .select("customer_id", money(F.col("amount") + F.coalesce("paid", zero_money())).alias("paid")))
        self._leave(totals, run, end, arrived_before)
