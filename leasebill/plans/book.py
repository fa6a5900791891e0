"""The shared derivations of one set of billing tables.

``Book`` wires sources to the operators once: usable contracts with their
billing terms, the validated ledger and its hourly and daily aggregates. Each
property returns a lazy DataFrame; nothing is computed until a job acts on
it, and Catalyst reuses identical exchanges inside one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill.operators import calendar as cal
from leasebill.operators import ledger
from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.sources import ingest
from leasebill.sources.tables import Sources


class Book:
    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                 payments: DataFrame | None = None):
        self.spark = spark
        self.sources = Sources(spark, root)
        self.policy = policy
        self._payments = payments

    @property
    def raw_contracts(self) -> DataFrame:
        return self.sources.contracts()

    @property
    def price_plans(self) -> DataFrame:
        return self.sources.price_plans()

    @property
    def payments(self) -> DataFrame:
        """Raw payment deliveries (or a replacement, e.g. a ledger cut-off)."""
        return self._payments if self._payments is not None else self.sources.payments()

    def with_payments(self, payments: DataFrame) -> "Book":
        b = Book(self.spark, self.sources.root, self.policy, payments)
        return b

    @cached_property
    def contracts(self) -> DataFrame:
        return ingest.usable_contracts(self.raw_contracts, self.price_plans)

    @cached_property
    def terms(self) -> DataFrame:
        return cal.with_billing_terms(self.contracts, self.policy)

    @property
    def ids(self) -> DataFrame:
        return self.contracts.select("customer_id")

    @property
    def ledger(self) -> DataFrame:
        return ingest.valid_payments(self.payments, self.ids)

    @property
    def buckets(self) -> DataFrame:
        """Hourly buckets of valid payments, the root of every payment aggregate."""
        return ledger.hourly_buckets(self.payments, self.ids)

    @property
    def hourly(self) -> DataFrame:
        return self.buckets.select(*ledger.HOURLY_COLUMNS)

    @property
    def daily(self) -> DataFrame:
        return ledger.daily_from_hourly(self.buckets)

    @property
    def cumulative(self) -> DataFrame:
        return ledger.cumulative_payments(self.hourly)

    @property
    def coverage(self) -> DataFrame:
        return ledger.payment_coverage(self.cumulative, self.terms, self.policy)

    @property
    def totals(self) -> DataFrame:
        return ledger.totals_from_daily(self.daily)

    def calendar(self, through: dt.date | None = None) -> DataFrame:
        return cal.billing_calendar(self.terms, through or self.policy.run_date, self.policy)

    def paid_before(self, run_date: dt.date) -> DataFrame:
        """Every usable contract's terms with ``paid``: valid payments made
        before 00:00 of ``run_date``. A single cut-off needs no window: the
        hourly totals are filtered and summed per customer."""
        hourly = self.buckets.where(F.col("payment_hour").cast("date") < F.lit(run_date))
        per = hourly.groupBy("customer_id").agg(F.sum("amount_in_hour").alias("_paid"))
        return (self.terms.join(per, "customer_id", "left")
                .withColumn("paid", F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(18,2)"))
                .drop("_paid"))
