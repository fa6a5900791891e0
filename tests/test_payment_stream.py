"""The payment streams over made-up deliveries: late payments, restarts, failures within a batch and compaction."""

from __future__ import annotations

import datetime as dt

import pytest

import fixtures as fx
from leasebill import schemas
from leasebill.operators import activation
from leasebill.plans.book import Book
from leasebill.sources.journal import Journal
from leasebill.streaming.pipeline import PaymentPipeline

TS = dt.datetime


class Landing:
    """Payments that land file by file, and the pipeline that reads them; every use starts it anew."""

    def __init__(self, spark, scratch):
        self.spark, self.scratch, self.seen = spark, scratch, []
        fx.write(spark, f"{scratch}/tables", [fx.contract(1, dt.date(2025, 1, 1)), fx.contract(2, dt.date(2025, 1, 1))])

    def land(self, *payments):
        self.seen += payments
        self.spark.createDataFrame(list(payments), schemas.PAYMENTS).coalesce(1).write.mode("append").parquet(f"{self.scratch}/landing")

    def pipeline(self) -> PaymentPipeline:
        return PaymentPipeline(self.spark, f"{self.scratch}/stream", Book(self.spark, f"{self.scratch}/tables").terms)

    def run(self) -> PaymentPipeline:
        pipe = self.pipeline()
        pipe.run_available(f"{self.scratch}/landing", f"{self.scratch}/checkpoint")
        return pipe

    def expected(self, through: dt.datetime) -> set:
        """What the batch job finds for all hours that end by ``through``."""
        book = Book(self.spark, f"{self.scratch}/tables", payments=self.spark.createDataFrame(self.seen, schemas.PAYMENTS))
        rows = activation.light_windows(book.coverage).select(*schemas.LIGHT_WINDOWS.names).collect()
        return {tuple(r) for r in rows if r.payment_hour + dt.timedelta(hours=1) <= through}


def _told(pipe) -> set:
    return {tuple(r) for r in pipe.instructions_view().collect()}


def test_late_payments_correct_hours_that_the_clock_closed(spark, scratch):
    landing = Landing(spark, scratch)
    landing.land(fx.payment(1, TS(2025, 3, 1, 10, 5), 4350), fx.payment(2, TS(2025, 3, 1, 11, 5), 4350))
    pipe = landing.run()
    assert _told(pipe) == landing.expected(TS(2025, 3, 1, 11)) and len(_told(pipe)) == 1
    pipe.close_hours(TS(2025, 3, 1, 12))
    first = _told(pipe)
    assert first == landing.expected(TS(2025, 3, 1, 12)) and len(first) == 2
    pipe.journal.compact()
    # Paid within the hour that the clock has closed, but delivered two hours later.
    landing.land(fx.payment(2, TS(2025, 3, 1, 11, 40), 50_000, ingested=TS(2025, 3, 1, 13, 40)))
    pipe = landing.run()
    assert _told(pipe) == landing.expected(TS(2025, 3, 1, 13)) != first
    assert pipe.journal.folder != "start"
    files = [f for log in ("totals", "instructions") for f in pipe.journal.latest(log).inputFiles()]
    assert files and all(pipe.journal.folder in f for f in files)


def test_a_stop_within_a_batch_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    landing = Landing(spark, scratch)
    landing.land(*[fx.payment(c, TS(2025, 3, d, 9, 30), 1000 * d) for c in (1, 2) for d in (1, 2, 3)])
    landing.land(fx.payment(1, TS(2025, 3, 1, 9, 45), 70, ingested=TS(2025, 3, 9)))
    for source in ("files", "totals"):
        with monkeypatch.context() as m:
            m.setattr(Journal, "finish", lambda self, run, by, through, kept=Journal.finish:
                      1 / 0 if by == source else kept(self, run, by, through))
            with pytest.raises(Exception, match="ZeroDivision|division by zero"):
                landing.run()
    pipe = landing.run()
    assert _told(pipe) == landing.expected(TS(2025, 3, 9))
    assert pipe.ledger().count() == 7
    rows = [tuple(r)[:-1] for r in pipe.journal.read("instructions").collect()]
    assert len(rows) == len(set(rows))


def test_small_files_that_wait_together_are_one_batch(spark, scratch):
    landing = Landing(spark, scratch)
    for day in (1, 2, 3, 4):
        landing.land(fx.payment(1, TS(2025, 3, day, 9, 30), 1000))
    pipe = landing.run()
    assert pipe.ledger().count() == 4
    assert _told(pipe) == landing.expected(TS(2025, 3, 4, 9, 30)) and len(_told(pipe)) == 3
    assert {r.number for r in pipe.journal._runs() if r.source == "files" and r.number >= 0} == {0}
