"""Named jobs over one folder of billing tables.

Each function takes a SparkSession and the folder holding the raw tables
(``contracts``, ``payments``, ``devices``, ``device_acks``, ``message_log``,
``price_plans``) and returns a lazy DataFrame. Run dates and ranges default to
the standard schedule below and can be passed explicitly for reruns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebill.functions.contact import email_clean, phone_e164
from leasebill.functions.dates import lit_date, lit_ntz
from leasebill.functions.money import months_covered
from leasebill.operators import activation, asof, calendar, dues, grace, ledger, lifecycle
from leasebill.operators import reports, responses, risk, statements
from leasebill.operators.pricing import price_lookup as _price_lookup
from leasebill.operators.pricing import with_plans
from leasebill.plans.book import Book
from leasebill import schemas
from leasebill.policy import DEFAULT_POLICY
from leasebill.session import run_dir
from leasebill.sources import ingest
from leasebill.sources.tables_store import KeyedTable

# The standard schedule: the monthly close runs on RUN_DATE and looks back
# over the previous month; scheduled message jobs cover the half year before.
RUN_DATE = DEFAULT_POLICY.run_date
MONTH_FIRST = dt.date(2026, 6, 1)
MONTH_LAST = dt.date(2026, 6, 30)
HALF_YEAR_FIRST = dt.date(2026, 1, 1)
TRIGGER_HOURS = (dt.datetime(2026, 6, 30, 0, 0), dt.datetime(2026, 7, 1, 0, 0))
PAID_AS_OF_DATES = (dt.date(2026, 5, 31), dt.date(2026, 6, 3), dt.date(2026, 6, 5), dt.date(2026, 6, 25),
                    dt.date(2026, 6, 28), dt.date(2026, 7, 1))
EARLIEST = dt.date(1900, 1, 1)
CALLS_KEPT_SINCE = dt.datetime(2025, 7, 1)


# ---------------------------------------------------------------- sources

def price_lookup(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    return _price_lookup(b.raw_contracts, b.price_plans)


def unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    return ingest.unmatched_payments(b.payments, b.raw_contracts)


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_payments(Book(spark, root).payments)


def contact_cleanup(spark: SparkSession, root: str) -> DataFrame:
    c = Book(spark, root).raw_contracts
    return c.select("customer_id", phone_e164(F.col("phone_number")).alias("phone_e164"),
                    email_clean(F.col("email")).alias("email_clean")).select(
        "customer_id", "phone_e164", "email_clean", F.col("phone_e164").isNotNull().alias("sms_ok"),
        F.col("email_clean").isNotNull().alias("email_ok"))


# ---------------------------------------------------------------- calendar

def free_period(spark: SparkSession, root: str) -> DataFrame:
    return calendar.free_period(Book(spark, root).terms)


def billing_calendar(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    return Book(spark, root).calendar(through).select(
        "customer_id", "billing_month_start", "month_days", "billable_days", "is_billable", "charge",
        "cumulative_months_billed")


def first_billable_month(spark: SparkSession, root: str) -> DataFrame:
    return calendar.first_billable_month(Book(spark, root).terms)


def next_month_figures(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    return calendar.next_month_figures(Book(spark, root).calendar(through))


# ---------------------------------------------------------------- ledger

def hourly_payments(spark: SparkSession, root: str) -> DataFrame:
    return Book(spark, root).hourly


def cumulative_payments(spark: SparkSession, root: str) -> DataFrame:
    return Book(spark, root).cumulative.drop("amount_in_hour")


def payment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Book(spark, root).coverage.select(*ledger.COVERAGE_COLUMNS)


def credit_balance(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    t = ledger.with_totals(b.terms, b.totals)
    covered = months_covered(F.col("total_paid"), F.col("first_billable_amount"), F.col("monthly_emi"))
    return t.select("customer_id", "total_paid", covered.alias("months_covered"),
                    ledger.credit_after(F.col("total_paid"), covered, F.col("first_billable_amount"),
                                        F.col("monthly_emi")).alias("credit"))


def payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    return ledger.payment_attribution(Book(spark, root).coverage)


def monthly_payments(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    return ledger.monthly_payments(b.calendar(through), b.buckets)


def paid_to_date(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    return ledger.with_totals(b.ids, b.totals).select(
        "customer_id", F.col("total_paid").alias("cumulative_paid_to_date"), "payment_count", "last_paid_at")


def unlock_status(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    reached = (b.cumulative.join(b.terms.select("customer_id", "unlock_price"), "customer_id")
               .where(F.col("cumulative_paid_so_far") >= F.col("unlock_price"))
               .groupBy("customer_id").agg(F.min("payment_hour").alias("unlocked_hour")))
    t = ledger.with_totals(b.terms, b.totals).join(reached, "customer_id", "left")
    return t.select(
        "customer_id", "total_paid", "unlock_price", (F.col("total_paid") >= F.col("unlock_price")).alias("is_unlocked"),
        F.when(F.col("unlock_price") != 0, F.col("total_paid").cast("double") / F.col("unlock_price").cast("double"))
        .alias("share_paid"),
        "unlocked_hour",
        F.datediff(F.col("unlocked_hour").cast("date"), F.col("registration_date")).alias("days_to_unlock"))


def paid_as_of(spark: SparkSession, root: str, run_dates: tuple[dt.date, ...] = PAID_AS_OF_DATES) -> DataFrame:
    b = Book(spark, root)
    dates = F.array(*[lit_date(d) for d in run_dates])
    probes = (b.terms.withColumn("run_date", F.explode(dates))
              .where(F.col("registration_date") <= F.col("run_date")))
    probed = asof.paid_before(probes, b.daily, date_col="run_date", out_col="paid_as_of")
    return probed.select("customer_id", "run_date", "paid_as_of",
                         months_covered(F.col("paid_as_of"), F.col("first_billable_amount"), F.col("monthly_emi"))
                         .alias("months_covered_as_of"))


# ---------------------------------------------------------------- dues

def outstanding_dues(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    paid = b.paid_before(run_date).select("customer_id", F.col("paid").alias("total_paid"))
    return dues.outstanding_dues(b.calendar(run_date), paid)


def _snapshot(b: Book, run_date: dt.date) -> DataFrame:
    return dues.dues_snapshot(b.paid_before(run_date), run_date)


def dues_snapshot(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return _snapshot(Book(spark, root), run_date).select(*dues.DUES_SNAPSHOT_COLUMNS)


def first_missed_month(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return (dues.first_missed_month(_snapshot(Book(spark, root), run_date), run_date)
            .select("customer_id", "first_missed_month", "days_overdue", "outstanding_dues"))


def bad_actors(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    missed = dues.first_missed_month(_snapshot(Book(spark, root), run_date), run_date)
    return dues.bad_actors(missed).select("customer_id", "account_number", "owner_name", "phone_number",
                                          "outstanding_dues", "tier", "first_missed_month")


# ---------------------------------------------------------------- activation

def light_windows(spark: SparkSession, root: str) -> DataFrame:
    return activation.light_windows(Book(spark, root).coverage).select(*activation.LIGHT_WINDOW_COLUMNS)


# ---------------------------------------------------------------- grace

def grace_flags(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    return grace.grace_flags(b.terms, b.daily, EARLIEST, through).select(*grace.GRACE_FLAG_COLUMNS)


def monthly_grace(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                  last: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    return grace.monthly_grace(grace.grace_flags(b.terms, b.daily, first, last))


def payment_grace(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                  last: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    return grace.payment_grace(b.terms, b.daily, first, last)


def rolled_days(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                last: dt.date = dt.date(2026, 7, 5)) -> DataFrame:
    return grace.rolled_days(Book(spark, root).terms, first, last)


def dunning_notices(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                    last: dt.date = MONTH_LAST) -> DataFrame:
    b = Book(spark, root)
    return grace.dunning_notices(b.terms, b.daily, first, last)


def grace_trigger(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                  last: dt.date = MONTH_LAST) -> DataFrame:
    b = Book(spark, root)
    return grace.grace_trigger(b.terms, b.daily, first, last).select(*grace.GRACE_COLUMNS)


# ---------------------------------------------------------------- statements

def _statements(spark, root, first, last, kinds):
    b = Book(spark, root)
    return statements.statements(b.terms, b.daily, first, last, kinds)


def invoices(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
             last: dt.date = MONTH_LAST) -> DataFrame:
    return _statements(spark, root, first, last, ("INVOICE",)).select(
        "customer_id", "send_date", "billing_month_start", "recipient", "amount_due", "period_start", "period_end",
        "due_date", "payment_link")


def payment_reminders(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                      last: dt.date = MONTH_LAST) -> DataFrame:
    return _statements(spark, root, first, last, ("PAYMENT_REMINDER",)).select(
        "customer_id", "send_date", "billing_month_start", "recipient", "amount_due", "due_date")


def due_date_reminders(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                       last: dt.date = MONTH_LAST) -> DataFrame:
    return _statements(spark, root, first, last, ("DUE_DATE_REMINDER",)).select(
        "customer_id", "send_date", "billing_month_start", "recipient", "amount_due", "due_date")


def bill_statements(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                    last: dt.date = MONTH_LAST) -> DataFrame:
    return _statements(spark, root, first, last, None).select(*statements.STATEMENT_COLUMNS)


def lifecycle_messages(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                       last: dt.date = MONTH_LAST) -> DataFrame:
    b = Book(spark, root)
    return lifecycle.lifecycle_messages(b.terms, b.daily, first, last)


# ---------------------------------------------------------------- ingestion jobs


# ---------------------------------------------------------------- devices and messages


def activation_reconciliation(spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2026, 6, 1),
                              last: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    b = Book(spark, root)
    acts = (activation.light_windows(b.coverage)
            .where(F.col("activates") & (F.col("payment_hour") >= lit_ntz(first)) & (F.col("payment_hour") < lit_ntz(last)))
            .select("customer_id", "payment_hour", "light_start_date", "light_end_date"))
    return activation.activation_reconciliation(acts, b.sources.device_acks())


def late_payment_restatement(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    first = activation.light_windows(activation.first_view_coverage(b.payments, b.terms))
    final = activation.light_windows(b.coverage).select(*activation.LIGHT_WINDOW_COLUMNS)
    return activation.late_payment_restatement(first, final)


def grace_gap_cases(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    """Case-4 payment hours that light nothing because a payment on days 1-4
    of the covering month forfeited its monthly grace. The flag is the grace
    flag "payment made before the 5th", looked up only for the covering
    months of the candidate hours (an equi-join on customer and month)."""
    b = Book(spark, root)
    w = activation.light_windows(b.coverage).where((F.col("start_case") == 4) & ~F.col("activates"))
    w = (w.withColumn("covering_month_start", F.add_months("first_billable_month_start", F.col("months_covered_before")))
         .where(F.col("covering_month_start") <= lit_date(through)))
    early = (b.daily.where(F.dayofmonth("paid_date") <= DEFAULT_POLICY.grace_days - 1)
             .select("customer_id", F.trunc("paid_date", "month").alias("covering_month_start")).distinct())
    return (w.join(early, ["customer_id", "covering_month_start"], "left_semi")
            .select("customer_id", "payment_hour", "covering_month_start", "light_start_date", "light_end_date"))


# ---------------------------------------------------------------- reports

def portfolio_at_risk(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    snap = _snapshot(Book(spark, root), run_date)
    return reports.portfolio_at_risk(dues.with_first_missed_month(snap, run_date), run_date)


def collection_rate(spark: SparkSession, root: str, first: dt.date = dt.date(2022, 1, 1),
                    last: dt.date = MONTH_FIRST) -> DataFrame:
    b = Book(spark, root)
    return reports.collection_rate(spark, b.calendar(last), b.daily, first, last)


def daily_collections(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_collections(Book(spark, root).ledger)


def cohort_repayment(spark: SparkSession, root: str, last_month: dt.date = MONTH_FIRST) -> DataFrame:
    b = Book(spark, root)
    return reports.cohort_repayment(spark, b.terms, b.daily, last_month)


def customer_statement(spark: SparkSession, root: str, last_month: dt.date = MONTH_FIRST) -> DataFrame:
    b = Book(spark, root)
    return reports.customer_statement(b.calendar(last_month), b.ledger, last_month)


def payment_allocation(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    return reports.payment_allocation(b.terms, b.ledger, through)


def entitlement_windows(b: Book, open_end: dt.date, grace_first: dt.date = dt.date(2022, 1, 1),
                        grace_last: dt.date = RUN_DATE) -> DataFrame:
    """Every window a device was entitled to light: the free period, payment
    activations (open-ended ones cut at ``open_end``) and grace windows."""
    free = b.terms.select("customer_id", F.col("registration_date").alias("start"), F.col("free_days_end").alias("end"))
    acts = (activation.light_windows(b.coverage).where(F.col("activates"))
            .select("customer_id", F.col("light_start_date").alias("start"),
                    F.coalesce("light_end_date", lit_date(open_end)).alias("end")))
    g = (grace.payment_and_monthly_grace(b.terms, b.daily, grace_first, grace_last)
         .unionByName(grace.rolled_days(b.terms, EARLIEST, dt.date(9999, 12, 31)))
         .where(F.col("grace_month").between(lit_date(grace_first), lit_date(grace_last)))
         .select("customer_id", F.col("light_start_date").alias("start"), F.col("light_end_date").alias("end")))
    return free.unionByName(acts).unionByName(g)


def light_days_by_month(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                        last: dt.date = MONTH_FIRST) -> DataFrame:
    b = Book(spark, root)
    # A grace window lies inside its grace month, so only the report's months
    # can contribute lit days.
    return reports.lit_days_by_month(b.ids, entitlement_windows(b, MONTH_LAST, first, last), first, last)


def dues_history(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 7, 31),
                 last: dt.date = MONTH_LAST) -> DataFrame:
    b = Book(spark, root)
    ends = F.sequence(lit_date(first.replace(day=1)), lit_date(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    probes = (b.terms.withColumn("as_of_date", F.explode(ends))
              .withColumn("as_of_date", F.last_day("as_of_date"))
              .where(F.col("registration_date") <= F.col("as_of_date"))
              .withColumn("probe_date", F.date_add("as_of_date", 1)))
    probed = asof.paid_before(probes, b.daily)
    return (dues.with_dues_at(probed, "as_of_date", "paid")
            .select("customer_id", "as_of_date", "paid", "months_billed", "outstanding_dues"))


def arrears_roll_rate(spark: SparkSession, root: str) -> DataFrame:
    hist = dues_history(spark, root)
    bucket = (F.when(F.col("outstanding_dues") >= 3, "3+").otherwise(F.col("outstanding_dues").cast("string")))
    w = Window.partitionBy("customer_id").orderBy("as_of_date")
    pairs = (hist.withColumn("to_bucket", bucket)
             .withColumn("from_bucket", F.lag("to_bucket").over(w))
             .withColumn("_prev", F.lag("as_of_date").over(w))
             .where(F.col("_prev") == F.last_day(F.add_months("as_of_date", -1))))
    counts = pairs.groupBy("as_of_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("contracts"))
    wf = Window.partitionBy("as_of_date", "from_bucket")
    return counts.withColumn("share", F.col("contracts").cast("double") / F.sum("contracts").over(wf).cast("double"))


def days_late_by_month(spark: SparkSession, root: str, last_month: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    return reports.days_late_by_month(Book(spark, root).coverage, last_month)


def top_arrears(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, n: int = 100) -> DataFrame:
    snap = _snapshot(Book(spark, root), run_date).where(F.col("balance") > 0)
    return (reports.top_by(snap, "product", [F.col("balance").desc(), F.col("customer_id")], n)
            .select("product", "rank", "customer_id", "balance", "outstanding_dues"))


def remaining_term(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return reports.remaining_term(_snapshot(Book(spark, root), run_date), run_date)


def grace_usage_by_month(spark: SparkSession, root: str, first: dt.date = HALF_YEAR_FIRST,
                         last: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    rows = (grace.payment_and_monthly_grace(b.terms, b.daily, first, last)
            .unionByName(grace.rolled_days(b.terms, EARLIEST, dt.date(9999, 12, 31))
                         .where(F.col("grace_month").between(lit_date(first), lit_date(last)))))
    return grace.grace_usage_by_month(rows)


def payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    return reports.payment_amount_quantiles(b.ledger, b.contracts)


def distinct_payers_approx(spark: SparkSession, root: str) -> DataFrame:
    b = Book(spark, root)
    return reports.distinct_payers_approx(b.ledger, b.contracts)


def ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.ingestion_lag_quantiles(Book(spark, root).payments)


def multi_year_charges(spark: SparkSession, root: str, through: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    cal = calendar.billing_calendar(with_plans(b.terms, b.price_plans).drop("product_code"), through)
    return reports.multi_year_charges(cal)


def multi_year_dues(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    b = Book(spark, root)
    t = with_plans(b.paid_before(run_date), b.price_plans)
    return reports.multi_year_dues(t, run_date)


def activation_latency_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How quickly paying customers get light: per month of payment, the
    activating payment hours, how many light from the payment day or earlier,
    how many only from a later day (such as next month's 1st), and the mean
    days from payment to light."""
    lw = activation.light_windows(Book(spark, root).coverage).where(F.col("activates"))
    lag = F.datediff("light_start_date", F.col("last_payment_date").cast("date"))
    return (lw.groupBy(F.trunc(F.col("last_payment_date").cast("date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("activations"),
                 F.count(F.when(lag <= 0, True)).alias("lit_same_day"),
                 F.count(F.when(lag > 0, True)).alias("lit_later"),
                 F.avg(F.greatest(lag, F.lit(0))).alias("mean_wait_days")))


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment channel in a month's valid collections."""
    ledger_rows = Book(spark, root).ledger
    per = (ledger_rows.groupBy(F.trunc(F.col("paid_at").cast("date"), "month").alias("month_start"), "channel")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("amount")))
    w = Window.partitionBy("month_start")
    return per.withColumn("amount_share", F.col("amount").cast("double") / F.sum("amount").over(w).cast("double"))


def message_response(spark: SparkSession, root: str) -> DataFrame:
    """Which messages get customers to pay."""
    b = Book(spark, root)
    return responses.message_response(b.ledger, b.sources.message_log())


def reactivation_latency(spark: SparkSession, root: str, since: dt.datetime = CALLS_KEPT_SINCE) -> DataFrame:
    """How soon devices are told to light up again once arrears are settled."""
    b = Book(spark, root)
    return responses.reactivation_latency(activation.light_windows(b.coverage), b.payments, b.sources.activation_calls(), since)


def missed_payment_risk(spark: SparkSession, root: str, run_date: dt.date = MONTH_FIRST) -> DataFrame:
    """Who will probably pay nothing in the month that begins on ``run_date``, beside who did not."""
    b = Book(spark, root)
    return risk.missed_payment_risk(b.terms, b.daily, run_date)
