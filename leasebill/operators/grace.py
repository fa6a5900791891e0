"""Grace windows and overdue notices, each judged as of its own trigger date.

* PAYMENT_GRACE fires on a month's last day and lights the next month's 1st
  to 5th for customers whose next month is their only due month.
* MONTHLY_GRACE fires on the 5th and lights the 6th to month end for
  customers exactly one month behind who paid nothing on days 1 to 4.
* ROLLED_DAYS fires on the 5th of the month in which the free period ends 1
  to 6 days before month end, and bridges that short unbilled tail.

Every row is computed with the payments made before its trigger date (an
as-of lookup), so a run over a range of dates equals the union of daily runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.dates import daterange, lit_date
from leasebill.functions.money import months_covered
from leasebill.operators.asof import paid_before
from leasebill.operators.calendar import months_billed_at
from leasebill.operators.dues import dues_count
from leasebill.policy import DEFAULT_POLICY, Policy

CONTACT = ["account_number", "owner_name", "phone_number"]
GRACE_COLUMNS = ["customer_id", *CONTACT, "grace_month", "trigger_date", "light_start_date", "light_end_date",
                 "activation_reason"]


def _months(terms: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each contract's billed months M within [first, last]."""
    lo = F.greatest(F.col("first_billable_month_start"), lit_date(first))
    return (terms.where(F.col("first_billable_month_start") <= lit_date(last))
            .withColumn("billing_month_start", F.explode(F.sequence(lo, lit_date(last), F.expr("INTERVAL 1 MONTH")))))


def grace_month_probes(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract and billed month M in [first, last], probed once
    at M's 5th: ``paid`` (paid before the 5th), ``paid_recent`` (paid on days
    1-4) and ``paid_from_trigger`` (paid from the previous month's last day to
    the 4th). Payment grace (judged on the last day of the previous month)
    and monthly grace (judged on the 5th) both come from this single pass."""
    months = _months(terms, first, last).withColumn(
        "probe_date", F.date_add("billing_month_start", policy.grace_days - 1))
    return paid_before(months, daily, recent_days=policy.grace_days - 1,
                       frames={"paid_from_trigger": policy.grace_days})


def flags_from_probes(probed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dues and the five monthly-grace flags of probed months."""
    m = F.col("billing_month_start")
    f0 = F.col("free_days_end")
    covered = months_covered(F.col("paid"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    return (probed
            .withColumn("outstanding_dues", dues_count(months_billed_at(m, F.col("first_billable_month_start")),
                                                       covered))
            .withColumn("is_excluded", (F.col("outstanding_dues") >= policy.exclusion_dues)
                        | (F.col("paid") >= F.col("unlock_price")))
            .withColumn("free_days_ended", f0 < m)
            .withColumn("has_proration", F.col("first_billable_days") < F.col("first_billable_month_days"))
            .withColumn("free_days_end_this_month", F.trunc(f0, "month") == m)
            .withColumn("payment_made_before_5th", F.col("paid_recent") > 0))


def grace_flags(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dues and the five monthly-grace flags per contract and month in
    [first, last], as a run on the month's 5th sees them."""
    return flags_from_probes(grace_month_probes(terms, daily, first, last, policy), policy)


GRACE_FLAG_COLUMNS = ["customer_id", "billing_month_start", "outstanding_dues", "free_days_end",
                      "first_billable_month_start", "is_excluded", "free_days_ended", "has_proration",
                      "free_days_end_this_month", "payment_made_before_5th"]


def monthly_grace_keep(policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Monthly-grace eligibility of a row of grace flags."""
    return (~F.col("is_excluded") & (F.col("outstanding_dues") == 1) & ~F.col("payment_made_before_5th")
            & (F.col("free_days_ended") | (F.col("has_proration") & F.col("free_days_end_this_month"))))


def monthly_grace_start(policy: Policy = DEFAULT_POLICY) -> F.Column:
    """The 6th, or the day after a free period that ends after the 5th of a
    prorated first month."""
    m = F.col("billing_month_start")
    late_free_end = (F.col("has_proration") & (F.col("first_billable_month_start") == m)
                     & (F.col("free_days_end") > F.date_add(m, policy.grace_days - 1)))
    return F.when(late_free_end, F.date_add("free_days_end", 1)).otherwise(F.date_add(m, policy.grace_days))


def monthly_grace(flags: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """MONTHLY_GRACE rows from grace flags."""
    m = F.col("billing_month_start")
    return (flags.where(monthly_grace_keep(policy)).select(
        "customer_id", *CONTACT, m.alias("grace_month"), F.date_add(m, policy.grace_days - 1).alias("trigger_date"),
        monthly_grace_start(policy).alias("light_start_date"),
        F.last_day(m).alias("light_end_date"),
        F.lit("MONTHLY_GRACE").alias("activation_reason")))


def payment_grace_keep(probed: DataFrame, policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Payment-grace eligibility of a probed month: judged on the payments
    made before its trigger (the previous month's last day)."""
    m = F.col("billing_month_start")
    paid = F.col("paid") - F.col("paid_from_trigger")
    covered = months_covered(paid, F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    dues = dues_count(months_billed_at(m, F.col("first_billable_month_start")), covered)
    return ((dues == 1) & (paid < F.col("unlock_price"))
            & (F.col("free_days_end") < F.date_add(m, policy.grace_days - 1)))


def payment_grace_rows(probed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    m = F.col("billing_month_start")
    return probed.where(payment_grace_keep(probed, policy)).select(
        "customer_id", *CONTACT, m.alias("grace_month"), F.date_sub(m, 1).alias("trigger_date"),
        m.alias("light_start_date"), F.date_add(m, policy.grace_days - 1).alias("light_end_date"),
        F.lit("PAYMENT_GRACE").alias("activation_reason"))


def payment_grace(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PAYMENT_GRACE rows for grace months in [first, last], each judged on
    the payments made before its trigger (the previous month's last day)."""
    return payment_grace_rows(grace_month_probes(terms, daily, first, last, policy), policy)


def payment_and_monthly_grace(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PAYMENT_GRACE and MONTHLY_GRACE rows of grace months in [first, last]
    from one probe pass: each probed month yields zero, one or two rows."""
    flags = flags_from_probes(grace_month_probes(terms, daily, first, last, policy), policy)
    m = F.col("billing_month_start")
    pay = F.when(payment_grace_keep(flags, policy), F.struct(
        F.date_sub(m, 1).alias("trigger_date"), m.alias("light_start_date"),
        F.date_add(m, policy.grace_days - 1).alias("light_end_date"), F.lit("PAYMENT_GRACE").alias("activation_reason")))
    mon = F.when(monthly_grace_keep(policy), F.struct(
        F.date_add(m, policy.grace_days - 1).alias("trigger_date"), monthly_grace_start(policy).alias("light_start_date"),
        F.last_day(m).alias("light_end_date"), F.lit("MONTHLY_GRACE").alias("activation_reason")))
    rows = F.filter(F.array(pay, mon), lambda x: x.isNotNull())
    return (flags.select("customer_id", *CONTACT, m.alias("grace_month"), F.inline(rows))
            .select(*GRACE_COLUMNS))


def rolled_days(terms: DataFrame, first_trigger: dt.date, last_trigger: dt.date,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ROLLED_DAYS rows whose trigger date lies in [first_trigger, last_trigger]."""
    gm = F.trunc("free_days_end", "month")
    trigger = F.date_add(gm, policy.grace_days - 1)
    return (terms.where(F.col("tail_days").between(1, policy.max_unbilled_tail))
            .where(trigger.between(lit_date(first_trigger), lit_date(last_trigger)))
            .select("customer_id", *CONTACT, gm.alias("grace_month"), trigger.alias("trigger_date"),
                    F.date_add("free_days_end", 1).alias("light_start_date"),
                    F.last_day("free_days_end").alias("light_end_date"),
                    F.lit("ROLLED_DAYS").alias("activation_reason")))


def grace_months_for_triggers(first: dt.date, last: dt.date, offset_days: int) -> tuple[dt.date, dt.date] | None:
    """Grace months whose trigger (month start + offset_days) falls in
    [first, last]; None when there is none."""
    months = sorted({(d - dt.timedelta(days=offset_days)).replace(day=1) for d in daterange(first, last)
                     if (d - dt.timedelta(days=offset_days)).day == 1})
    return (months[0], months[-1]) if months else None


def grace_trigger(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All grace windows whose trigger date lies in [first, last]."""
    spans = [s for s in (grace_months_for_triggers(first, last, -1),
                         grace_months_for_triggers(first, last, policy.grace_days - 1)) if s]
    rolled = rolled_days(terms, first, last, policy)
    if spans:
        lo, hi = min(s[0] for s in spans), max(s[1] for s in spans)
        rolled = payment_and_monthly_grace(terms, daily, lo, hi, policy).unionByName(rolled)
    return rolled.where(F.col("trigger_date").between(lit_date(first), lit_date(last)))


def dunning_candidates(first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> list[tuple]:
    """(days, message_type, min_dues, send_date, first_missed_month) for every
    send date in [first, last] that is day N of some month (day 1 = the 1st).
    A schedule computed from run parameters; at most five per send date."""
    out = []
    for n, kind, min_dues in policy.dunning_rules:
        for d in daterange(first, last):
            x = d - dt.timedelta(days=n - 1)
            if x.day == 1:
                out.append((n, kind, min_dues, d, x))
    return out


def dunning_notices(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Overdue SMS due on send dates in [first, last]. A notice of day N is
    sent on D when the first missed month as of D (first billable month plus
    months covered by payments before D) began N - 1 days earlier, the free
    period is over, the system is not yet owned, and the dues gate holds."""
    cands = dunning_candidates(first, last, policy)
    if not cands:
        return terms.limit(0).select("customer_id", F.lit(None).cast("date").alias("send_date"),
                                     F.lit(None).cast("string").alias("message_type"),
                                     F.lit(None).cast("date").alias("first_missed_month"),
                                     F.lit(None).cast("int").alias("outstanding_dues"), "phone_number")
    rules = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(k).alias("message_type"), F.lit(md).alias("min_dues"),
                               lit_date(d).alias("send_date"), lit_date(x).alias("x"))
                      for n, k, md, d, x in cands])
    probes = (terms.select("customer_id", "phone_number", "free_days_end", "first_billable_month_start",
                           "first_billable_amount", "monthly_emi", "unlock_price",
                           F.inline(rules))
              .where((F.col("x") >= F.col("first_billable_month_start")) & (F.col("free_days_end") < F.col("send_date"))))
    probed = paid_before(probes, daily, date_col="send_date")
    covered = months_covered(F.col("paid"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    dues = dues_count(months_billed_at(F.col("send_date"), F.col("first_billable_month_start")), covered)
    return (probed.withColumn("first_missed_month", F.add_months("first_billable_month_start", covered))
            .withColumn("outstanding_dues", dues)
            .where((F.col("first_missed_month") == F.col("x")) & (F.col("paid") < F.col("unlock_price"))
                   & (F.col("outstanding_dues") >= F.col("min_dues")))
            .select("customer_id", "send_date", "message_type", "first_missed_month", "outstanding_dues",
                    "phone_number"))


def grace_usage_by_month(grace_rows: DataFrame) -> DataFrame:
    """Customers and lit days per grace month and grace type."""
    return (grace_rows.groupBy("grace_month", "activation_reason")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.sum(F.datediff("light_end_date", "light_start_date") + 1).cast("long").alias("grace_days")))

