"""Bill statements: invoice e-mail on the 25th, SMS reminder on the 28th and
due-date SMS on the 1st of the billed month.

Each message is gated on the billed month's dues as of its own send date
(payments made before that date), so a range run equals the union of daily
runs. The amount due is the charges through the billed month, capped at the
unlock price, minus what was paid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.contact import email_clean, phone_e164
from leasebill.functions.dates import add_months, lit_date, month_starts
from leasebill.functions.money import charges_through, money, months_covered
from leasebill.operators.asof import paid_before
from leasebill.operators.calendar import months_billed_at
from leasebill.operators.dues import dues_count
from leasebill.policy import DEFAULT_POLICY, Policy


def send_date_for(month: dt.date, day: int) -> dt.date:
    """Send date of a statement for billed month ``month``: the given day of
    the previous month, or the month's own 1st when ``day`` is 0."""
    return month if day == 0 else add_months(month, -1).replace(day=day)


def statement_schedule(first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> list[tuple]:
    """(message_type, channel, billed month, send date) with the send date in
    [first, last]; derived from run parameters only."""
    out = []
    for kind, channel, day in policy.statement_rules:
        for m in month_starts(first, add_months(last.replace(day=1), 1)):
            s = send_date_for(m, day)
            if first <= s <= last:
                out.append((kind, channel, m, s))
    return out


def statements(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
               kinds: tuple[str, ...] | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All statement messages with send dates in [first, last], one row per
    (customer, message type, billed month)."""
    sched = [r for r in statement_schedule(first, last, policy) if kinds is None or r[0] in kinds]
    rules = F.array(*[F.struct(F.lit(k).alias("message_type"), F.lit(c).alias("channel"),
                               lit_date(m).alias("billing_month_start"), lit_date(s).alias("send_date"))
                      for k, c, m, s in sched]) if sched else F.array().cast(
        "array<struct<message_type:string,channel:string,billing_month_start:date,send_date:date>>")
    m = F.col("billing_month_start")
    probes = (terms.select("customer_id", "account_number", "phone_number", "email", "first_billable_month_start",
                           "first_billable_amount", "monthly_emi", "unlock_price", F.inline(rules))
              .where(m >= F.col("first_billable_month_start")))
    probed = paid_before(probes, daily, date_col="send_date")
    billed = months_billed_at(m, F.col("first_billable_month_start"))
    covered = months_covered(F.col("paid"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    charges = charges_through(billed, F.col("first_billable_amount"), F.col("monthly_emi"))
    is_email = F.col("channel") == "EMAIL"
    return (probed.where((dues_count(billed, covered) > 0) & (F.col("paid") < F.col("unlock_price")))
            .select("customer_id", "send_date", "message_type", "channel", "billing_month_start",
                    F.when(is_email, email_clean(F.col("email"))).otherwise(phone_e164(F.col("phone_number")))
                    .alias("recipient"),
                    money(F.least(charges, F.col("unlock_price")) - F.col("paid")).alias("amount_due"),
                    F.when(is_email, m).alias("period_start"),
                    F.when(is_email, F.last_day(m)).alias("period_end"),
                    m.alias("due_date"),
                    F.when(is_email, F.concat(F.lit(policy.payment_link_prefix), F.col("account_number")))
                    .alias("payment_link")))


STATEMENT_COLUMNS = ["customer_id", "send_date", "message_type", "channel", "billing_month_start", "recipient",
                     "amount_due", "period_start", "period_end", "due_date", "payment_link"]
