"""Lifecycle milestone SMS by days since registration (registration is day 0).

Welcome on day 1; stability (day 90) and anniversary (day 365) when nothing is
due; halfway (day 900) once half the unlock price is paid; ownership (day
1,825) once it is fully paid. Conditions use the payments made before the
send date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.contact import phone_e164
from leasebill.functions.dates import lit_date
from leasebill.functions.money import months_covered
from leasebill.operators.asof import paid_before
from leasebill.operators.calendar import months_billed_at
from leasebill.operators.dues import dues_count
from leasebill.policy import DEFAULT_POLICY, Policy


def lifecycle_messages(terms: DataFrame, daily: DataFrame, first: dt.date, last: dt.date,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Milestone messages with send dates in [first, last]."""
    rules = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(k).alias("message_type"), F.lit(c).alias("cond"))
                      for n, k, c in policy.milestone_rules])
    probes = (terms.select("customer_id", "phone_number", "registration_date", "first_billable_month_start",
                           "first_billable_amount", "monthly_emi", "unlock_price", F.inline(rules))
              .withColumn("send_date", F.date_add("registration_date", F.col("n")))
              .where(F.col("send_date").between(lit_date(first), lit_date(last))))
    probed = paid_before(probes, daily, date_col="send_date")
    covered = months_covered(F.col("paid"), F.col("first_billable_amount"), F.col("monthly_emi"), policy)
    dues = dues_count(months_billed_at(F.col("send_date"), F.col("first_billable_month_start")), covered)
    cond = F.col("cond")
    ok = ((cond == "ALWAYS")
          | ((cond == "NO_DUES") & (dues == 0))
          | ((cond == "HALF_PAID") & (F.col("paid") * 2 >= F.col("unlock_price")))
          | ((cond == "FULLY_PAID") & (F.col("paid") >= F.col("unlock_price"))))
    return probed.where(ok).select("customer_id", "send_date", "message_type",
                                   phone_e164(F.col("phone_number")).alias("recipient"))
