"""How likely each customer is to pay nothing next month, learned from earlier months.

Customers differ most in how regularly they have paid so far. A logistic
regression weighs that share of months against the latest month, the months
owed and whether anything was ever paid. It learns from the six months before:
what was known on their first day, and whether a payment followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.dates import add_months, lit_date, month_start, months_from
from leasebill.functions.money import money
from leasebill.operators.dues import with_dues_at
from leasebill.policy import DEFAULT_POLICY, Policy

MONTHS_LEARNED = 6
FEATURES = ["paid_share", "paid_last_month", "months_owed", "never_paid"]


def payment_habits(terms: DataFrame, daily: DataFrame, months: list[dt.date], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each billed, not yet unlocked contract on the first day of each of ``months``: its habits until then, and
    whether it ``missed`` that month. One window per customer holds a row for each month."""
    paid = (daily.groupBy("customer_id", month_start(F.col("paid_date")).alias("as_of"))
            .agg(F.sum("day_amount").alias("_amount")).withColumn("_paid", F.lit(1)))
    asked = (terms.withColumn("as_of", F.explode(F.array(*[lit_date(m) for m in months])))
             .where(F.col("first_billable_month_start") <= F.col("as_of")).withColumn("_asked", F.lit(True)))
    order = Window.partitionBy("customer_id").orderBy(months_from(F.col("as_of"), lit_date(dt.date(1970, 1, 1))))
    total = lambda c, first, last: F.coalesce(F.sum(c).over(order.rangeBetween(first, last)), F.lit(0))
    rows = (asked.unionByName(paid, allowMissingColumns=True)
            .withColumn("paid", money(total("_amount", Window.unboundedPreceding, -1)))
            .withColumn("_months_paid", total("_paid", Window.unboundedPreceding, -1))
            .withColumn("paid_last_month", total("_paid", -1, -1).cast("double"))
            .withColumn("missed", total("_paid", 0, 0) == 0)
            .where(F.col("_asked") & (F.col("paid") < F.col("unlock_price"))))
    lived = months_from(F.col("as_of"), F.col("registration_date"))
    return (with_dues_at(rows, "as_of", "paid", policy)
            # As if one and a half of three and a half more months had been paid: new customers are near the average.
            .withColumn("paid_share", (F.col("_months_paid") + 1.5) / (lived + 3.5))
            .withColumn("months_owed", F.least("outstanding_dues", F.lit(12)) / 12)
            .withColumn("never_paid", (F.col("_months_paid") == 0).cast("double"))
            .select("customer_id", "as_of", *FEATURES, "missed"))


def missed_payment_risk(terms: DataFrame, daily: DataFrame, run_date: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each such contract on ``run_date``, the first of a month: the estimate that it pays nothing in that
    month, and whether it did. Nothing paid from ``run_date`` on has a part in the estimate."""
    earlier = [add_months(run_date, -k) for k in range(1, MONTHS_LEARNED + 1)]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = payment_habits(terms, daily.where(F.col("paid_date") < lit_date(run_date)), earlier, policy)
    learned = vectors.transform(learned.withColumn("label", F.col("missed").cast("double")))
    asked = payment_habits(terms, daily, [run_date], policy)
    if learned.isEmpty():
        return asked.select("customer_id", (1 - F.col("paid_share")).alias("miss_probability"), "missed")
    model = LogisticRegression(regParam=1e-4).fit(learned)
    return model.transform(vectors.transform(asked)).select(
        "customer_id", vector_to_array("probability")[1].alias("miss_probability"), "missed")
