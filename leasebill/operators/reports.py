"""Portfolio, collections and customer-care reports built on the billing core."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.functions.contact import county_name
from leasebill.functions.dates import lit_date, month_start, months_from, seconds_between
from leasebill.functions.money import money, wide_money, zero_money
from leasebill.operators.calendar import months_billed_at
from leasebill.operators.pricing import plan_price_or_last_year
from leasebill.operators.prefix import chunked_running_totals
from leasebill.schemas import MONEY


def month_grid(spark, first: dt.date, last: dt.date, name: str = "month_start") -> DataFrame:
    """One row per month start from ``first`` to ``last`` (a schedule)."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(last),
                                                      F.expr("INTERVAL 1 MONTH"))).alias(name))


def portfolio_at_risk(snapshot_with_missed: DataFrame, run_date: dt.date) -> DataFrame:
    """Active contracts and those more than 30, 60 and 90 days past their
    first missed month, with balances, per product and county."""
    active = snapshot_with_missed.where((F.col("first_billable_month_start") <= lit_date(run_date))
                                        & (F.col("paid") < F.col("unlock_price")))
    owed = wide_money(F.col("unlock_price") - F.col("paid"))
    overdue = F.coalesce(F.col("days_overdue"), F.lit(0))
    return (active.groupBy("product", county_name(F.col("county")).alias("county"))
            .agg(F.count(F.lit(1)).alias("active_contracts"),
                 F.count(F.when(overdue > 30, True)).alias("par30"),
                 F.count(F.when(overdue > 60, True)).alias("par60"),
                 F.count(F.when(overdue > 90, True)).alias("par90"),
                 wide_money(F.coalesce(F.sum(F.when(overdue > 30, owed)), zero_money())).alias("par30_balance"),
                 wide_money(F.sum(owed)).alias("active_balance")))


def collection_rate(spark, calendar: DataFrame, daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Billed against collected per calendar month. Both sides aggregate to
    one row per month before they meet."""
    billed = (calendar.groupBy(F.col("billing_month_start").alias("month_start"))
              .agg(wide_money(F.sum("charge")).alias("billed"),
                   F.count(F.when(F.col("charge") > 0, True)).alias("billed_contracts")))
    collected = (daily.groupBy(month_start(F.col("paid_date")).alias("month_start"))
                 .agg(wide_money(F.sum("day_amount")).alias("collected")))
    zero = F.lit(0).cast("decimal(20,2)")
    return (month_grid(spark, first, last)
            .join(billed, "month_start", "left").join(collected, "month_start", "left")
            .select("month_start", F.coalesce("billed", zero).alias("billed"),
                    F.coalesce("collected", zero).alias("collected"),
                    F.coalesce("billed_contracts", F.lit(0).cast("long")).alias("billed_contracts"))
            .withColumn("rate", F.when(F.col("billed") != 0,
                                       F.col("collected").cast("double") / F.col("billed").cast("double"))))


def daily_collections(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy(F.col("paid_at").cast("date").alias("paid_date"), "channel")
            .agg(F.count(F.lit(1)).alias("payments"), wide_money(F.sum("amount")).alias("amount"),
                 F.countDistinct("customer_id").alias("payers")))


def cohort_repayment(spark, terms: DataFrame, daily: DataFrame, last_month: dt.date) -> DataFrame:
    """Share of the unlock price each registration cohort has paid by the
    end of each month since registration."""
    members = terms.select("customer_id", F.trunc("registration_date", "month").alias("cohort_month"))
    cohorts = (terms.groupBy(F.trunc("registration_date", "month").alias("cohort_month"))
               .agg(F.count(F.lit(1)).alias("contracts"), wide_money(F.sum("unlock_price")).alias("unlock_total")))
    grid = (cohorts.where(F.col("cohort_month") <= lit_date(last_month))
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), months_from(lit_date(last_month),
                                                                                   F.col("cohort_month"))))))
    paid = (daily.join(members, "customer_id")
            .withColumn("months_since", F.greatest(F.lit(0), months_from(F.col("paid_date"), F.col("cohort_month"))))
            .groupBy("cohort_month", "months_since").agg(F.sum("day_amount").alias("_m")))
    w = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(paid, ["cohort_month", "months_since"], "left")
            .withColumn("paid", wide_money(F.coalesce(F.sum("_m").over(w), F.lit(0))))
            .select("cohort_month", "months_since", "contracts", "paid", "unlock_total",
                    F.when(F.col("unlock_total") != 0, F.col("paid").cast("double") / F.col("unlock_total").cast("double"))
                    .alias("share_paid")))


def customer_statement(calendar: DataFrame, ledger: DataFrame, last_month: dt.date) -> DataFrame:
    """Chronological charges and payments per customer with a running
    balance (charges minus payments), chunked by day so that no customer's
    history lands in a single task."""
    charges = (calendar.where((F.col("billing_month_start") <= lit_date(last_month)) & (F.col("charge") > 0))
               .select("customer_id", F.col("billing_month_start").cast("timestamp_ntz").alias("entry_at"),
                       F.lit("CHARGE").alias("entry_type"), F.date_format("billing_month_start", "yyyy-MM").alias("reference"),
                       F.col("charge").alias("amount"), F.lit(0).alias("_type_order"),
                       F.lit(None).cast("long").alias("payment_id"), F.col("charge").alias("_signed")))
    pays = ledger.select("customer_id", F.col("paid_at").alias("entry_at"), F.lit("PAYMENT").alias("entry_type"),
                         F.col("receipt_code").alias("reference"), "amount", F.lit(1).alias("_type_order"),
                         "payment_id", (-F.col("amount")).alias("_signed"))
    entries = charges.unionByName(pays).withColumn("_day", F.col("entry_at").cast("date"))
    out = chunked_running_totals(entries, "customer_id", "_day", ["entry_at", "_type_order", "payment_id"],
                                 "_signed", "balance", "seq")
    return out.select("customer_id", "seq", "entry_at", "entry_type", "reference", "amount",
                      wide_money(F.col("balance")).alias("balance"))


def payment_allocation(terms: DataFrame, ledger: DataFrame, through: dt.date) -> DataFrame:
    """Allocate each payment to the months it pays, oldest charge first.

    Charges through ``through`` are laid end to end: month k (1-based) spans
    (C(k-1), C(k)] with C(k) = first amount + (k - 1) x instalment. A payment
    spanning (a, b] of the customer's payment line overlaps a contiguous run
    of months, found in closed form, so each payment emits exactly its
    allocation rows; money past the last charge is one row with no month."""
    t = terms.select("customer_id", "first_billable_month_start", "first_billable_amount", "monthly_emi",
                     months_billed_at(lit_date(through), F.col("first_billable_month_start")).alias("_k_max"))
    pays = (ledger.select("customer_id", "payment_id", "paid_at", "amount")
            .withColumn("_day", F.col("paid_at").cast("date")))
    lined = chunked_running_totals(pays, "customer_id", "_day", ["paid_at", "payment_id"], "amount", "_b")
    # Back to the precision of money: a wider total would cost the division below its decimals.
    lined = lined.withColumn("_b", F.col("_b").cast(MONEY))
    j = lined.join(t, "customer_id").withColumn("_a", F.col("_b") - F.col("amount"))
    fa, e, kmax = F.col("first_billable_amount"), F.col("monthly_emi"), F.col("_k_max")

    def cum(k):
        return F.when(k <= 0, F.lit(0)).otherwise(fa + (k - F.lit(1)).cast("decimal(10,0)") * e)

    total_charges = cum(kmax)

    def month_of(x):
        """Month index whose interval (C(k-1), C(k)] contains money point x > 0."""
        return F.when(x <= fa, F.lit(1)).otherwise(
            F.lit(1) + F.ceil((x - fa) / F.when(e > 0, e)).cast("int"))

    lo = month_of(F.col("_a") + F.lit(0.01).cast(MONEY))
    hi = F.least(month_of(F.col("_b")), kmax)
    covered = F.when((F.col("_a") < total_charges) & (total_charges > 0), F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    months = (j.withColumn("_k", F.explode_outer(covered)))
    in_month = (months.where(F.col("_k").isNotNull())
                .withColumn("allocated", money(F.least(F.col("_b"), cum(F.col("_k")))
                                               - F.greatest(F.col("_a"), cum(F.col("_k") - F.lit(1)))))
                .withColumn("billing_month_start", F.add_months("first_billable_month_start", F.col("_k") - F.lit(1)))
                .where(F.col("allocated") > 0))
    beyond = (j.where(F.col("_b") > total_charges)
              .withColumn("allocated", money(F.col("_b") - F.greatest(F.col("_a"), total_charges)))
              .withColumn("billing_month_start", F.lit(None).cast("date")))
    cols = ["customer_id", "payment_id", "billing_month_start", "allocated"]
    return in_month.select(*cols).unionByName(beyond.select(*cols))


def merge_intervals(windows: DataFrame) -> DataFrame:
    """Union of each customer's [start, end] day intervals as disjoint runs.

    Intervals sharing a start day are first reduced to the longest one (a
    map-side combined aggregation), so a customer with thousands of payment
    windows that all start on the same day (an unlocked system) reaches the
    ordered window as a handful of rows."""
    windows = windows.groupBy("customer_id", "start").agg(F.max("end").alias("end"))
    w = Window.partitionBy("customer_id").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = (windows.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy("customer_id", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def lit_days_by_month(contracts: DataFrame, windows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct entitled days per customer and month in [first, last]."""
    range_end = F.last_day(lit_date(last))
    clipped = (windows.where((F.col("start") <= range_end) & (F.col("end") >= lit_date(first)))
               .withColumn("start", F.greatest("start", lit_date(first)))
               .withColumn("end", F.least("end", range_end)))
    runs = merge_intervals(clipped)
    per_month = (runs.withColumn("month_start", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"),
                                                                    F.expr("INTERVAL 1 MONTH"))))
                 .withColumn("_d", F.datediff(F.least("end", F.last_day("month_start")),
                                              F.greatest("start", "month_start")) + 1)
                 .groupBy("customer_id", "month_start").agg(F.sum("_d").cast("int").alias("lit_days")))
    grid = contracts.select("customer_id", F.explode(F.sequence(lit_date(first), lit_date(last),
                                                                F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return (grid.join(per_month, ["customer_id", "month_start"], "left")
            .select("customer_id", "month_start", F.coalesce("lit_days", F.lit(0)).alias("lit_days")))


def days_late_by_month(coverage: DataFrame, last_month: dt.date) -> DataFrame:
    """For each month a customer's money covered, when that money arrived:
    the months newly covered by a payment hour are (before, after]."""
    cap = months_from(lit_date(last_month), F.col("first_billable_month_start")) + F.lit(1)
    lo = F.col("months_covered_before") + F.lit(1)
    hi = F.least(F.col("months_covered_after"), cap)
    rows = (coverage.where(F.col("months_covered_after").isNotNull() & (hi >= lo))
            .withColumn("_k", F.explode(F.sequence(lo, hi))))
    start = F.add_months("first_billable_month_start", F.col("_k") - F.lit(1))
    return rows.select("customer_id", start.alias("covered_month_start"),
                       F.col("last_payment_date").alias("covered_at"),
                       F.datediff(F.col("last_payment_date").cast("date"), start).alias("days_late"))


def top_by(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows per group. Catalyst turns the ranked filter into a
    partial per-task limit before the shuffle (WindowGroupLimit), so a
    large group ships at most ``n`` rows per task."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def remaining_term(snapshot: DataFrame, run_date: dt.date) -> DataFrame:
    rem = money(F.col("unlock_price") - F.col("paid"))
    n = F.when(F.col("monthly_emi") != 0, F.ceil(F.col("remaining") / F.col("monthly_emi")).cast("int"))
    return (snapshot.where(F.col("paid") < F.col("unlock_price"))
            .withColumn("remaining", rem)
            .withColumn("instalments_left", n)
            .withColumn("projected_unlock_month", F.add_months(lit_date(run_date), F.col("instalments_left") - 1))
            .select("customer_id", "paid", "remaining", "instalments_left", "projected_unlock_month"))


def payment_amount_quantiles(ledger: DataFrame, contracts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of payment amounts per product and month
    (a mergeable sketch, combined map-side)."""
    j = ledger.join(contracts.select("customer_id", "product"), "customer_id")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (j.groupBy("product", month_start(F.col("paid_at")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
            .select("product", "month_start", "payments", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_payers_approx(ledger: DataFrame, contracts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payers per month and county. Payments are first
    reduced to one row per customer and month, so a heavy payer reaches the
    contract join as one row per month."""
    per = (ledger.groupBy("customer_id", month_start(F.col("paid_at")).alias("month_start"))
           .agg(F.count(F.lit(1)).alias("_n")))
    j = per.join(contracts.select("customer_id", county_name(F.col("county")).alias("county")), "customer_id")
    return (j.groupBy("month_start", "county")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("payers_estimate"),
                 F.sum("_n").cast("long").alias("payments")))


def ingestion_lag_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = (payments.where(F.col("paid_at").isNotNull() & F.col("ingested_at").isNotNull())
            .dropDuplicates(["payment_id"])
            .select("channel", month_start(F.col("paid_at")).alias("month_start"),
                    seconds_between(F.col("paid_at"), F.col("ingested_at")).alias("lag")))
    return (rows.groupBy("channel", "month_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"),
                 F.max("lag").alias("max_lag"))
            .select("channel", "month_start", "rows", F.col("_q")[0].cast("long").alias("lag_p50"),
                    F.col("_q")[1].cast("long").alias("lag_p99"), "max_lag"))


def plan_year(month: F.Column, first_start: F.Column) -> F.Column:
    """1-based plan year of a billed month, counted from the first billable
    month; null before it."""
    d = months_from(month, first_start)
    return F.when(d >= 0, F.floor(d / 12).cast("int") + 1)


def multi_year_price(year: F.Column) -> F.Column:
    """Instalment of a plan year: year 1 is the contract's instalment, later
    years come from the product's plan (falling back to its last year), and
    a product with no plan keeps the year-1 amount."""
    later = plan_price_or_last_year("plans", "registration_date", year)
    return F.when(year == 1, F.col("monthly_emi")).otherwise(F.coalesce(later, F.col("monthly_emi")))


def multi_year_charges(calendar_with_plans: DataFrame) -> DataFrame:
    m = F.col("billing_month_start")
    y = plan_year(m, F.col("first_billable_month_start"))
    price = money(multi_year_price(y))
    charge = money(F.when(~F.col("is_billable"), F.lit(0))
                   .when(m == F.col("first_billable_month_start"), F.col("first_billable_amount"))
                   .otherwise(price))
    return calendar_with_plans.select("customer_id", "billing_month_start", y.alias("plan_year"),
                                      F.when(y.isNotNull(), price).alias("monthly_price"), charge.alias("charge"))


def multi_year_dues(terms_with_plans_paid: DataFrame, run_date: dt.date, horizon: int = 120) -> DataFrame:
    """Months covered and dues when the instalment changes by plan year:
    coverage is the longest prefix of charges (in month order, extended past
    the run date) whose sum the total paid reaches, capped at months billed +
    ``horizon`` so that zero charges end.

    Charges are walked a plan year at a time (at most cap / 12 steps of an
    ``aggregate`` over the contract's year prices): a year the remaining money
    pays in full is taken whole, and the first year it does not is split in
    closed form."""
    mb = months_billed_at(lit_date(run_date), F.col("first_billable_month_start")).cast("int")
    cap = mb + F.lit(horizon)
    n_years = F.floor((cap - 1) / 12).cast("int") + 1
    years = F.transform(F.sequence(F.lit(1), n_years),
                        lambda yy: F.struct(yy.alias("y"), money(multi_year_price(yy)).alias("p")))
    fa, e, paid = F.col("first_billable_amount"), F.col("monthly_emi"), F.col("paid")
    wide = "decimal(20,2)"
    init = F.struct(F.lit(0).cast(wide).alias("s"), F.lit(0).alias("k"), F.lit(False).alias("stop"))

    def step(acc, b):
        y, p = b["y"], b["p"]
        length = F.least(F.lit(12), cap - (y - 1) * 12)
        first_year = y == 1
        total = F.when(first_year, fa + (length - 1).cast("decimal(10,0)") * e).otherwise(
            length.cast("decimal(10,0)") * p).cast(wide)
        rem = paid - acc["s"]
        whole = ~acc["stop"] & (rem >= total)
        k_first = F.when(rem < fa, F.lit(0)).when(e <= 0, length).otherwise(
            F.least(length, (F.floor((rem - fa) / e) + 1).cast("int")))
        k_later = F.when(p <= 0, length).otherwise(F.least(length, F.floor(rem / p).cast("int")))
        k_part = F.when(first_year, k_first).otherwise(k_later)
        s_part = F.when(first_year, F.when(k_part == 0, F.lit(0)).otherwise(
            fa + (k_part - 1).cast("decimal(10,0)") * e)).otherwise(k_part.cast("decimal(10,0)") * p).cast(wide)
        return F.struct(
            F.when(acc["stop"], acc["s"]).when(whole, acc["s"] + total).otherwise(acc["s"] + s_part).cast(wide).alias("s"),
            F.when(acc["stop"], acc["k"]).when(whole, acc["k"] + length).otherwise(acc["k"] + k_part).alias("k"),
            (acc["stop"] | ~whole).alias("stop"))

    acc = F.aggregate(years, init, step)
    return (terms_with_plans_paid
            .withColumn("months_billed", mb)
            .withColumn("_acc", acc)
            .select("customer_id", "paid", "months_billed", F.col("_acc.k").alias("months_covered"),
                    F.greatest(F.lit(0), F.col("months_billed") - F.col("_acc.k")).cast("int").alias("outstanding_dues"),
                    money(paid - F.col("_acc.s")).alias("credit")))
