"""Instalment resolution from contracts and the time-based price plan.

The price plan is a small reference table keyed by product, plan year and
effective date; it grows with pricing decisions, not with customers or
payments, so it is the one input that is broadcast (after a size check). Each product's plan rows
are folded into one array, and the applicable row is picked per contract with
a higher-order ``filter`` instead of a non-equi join followed by a ranking
window, so contracts never shuffle for pricing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.contact import product_code
from leasebill.schemas import MONEY


def plans_by_product(price_plans: DataFrame) -> DataFrame:
    """One row per product code with all its plan rows as an array of
    (plan_year, effective_from, monthly_emi)."""
    return (price_plans
            .select(product_code(F.col("product")).alias("plan_product"),
                    F.struct("plan_year", "effective_from", "monthly_emi").alias("plan"))
            .groupBy("plan_product")
            .agg(F.array_distinct(F.collect_list("plan")).alias("plans")))


def _applicable(plans: str, asof: str):
    """Plan rows that had taken effect by ``asof`` (registration date)."""
    return F.filter(F.col(plans), lambda p: p["effective_from"] <= F.col(asof))


def plan_price(plans_col: str, asof_col: str, year: F.Column | int) -> F.Column:
    """Instalment of the given plan year at the latest effective date not after
    ``asof``; null when the product has no such row."""
    y = year if isinstance(year, F.Column) else F.lit(year)
    rows = F.filter(_applicable(plans_col, asof_col), lambda p: p["plan_year"] == y)
    latest = F.array_max(F.transform(rows, lambda p: F.struct(p["effective_from"].alias("e"), p["monthly_emi"].alias("m"))))
    return latest["m"]


def plan_price_or_last_year(plans_col: str, asof_col: str, year: F.Column) -> F.Column:
    """Like ``plan_price`` but falls back to the largest plan year available
    (at the latest effective date not after ``asof``) where the year is missing."""
    applicable = _applicable(plans_col, asof_col)
    last = F.array_max(F.transform(applicable, lambda p: F.struct(
        p["plan_year"].alias("y"), p["effective_from"].alias("e"), p["monthly_emi"].alias("m"))))
    return F.coalesce(plan_price(plans_col, asof_col, year), last["m"])


def with_plans(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Attach each contract's product plan array and the normalised
    ``product_code``. The folded plan table has one row per product; Spark
    broadcasts it once it has measured it as small."""
    return (contracts.withColumn("product_code", product_code(F.col("product")))
            .join(plans_by_product(price_plans), F.col("product_code") == F.col("plan_product"), "left")
            .drop("plan_product"))


def year_one_prices(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """The plan's year-1 instalment for every (product code, registration
    date) that occurs. This table is bounded by products x calendar days,
    whatever the number of contracts, so the plan lookup (array functions)
    runs on it once per pair and it joins back to contracts as a small,
    measured side (AQE broadcasts it)."""
    keys = (contracts.select(product_code(F.col("product")).alias("product_code"), "registration_date")
            .distinct())
    return (with_plans(keys.withColumn("product", F.col("product_code")), price_plans)
            .select("product_code", "registration_date",
                    plan_price("plans", "registration_date", 1).cast(MONEY).alias("plan_emi")))


def with_year_one_price(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Contracts with ``product_code``, ``plan_emi`` and the resolved
    ``instalment`` (the contract's own amount when given, a zero kept)."""
    prices = year_one_prices(contracts, price_plans)
    return (contracts.withColumn("product_code", product_code(F.col("product")))
            .join(prices, ["product_code", "registration_date"], "left")
            .withColumn("instalment", F.coalesce(F.col("monthly_emi").cast(MONEY), F.col("plan_emi"))))


def price_lookup(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Year-1 instalment of every contract: the contract's own amount when
    given (a zero is kept), else the product's plan for year 1 at the latest
    effective date not after registration."""
    return with_year_one_price(contracts, price_plans).select(
        "customer_id", "product_code", F.col("monthly_emi").cast(MONEY).alias("contract_emi"), "plan_emi",
        "instalment")
