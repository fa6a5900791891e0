"""Exact money arithmetic as Spark Column expressions.

Money is ``decimal(18,2)``. Division never goes through floating point: the
coverage tolerance of 1e-7 months is applied in integer arithmetic, and
proration multiplies before it divides and rounds half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasebill.policy import DEFAULT_POLICY, Policy
from leasebill.schemas import MONEY, WIDE_MONEY


def money(c: Column) -> Column:
    """Cast to ``decimal(18,2)``; sums widen the scale-2 type and come back here."""
    return c.cast(MONEY)


def wide_money(c: Column) -> Column:
    return c.cast(WIDE_MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def months_covered(paid: Column, first_amount: Column, instalment: Column,
                   policy: Policy = DEFAULT_POLICY) -> Column:
    """Whole billing months covered by a cumulative total ``paid``.

    0 when ``paid`` is below the first (prorated) month's amount, with no
    tolerance; otherwise 1 plus floor((paid - first) / instalment + 1e-7),
    evaluated exactly as ((paid - first) * 10^7 + instalment) div
    (instalment * 10^7). Null when the instalment is 0 and the first month is
    paid. A null ``paid`` counts as 0.
    """
    k = policy.coverage_epsilon_inverse
    p = F.coalesce(paid, zero_money())
    numerator = (p - first_amount) * F.lit(k) + instalment
    denominator = F.nullif(instalment * F.lit(k), F.lit(0))
    quotient = _integral_divide(numerator, denominator)
    return (F.when(p < first_amount, F.lit(0))
            .otherwise(F.lit(1) + quotient)).cast("int")


def _integral_divide(a: Column, b: Column) -> Column:
    """``a div b`` (integer division of decimals, null when b is null)."""
    return F.call_function("div", a, b)


def prorated_amount(billable_days: Column, month_days: Column, instalment: Column) -> Column:
    """Charge of a month: the instalment, or days x instalment / month days to
    cents (half up) when only part of the month is billable."""
    partial = F.round(billable_days.cast("decimal(10,0)") * instalment / month_days.cast("decimal(10,0)"), 2)
    return money(F.when((billable_days < month_days) & (billable_days > 0), partial)
                 .otherwise(instalment))


def charges_through(months_billed: Column, first_amount: Column, instalment: Column) -> Column:
    """Sum of the charges of the first ``months_billed`` billable months at a
    flat instalment: the prorated first month, then full instalments."""
    return F.when(months_billed <= 0, zero_money()).otherwise(
        wide_money(first_amount + (months_billed - F.lit(1)).cast("decimal(10,0)") * instalment))
