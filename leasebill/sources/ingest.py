"""Validation of contracts and payments, with quarantine.

A contract is usable when it has a registration date, an unlock price and an
instalment (its own or the price plan's). A payment is valid when it belongs
to a usable contract and has a positive amount and a payment time; copies of a
``payment_id`` (re-deliveries by the collection feed) count once.

The null-customer rows are split off before the contract lookup, so that the
join never funnels every unmatched row into a single task; the lookup itself
is a semi/outer join that AQE broadcasts when the contract keys are small and
splits when one customer's rows are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.functions.contact import product_code
from leasebill.operators.pricing import with_year_one_price

CONTRACT_COLUMNS = ["customer_id", "account_number", "owner_name", "phone_number", "email",
                    "product", "registration_date", "monthly_emi", "unlock_price",
                    "emi_source", "zero_instalment"]
PAYMENT_COLUMNS = ["payment_id", "receipt_code", "customer_id", "account_ref", "paid_at",
                   "amount", "channel", "ingested_at"]


def classify_contracts(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Every contract with its resolved instalment and a quarantine reason
    (null when usable)."""
    priced = with_year_one_price(contracts, price_plans).drop("product_code")
    return (priced
            .withColumn("quarantine_reason",
                        F.when(F.col("registration_date").isNull() | F.col("unlock_price").isNull(),
                               F.lit("MISSING_FIELD"))
                        .when(F.col("instalment").isNull(), F.lit("NO_INSTALMENT"))))


def usable_contracts(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """The contract table as billing uses it: product trimmed and upper-cased,
    ``monthly_emi`` the resolved instalment, contact fields exactly as stored."""
    c = classify_contracts(contracts, price_plans).where(F.col("quarantine_reason").isNull())
    return c.select(
        "customer_id", "account_number", "owner_name", "phone_number", "email",
        product_code(F.col("product")).alias("product"), "registration_date",
        F.col("instalment").alias("monthly_emi"), "unlock_price",
        F.when(F.col("monthly_emi").isNotNull(), F.lit("CONTRACT")).otherwise(F.lit("PRICE_PLAN")).alias("emi_source"),
        (F.col("instalment") == 0).alias("zero_instalment"),
        "county")


def contract_quarantine(contracts: DataFrame, price_plans: DataFrame) -> DataFrame:
    return (classify_contracts(contracts, price_plans).where(F.col("quarantine_reason").isNotNull())
            .select("customer_id", "account_number", F.col("quarantine_reason").alias("reason")))


def row_is_valid(payments: DataFrame) -> F.Column:
    """Checks a single payment row can make without the contract table."""
    return (F.col("customer_id").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") > 0)
            & F.col("paid_at").isNotNull())


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``; copies are identical, so any one is kept.
    Hash-aggregated with a map-side partial step, on a key with no skew."""
    return payments.dropDuplicates(["payment_id"])


def valid_payments(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """The ledger: one row per valid payment_id, input columns unchanged."""
    rows = distinct_payments(payments.where(row_is_valid(payments)))
    return rows.join(contract_ids.select("customer_id"), "customer_id", "left_semi").select(*PAYMENT_COLUMNS)


def payment_quarantine(payments: DataFrame, contract_ids: DataFrame) -> DataFrame:
    """Each invalid payment_id once, with its first failing reason."""
    rows = distinct_payments(payments)
    known = contract_ids.select("customer_id", F.lit(True).alias("_known"))
    keyed = rows.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left")
    unkeyed = rows.where(F.col("customer_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    both = keyed.unionByName(unkeyed)
    reason = (F.when(F.col("customer_id").isNull(), F.lit("NULL_CUSTOMER"))
              .when(F.col("_known").isNull(), F.lit("UNKNOWN_CUSTOMER"))
              .when(F.col("amount").isNull(), F.lit("NULL_AMOUNT"))
              .when(F.col("amount") <= 0, F.lit("NON_POSITIVE_AMOUNT"))
              .when(F.col("paid_at").isNull(), F.lit("NULL_PAID_AT")))
    return (both.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*PAYMENT_COLUMNS, "reason"))


def unmatched_payments(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Payments whose customer is missing or unknown, with the contract their
    typed account reference names, if any."""
    rows = distinct_payments(payments)
    keyed = (rows.where(F.col("customer_id").isNotNull())
             .join(contracts.select("customer_id"), "customer_id", "left_anti")
             .withColumn("reason", F.lit("UNKNOWN_CUSTOMER")))
    unkeyed = rows.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("NULL_CUSTOMER"))
    unmatched = keyed.unionByName(unkeyed)
    accounts = contracts.select(F.upper(F.trim("account_number")).alias("_acct"),
                                F.col("customer_id").alias("suggested_customer_id"))
    return (unmatched.withColumn("_acct", F.upper(F.trim("account_ref")))
            .join(accounts, "_acct", "left")
            .select("payment_id", "receipt_code", "customer_id", "account_ref", "paid_at", "amount",
                    "reason", "suggested_customer_id"))


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments delivered more than once, with the number of copies."""
    return (payments.groupBy("payment_id")
            .agg(F.first("customer_id").alias("customer_id"), F.count(F.lit(1)).cast("int").alias("copies"),
                 F.first("amount").alias("amount"), F.min("ingested_at").alias("first_ingested_at"))
            .where(F.col("copies") > 1))
