"""Declared schemas of the raw tables. Sources never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WIDE_MONEY = T.DecimalType(20, 2)

CONTRACTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("monthly_emi", MONEY),
    T.StructField("unlock_price", MONEY),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("receipt_code", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_ref", T.StringType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DEVICES = T.StructType([
    T.StructField("device_serial", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("removed_at", T.TimestampNTZType()),
    T.StructField("firmware", T.StringType()),
])

DEVICE_ACKS = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("device_serial", T.StringType()),
    T.StructField("activation_reason", T.StringType()),
    T.StructField("light_start_date", T.DateType()),
    T.StructField("light_end_date", T.DateType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

MESSAGE_LOG = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("send_date", T.DateType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("body", T.StringType()),
])

PRICE_PLANS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("plan_year", T.IntegerType()),
    T.StructField("monthly_emi", MONEY),
    T.StructField("effective_from", T.DateType()),
])

ACTIVATION_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("payment_hour", T.TimestampNTZType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

RAW_TABLES = {
    "contracts": CONTRACTS,
    "payments": PAYMENTS,
    "devices": DEVICES,
    "device_acks": DEVICE_ACKS,
    "message_log": MESSAGE_LOG,
    "price_plans": PRICE_PLANS,
    "activation_calls": ACTIVATION_CALLS,
}

OUTBOX = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("send_date", T.DateType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("amount_due", MONEY),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("payment_link", T.StringType()),
])

INSTRUCTIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("activation_reason", T.StringType()),
    T.StructField("trigger_at", T.TimestampNTZType()),
    T.StructField("light_start_date", T.DateType()),
    T.StructField("light_end_date", T.DateType()),
    T.StructField("device_serial", T.StringType()),
    T.StructField("instruction_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def struct(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_HOUR = {"customer_id": T.LongType(), "payment_hour": T.TimestampNTZType()}
# What one batch of payments adds to a customer's hour: whole hours and microseconds since 1970, and cents.
ADDED = struct(customer_id=T.LongType(), hour=T.LongType(), cents=T.LongType(), last_paid=T.LongType())
RUNNING_TOTALS = struct(**_HOUR, last_payment_date=T.TimestampNTZType(), cumulative_paid_before=MONEY,
                        cumulative_paid_so_far=MONEY)
LIGHT_WINDOWS = struct(**_HOUR, light_start_date=T.DateType(), light_end_date=T.DateType(), days_of_light=T.IntegerType(),
                       activates=T.BooleanType())
COLLECTIONS = struct(window_start=T.TimestampNTZType(), channel=T.StringType(), payments=T.LongType(), amount=MONEY,
                     payers=T.LongType())
PAID_TOTALS = struct(customer_id=T.LongType(), paid=MONEY)
EXPORTS = struct(run_date=T.DateType(), number=T.LongType(), name=T.StringType())
LOADS = struct(load=T.LongType(), part=T.IntegerType(), folder=T.StringType())
