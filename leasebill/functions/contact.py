"""Normalisation of phone numbers and e-mail addresses for the gateways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country calling code of the service area, written without the '+'.
COUNTRY_CODE = "999"


def phone_e164(raw: Column) -> Column:
    """International form '+999' followed by 9 digits, or null when the number
    cannot be read. Accepts '+999…', '999…', '07…' and '7…', with spaces and
    dashes anywhere."""
    digits = F.regexp_replace(F.regexp_replace(raw, r"[\s\-]", ""), r"^\+", "")
    return (F.when(digits.rlike(rf"^{COUNTRY_CODE}[0-9]{{9}}$"), F.concat(F.lit("+"), digits))
            .when(digits.rlike(r"^0[0-9]{9}$"), F.concat(F.lit("+" + COUNTRY_CODE), F.substring(digits, 2, 9)))
            .when(digits.rlike(r"^7[0-9]{8}$"), F.concat(F.lit("+" + COUNTRY_CODE), digits)))


def email_clean(raw: Column) -> Column:
    """Trimmed, lower-cased address with exactly one '@' and a '.' after it;
    null otherwise."""
    e = F.lower(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    return F.when(e.rlike(r"^[^@]*@[^@]*\.[^@]*$"), e)


def product_code(raw: Column) -> Column:
    """Product code as priced: surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(raw))


def county_name(raw: Column) -> Column:
    """County for reports: trimmed, with null or empty as 'UNKNOWN'."""
    t = F.trim(raw)
    return F.when(t.isNull() | (t == ""), F.lit("UNKNOWN")).otherwise(t)
