"""Business constants of the lease-to-own billing rules, in one frozen object.

Every operator takes a ``Policy`` so that a product team can change a rule (for
example the length of the free period) without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    # Days of free light that follow registration; registration is day 0 and
    # registration + free_days is the last free day.
    free_days: int = 30
    # A month with this many billable days or fewer is not billed at all; a
    # free period ending 1 to this many days before month end is "rolled".
    max_unbilled_tail: int = 6
    # Payment grace lights the 1st to the 5th; monthly grace fires on the 5th.
    grace_days: int = 5
    # Coverage tolerance added before flooring months covered.
    coverage_epsilon_inverse: int = 10_000_000
    # Dues (in months) that exclude a customer from grace, and that put them
    # into recovery.
    exclusion_dues: int = 2
    recovery_dues: int = 3
    # Overdue notices: (days counted from the first missed month's 1st as day 1,
    # message type, minimum dues).
    dunning_rules: tuple = (
        (3, "OVERDUE_DAY_3", 0),
        (5, "RESTRICTION_DAY_5", 0),
        (35, "OVERDUE_DAY_35", 0),
        (60, "FINAL_NOTICE_DAY_60", 2),
        (90, "RECOVERY_DAY_90", 3),
    )
    # Lifecycle milestones: (days since registration, message type, condition).
    # Conditions: ALWAYS, NO_DUES, HALF_PAID, FULLY_PAID.
    milestone_rules: tuple = (
        (1, "WELCOME", "ALWAYS"),
        (90, "STABILITY_DAY_90", "NO_DUES"),
        (365, "ANNIVERSARY_DAY_365", "NO_DUES"),
        (900, "HALFWAY_DAY_900", "HALF_PAID"),
        (1825, "OWNERSHIP_DAY_1825", "FULLY_PAID"),
    )
    # Bill statements: (message type, channel, day of the month before the
    # billed month on which it is sent, or 0 for the billed month's 1st).
    statement_rules: tuple = (
        ("INVOICE", "EMAIL", 25),
        ("PAYMENT_REMINDER", "SMS", 28),
        ("DUE_DATE_REMINDER", "SMS", 0),
    )
    payment_link_prefix: str = "https://pay.example.invalid/"
    # Payments arriving more than this many seconds after they were made are
    # counted as late in ingestion reports.
    late_arrival_seconds: int = 3600
    # Default run date of the scheduled jobs; reruns pass their own.
    run_date: dt.date = field(default=dt.date(2026, 7, 1))


DEFAULT_POLICY = Policy()
