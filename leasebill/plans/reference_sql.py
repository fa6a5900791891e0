"""Reference SQL of the jobs, for DuckDB over the raw tables registered as
views under their own names (contracts, payments, devices, device_acks,
message_log, price_plans).

These restate each job's definition as directly as SQL allows: brute-force
date replays, correlated price lookups and money in integer cents. They are
test oracles, written independently of the Spark plans they check.
"""

from __future__ import annotations


def covered(p: str, f: str, e: str) -> str:
    """Months covered by cumulative cents ``p`` (first month ``f``, instalment ``e``)."""
    return (f"(CASE WHEN {p} < {f} THEN 0 WHEN {e} = 0 THEN NULL "
            f"ELSE 1 + (({p} - {f}) * 10000000 + {e}) // ({e} * 10000000) END)")


def money(c: str) -> str:
    """Integer cents as DECIMAL(18,2)."""
    return f"CAST(CAST({c} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


def add_months(d: str, n: str) -> str:
    return f"CAST({d} + to_months(CAST({n} AS INTEGER)) AS DATE)"


BASE = f"""
WITH plan AS (
  SELECT upper(trim(product)) AS product_code, plan_year, effective_from, monthly_emi FROM price_plans
),
priced AS (
  SELECT c.*, upper(trim(c.product)) AS product_code,
         (SELECT p.monthly_emi FROM plan p
           WHERE p.product_code = upper(trim(c.product)) AND p.plan_year = 1
             AND p.effective_from <= c.registration_date
           ORDER BY p.effective_from DESC LIMIT 1) AS plan_emi
  FROM contracts c
),
usable AS (
  SELECT customer_id, account_number, owner_name, phone_number, email, county, product_code AS product,
         registration_date, coalesce(monthly_emi, plan_emi) AS monthly_emi, unlock_price,
         monthly_emi IS NOT NULL AS has_contract_emi
  FROM priced
  WHERE registration_date IS NOT NULL AND unlock_price IS NOT NULL AND coalesce(monthly_emi, plan_emi) IS NOT NULL
),
t0 AS (
  SELECT *, CAST(registration_date + 30 AS DATE) AS free_days_end,
         CAST(round(monthly_emi * 100) AS HUGEINT) AS e_c, CAST(round(unlock_price * 100) AS HUGEINT) AS u_c
  FROM usable
),
t1 AS (SELECT *, CAST(last_day(free_days_end) - free_days_end AS INTEGER) AS tail_days FROM t0),
t2 AS (
  SELECT *, CASE WHEN tail_days > 6 THEN CAST(date_trunc('month', free_days_end) AS DATE)
                 ELSE {add_months("date_trunc('month', free_days_end)", "1")} END AS fbm
  FROM t1
),
t3 AS (
  SELECT *, CAST(day(last_day(fbm)) AS INTEGER) AS fbm_days,
         CAST(CASE WHEN tail_days > 6 THEN tail_days ELSE day(last_day(fbm)) END AS INTEGER) AS fb_days
  FROM t2
),
terms AS (
  SELECT *, CASE WHEN fb_days < fbm_days AND fb_days > 0
                 THEN (fb_days * e_c * 2 + fbm_days) // (2 * fbm_days) ELSE e_c END AS f_c
  FROM t3
),
dp AS (SELECT DISTINCT * FROM payments),
valid AS (
  SELECT d.*, CAST(round(d.amount * 100) AS HUGEINT) AS a_c FROM dp d
  WHERE d.customer_id IS NOT NULL AND d.amount IS NOT NULL AND d.amount > 0 AND d.paid_at IS NOT NULL
    AND d.customer_id IN (SELECT customer_id FROM usable)
),
months AS (
  SELECT t.customer_id, CAST(m AS DATE) AS billing_month_start
  FROM terms t, unnest(generate_series(CAST(date_trunc('month', t.registration_date) AS TIMESTAMP),
                                       TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS g(m)
),
cal AS (
  SELECT m.customer_id, m.billing_month_start, t.e_c, t.free_days_end,
         CAST(day(last_day(m.billing_month_start)) AS INTEGER) AS month_days,
         CAST(greatest(0, least(day(last_day(m.billing_month_start)),
                                last_day(m.billing_month_start) - t.free_days_end)) AS INTEGER) AS billable_days
  FROM months m JOIN terms t USING (customer_id)
),
calendar AS (
  SELECT customer_id, billing_month_start, month_days, billable_days, billable_days > 6 AS is_billable,
         CASE WHEN billable_days > 6 THEN
           CASE WHEN billable_days < month_days THEN (billable_days * e_c * 2 + month_days) // (2 * month_days)
                ELSE e_c END ELSE 0 END AS charge_c,
         CAST(sum(CASE WHEN billable_days > 6 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY billing_month_start) AS INTEGER) AS cumulative_months_billed
  FROM cal
),
hourly AS (
  SELECT customer_id, CAST(date_trunc('hour', paid_at) AS TIMESTAMP) AS payment_hour, sum(a_c) AS h_c,
         count(*) AS n, max(paid_at) AS last_payment_date
  FROM valid GROUP BY 1, 2
),
cum AS (
  SELECT *, sum(h_c) OVER (PARTITION BY customer_id ORDER BY payment_hour) AS so_far_c,
         sum(h_c) OVER (PARTITION BY customer_id ORDER BY payment_hour
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_c
  FROM hourly
),
coverage AS (
  SELECT c.customer_id, c.payment_hour, c.last_payment_date, coalesce(c.before_c, 0) AS before_c, c.so_far_c,
         t.f_c, t.e_c, t.u_c, t.fbm, t.free_days_end,
         {covered("coalesce(c.before_c, 0)", "t.f_c", "t.e_c")} AS mcb,
         {covered("c.so_far_c", "t.f_c", "t.e_c")} AS mca
  FROM cum c JOIN terms t USING (customer_id)
),
totals AS (
  SELECT customer_id, sum(a_c) AS paid_c, count(*) AS n, max(paid_at) AS last_paid_at FROM valid GROUP BY 1
),
paid_run AS (
  SELECT t.*, coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                                                         AND v.paid_at < TIMESTAMP '2026-07-01'), 0) AS p_c
  FROM terms t
),
snap AS (
  SELECT *, CAST(greatest(0, 12 * (2026 - year(fbm)) + (7 - month(fbm)) + 1) AS INTEGER) AS months_billed,
         {covered("p_c", "f_c", "e_c")} AS mc
  FROM paid_run
),
snapshot AS (
  SELECT *, CAST(CASE WHEN mc IS NULL THEN 0 ELSE greatest(0, months_billed - mc) END AS INTEGER) AS dues,
         CASE WHEN months_billed <= 0 THEN 0 ELSE f_c + (months_billed - 1) * e_c END AS charges_c
  FROM snap
),
windows AS (
  SELECT *, CASE
      WHEN so_far_c >= u_c THEN 1
      WHEN CAST(date_trunc('month', last_payment_date) AS DATE) > {add_months("fbm", "mcb")} THEN 2
      WHEN CAST(date_trunc('month', last_payment_date) AS DATE) = {add_months("fbm", "mcb")}
           AND day(last_payment_date) BETWEEN 1 AND 5 THEN 3
      WHEN CAST(date_trunc('month', last_payment_date) AS DATE) = {add_months("fbm", "mcb")} THEN 4
      WHEN CAST(date_trunc('month', last_payment_date) AS DATE) < fbm AND free_days_end >= fbm AND mcb = 0 THEN 5
      ELSE 6 END AS start_case
  FROM coverage
),
windows2 AS (
  SELECT *, CASE start_case
      WHEN 1 THEN CAST(free_days_end + 1 AS DATE)
      WHEN 2 THEN CAST(last_payment_date AS DATE)
      WHEN 3 THEN CAST(CAST(date_trunc('month', last_payment_date) AS DATE) + 5 AS DATE)
      WHEN 4 THEN {add_months("fbm", "mcb + 1")}
      WHEN 5 THEN CAST(free_days_end + 1 AS DATE)
      ELSE {add_months("fbm", "mcb")} END AS light_start_date,
    CASE WHEN start_case <> 1 AND mca > 0 THEN last_day({add_months("fbm", "mca - 1")}) END AS light_end_date
  FROM windows
),
light AS (
  SELECT *, CAST(CASE WHEN start_case = 1 THEN NULL WHEN light_end_date IS NULL THEN 0
                      ELSE greatest(0, light_end_date - light_start_date + 1) END AS INTEGER) AS days_of_light
  FROM windows2
),
light_windows AS (
  SELECT *, (start_case = 1 OR coalesce(mca > mcb AND days_of_light > 0, false)) AS activates FROM light
)
"""


def _q(body: str) -> str:
    return BASE + body


PRICE_LOOKUP_SQL = _q("""
SELECT customer_id, upper(trim(product)) AS product_code, CAST(monthly_emi AS DECIMAL(18,2)) AS contract_emi,
       CAST(plan_emi AS DECIMAL(18,2)) AS plan_emi, CAST(coalesce(monthly_emi, plan_emi) AS DECIMAL(18,2)) AS instalment
FROM priced
""")

FREE_PERIOD_SQL = _q("""
SELECT customer_id, registration_date, free_days_end, tail_days, tail_days BETWEEN 1 AND 6 AS has_rolled_days
FROM terms
""")

FIRST_BILLABLE_MONTH_SQL = _q(f"""
SELECT customer_id, fbm AS first_billable_month_start, fbm_days AS first_billable_month_days,
       fb_days AS first_billable_days, {money("f_c")} AS first_billable_amount
FROM terms
""")

BILLING_CALENDAR_SQL = _q(f"""
SELECT customer_id, billing_month_start, month_days, billable_days, is_billable, {money("charge_c")} AS charge,
       cumulative_months_billed
FROM calendar
""")

HOURLY_PAYMENTS_SQL = _q(f"""
SELECT customer_id, payment_hour, {money("h_c")} AS amount_in_hour, CAST(n AS INTEGER) AS payments_in_hour,
       last_payment_date
FROM hourly
""")

CUMULATIVE_PAYMENTS_SQL = _q(f"""
SELECT customer_id, payment_hour, last_payment_date, {money("so_far_c")} AS cumulative_paid_so_far,
       {money("before_c")} AS cumulative_paid_before
FROM cum
""")

PAYMENT_COVERAGE_SQL = _q(f"""
SELECT customer_id, payment_hour, last_payment_date, {money("before_c")} AS cumulative_paid_before,
       {money("so_far_c")} AS cumulative_paid_so_far, {money("f_c")} AS first_billable_amount,
       {money("e_c")} AS monthly_emi, CAST(mcb AS INTEGER) AS months_covered_before,
       CAST(mca AS INTEGER) AS months_covered_after
FROM coverage
""")

CREDIT_BALANCE_SQL = _q(f"""
, cb AS (
  SELECT t.customer_id, coalesce(x.paid_c, 0) AS p, t.f_c, t.e_c,
         {covered("coalesce(x.paid_c, 0)", "t.f_c", "t.e_c")} AS mc
  FROM terms t LEFT JOIN totals x USING (customer_id)
)
SELECT customer_id, {money("p")} AS total_paid, CAST(mc AS INTEGER) AS months_covered,
       {money("CASE WHEN mc IS NULL THEN NULL WHEN mc = 0 THEN p ELSE p - f_c - (mc - 1) * e_c END")} AS credit
FROM cb
""")

PAID_TO_DATE_SQL = _q(f"""
SELECT t.customer_id, {money("coalesce(x.paid_c, 0)")} AS cumulative_paid_to_date,
       CAST(coalesce(x.n, 0) AS BIGINT) AS payment_count, x.last_paid_at
FROM terms t LEFT JOIN totals x USING (customer_id)
""")

UNLOCK_STATUS_SQL = _q(f"""
, reached AS (
  SELECT c.customer_id, min(c.payment_hour) AS unlocked_hour FROM cum c JOIN terms t USING (customer_id)
  WHERE c.so_far_c >= t.u_c GROUP BY 1
)
SELECT t.customer_id, {money("coalesce(x.paid_c, 0)")} AS total_paid, CAST(t.unlock_price AS DECIMAL(18,2)) AS unlock_price,
       coalesce(x.paid_c, 0) >= t.u_c AS is_unlocked,
       CASE WHEN t.u_c <> 0 THEN CAST(coalesce(x.paid_c, 0) AS DOUBLE) / CAST(t.u_c AS DOUBLE) END AS share_paid,
       r.unlocked_hour, CAST(CAST(r.unlocked_hour AS DATE) - t.registration_date AS INTEGER) AS days_to_unlock
FROM terms t LEFT JOIN totals x USING (customer_id) LEFT JOIN reached r USING (customer_id)
""")

PAID_AS_OF_SQL = _q(f"""
, runs AS (SELECT CAST(d AS DATE) AS run_date FROM (VALUES ('2026-05-31'), ('2026-06-03'), ('2026-06-05'),
                                                          ('2026-06-25'), ('2026-06-28'), ('2026-07-01')) v(d)),
probe AS (
  SELECT t.customer_id, r.run_date, t.f_c, t.e_c,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                                                    AND v.paid_at < CAST(r.run_date AS TIMESTAMP)), 0) AS p
  FROM terms t, runs r WHERE t.registration_date <= r.run_date
)
SELECT customer_id, run_date, {money("p")} AS paid_as_of, CAST({covered("p", "f_c", "e_c")} AS INTEGER) AS months_covered_as_of
FROM probe
""")

OUTSTANDING_DUES_SQL = _q(f"""
SELECT c.customer_id, c.billing_month_start, c.cumulative_months_billed, {money("s.p_c")} AS cumulative_paid_to_date,
       CAST(s.mc AS INTEGER) AS months_covered,
       CAST(CASE WHEN s.mc IS NULL THEN 0 ELSE greatest(0, c.cumulative_months_billed - s.mc) END AS INTEGER) AS outstanding_dues
FROM calendar c JOIN snapshot s USING (customer_id)
WHERE c.billing_month_start >= s.fbm
""")

DUES_SNAPSHOT_SQL = _q(f"""
SELECT customer_id, months_billed, {money("p_c")} AS paid, CAST(mc AS INTEGER) AS months_covered,
       dues AS outstanding_dues, {money("charges_c")} AS charges_to_date, {money("charges_c - p_c")} AS balance
FROM snapshot
""")

FIRST_MISSED_MONTH_SQL = _q(f"""
SELECT customer_id, {add_months("fbm", "mc")} AS first_missed_month,
       CAST(DATE '2026-07-01' - {add_months("fbm", "mc")} AS INTEGER) AS days_overdue, dues AS outstanding_dues
FROM snapshot WHERE dues > 0
""")

BAD_ACTORS_SQL = _q(f"""
SELECT customer_id, account_number, owner_name, phone_number, dues AS outstanding_dues,
       CASE WHEN dues >= 3 THEN 'RECOVERY' ELSE 'FINAL_NOTICE' END AS tier,
       {add_months("fbm", "mc")} AS first_missed_month
FROM snapshot WHERE dues >= 2 AND p_c < u_c
""")

LIGHT_WINDOWS_SQL = _q("""
SELECT customer_id, payment_hour, CAST(start_case AS INTEGER) AS start_case, light_start_date, light_end_date,
       days_of_light, activates
FROM light_windows
""")

ROLLED_DAYS_SQL = _q("""
SELECT customer_id, account_number, owner_name, phone_number,
       CAST(date_trunc('month', free_days_end) AS DATE) AS grace_month,
       CAST(CAST(date_trunc('month', free_days_end) AS DATE) + 4 AS DATE) AS trigger_date,
       CAST(free_days_end + 1 AS DATE) AS light_start_date, last_day(free_days_end) AS light_end_date,
       'ROLLED_DAYS' AS activation_reason
FROM terms
WHERE tail_days BETWEEN 1 AND 6
  AND CAST(date_trunc('month', free_days_end) AS DATE) + 4 BETWEEN DATE '2026-01-01' AND DATE '2026-07-05'
""")

_GRACE_MONTHS = """
, gm AS (SELECT CAST(m AS DATE) AS grace_month
         FROM unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) g(m))
"""

PAYMENT_GRACE_SQL = _q(_GRACE_MONTHS + f"""
, pg AS (
  SELECT t.*, g.grace_month, CAST(g.grace_month - 1 AS DATE) AS trigger_date,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(CAST(g.grace_month - 1 AS DATE) AS TIMESTAMP)), 0) AS p,
         greatest(0, 12 * (year(g.grace_month) - year(t.fbm)) + month(g.grace_month) - month(t.fbm) + 1) AS billed
  FROM terms t, gm g
)
SELECT customer_id, account_number, owner_name, phone_number, grace_month, trigger_date,
       grace_month AS light_start_date, CAST(grace_month + 4 AS DATE) AS light_end_date,
       'PAYMENT_GRACE' AS activation_reason
FROM pg
WHERE (CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0 ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END) = 1
  AND p < u_c AND free_days_end < grace_month + 4
""")

MONTHLY_GRACE_SQL = _q(_GRACE_MONTHS + f"""
, fl AS (
  SELECT t.*, g.grace_month,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(CAST(g.grace_month + 4 AS DATE) AS TIMESTAMP)), 0) AS p,
         EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = t.customer_id
                   AND CAST(v.paid_at AS DATE) BETWEEN g.grace_month AND CAST(g.grace_month + 3 AS DATE)) AS before_5th,
         12 * (year(g.grace_month) - year(t.fbm)) + month(g.grace_month) - month(t.fbm) + 1 AS billed
  FROM terms t, gm g WHERE g.grace_month >= t.fbm
),
fl2 AS (
  SELECT *, CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0
                 ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END AS dues,
         fb_days < fbm_days AS has_proration
  FROM fl
)
SELECT customer_id, account_number, owner_name, phone_number, grace_month,
       CAST(grace_month + 4 AS DATE) AS trigger_date,
       CASE WHEN has_proration AND fbm = grace_month AND free_days_end > grace_month + 4
            THEN CAST(free_days_end + 1 AS DATE) ELSE CAST(grace_month + 5 AS DATE) END AS light_start_date,
       last_day(grace_month) AS light_end_date, 'MONTHLY_GRACE' AS activation_reason
FROM fl2
WHERE NOT (dues >= 2 OR p >= u_c) AND dues = 1 AND NOT before_5th
  AND (free_days_end < grace_month OR (has_proration AND date_trunc('month', free_days_end) = grace_month))
""")

DUNNING_NOTICES_SQL = _q(f"""
, days AS (SELECT CAST(d AS DATE) AS send_date
           FROM unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) g(d)),
rules AS (SELECT * FROM (VALUES (3, 'OVERDUE_DAY_3', 0), (5, 'RESTRICTION_DAY_5', 0), (35, 'OVERDUE_DAY_35', 0),
                                (60, 'FINAL_NOTICE_DAY_60', 2), (90, 'RECOVERY_DAY_90', 3)) r(n, message_type, min_dues)),
ev AS (
  SELECT t.*, d.send_date,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(d.send_date AS TIMESTAMP)), 0) AS p,
         greatest(0, 12 * (year(d.send_date) - year(t.fbm)) + month(d.send_date) - month(t.fbm) + 1) AS billed
  FROM terms t, days d
),
ev2 AS (
  SELECT *, {covered("p", "f_c", "e_c")} AS mc FROM ev
),
ev3 AS (
  SELECT *, {add_months("fbm", "mc")} AS x,
         CASE WHEN mc IS NULL THEN 0 ELSE greatest(0, billed - mc) END AS dues
  FROM ev2 WHERE mc IS NOT NULL
)
SELECT e.customer_id, e.send_date, r.message_type, e.x AS first_missed_month, CAST(e.dues AS INTEGER) AS outstanding_dues,
       e.phone_number
FROM ev3 e JOIN rules r ON e.send_date - e.x + 1 = r.n
WHERE e.free_days_end < e.send_date AND e.p < e.u_c AND e.dues >= r.min_dues
""")

LIFECYCLE_MESSAGES_SQL = _q(f"""
, rules AS (SELECT * FROM (VALUES (1, 'WELCOME'), (90, 'STABILITY_DAY_90'), (365, 'ANNIVERSARY_DAY_365'),
                                  (900, 'HALFWAY_DAY_900'), (1825, 'OWNERSHIP_DAY_1825')) r(n, message_type)),
ev AS (
  SELECT t.*, r.n, r.message_type, CAST(t.registration_date + r.n AS DATE) AS send_date FROM terms t, rules r
  WHERE CAST(t.registration_date + r.n AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
),
ev2 AS (
  SELECT *, coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = ev.customer_id
                        AND v.paid_at < CAST(ev.send_date AS TIMESTAMP)), 0) AS p,
         greatest(0, 12 * (year(send_date) - year(fbm)) + month(send_date) - month(fbm) + 1) AS billed
  FROM ev
),
ev3 AS (
  SELECT *, CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0
                 ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END AS dues
  FROM ev2
),
phones AS (
  SELECT customer_id, regexp_replace(regexp_replace(phone_number, '[\\s\\-]', '', 'g'), '^\\+', '') AS d FROM usable
)
SELECT e.customer_id, e.send_date, e.message_type,
       CASE WHEN regexp_full_match(ph.d, '999[0-9]{{9}}') THEN '+' || ph.d
            WHEN regexp_full_match(ph.d, '0[0-9]{{9}}') THEN '+999' || substr(ph.d, 2, 9)
            WHEN regexp_full_match(ph.d, '7[0-9]{{8}}') THEN '+999' || ph.d END AS recipient
FROM ev3 e JOIN phones ph USING (customer_id)
WHERE e.n = 1 OR (e.n IN (90, 365) AND e.dues = 0) OR (e.n = 900 AND 2 * e.p >= e.u_c) OR (e.n = 1825 AND e.p >= e.u_c)
""")

DAILY_COLLECTIONS_SQL = _q("""
SELECT CAST(paid_at AS DATE) AS paid_date, channel, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       count(DISTINCT customer_id) AS payers
FROM valid GROUP BY 1, 2
""")

DUPLICATE_PAYMENTS_SQL = """
SELECT payment_id, any_value(customer_id) AS customer_id, CAST(count(*) AS INTEGER) AS copies,
       CAST(any_value(amount) AS DECIMAL(18,2)) AS amount, min(ingested_at) AS first_ingested_at
FROM payments GROUP BY payment_id HAVING count(*) > 1
"""

UNMATCHED_PAYMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT d.payment_id, d.receipt_code, d.customer_id, d.account_ref, d.paid_at, d.amount,
       CASE WHEN d.customer_id IS NULL THEN 'NULL_CUSTOMER' ELSE 'UNKNOWN_CUSTOMER' END AS reason,
       (SELECT c.customer_id FROM contracts c
         WHERE upper(trim(c.account_number)) = upper(trim(d.account_ref)) LIMIT 1) AS suggested_customer_id
FROM d
WHERE d.customer_id IS NULL OR d.customer_id NOT IN (SELECT customer_id FROM contracts)
"""

CONTACT_CLEANUP_SQL = """
WITH x AS (
  SELECT customer_id, regexp_replace(regexp_replace(phone_number, '[\\s\\-]', '', 'g'), '^\\+', '') AS d,
         lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e
  FROM contracts
),
y AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(d, '999[0-9]{9}') THEN '+' || d
              WHEN regexp_full_match(d, '0[0-9]{9}') THEN '+999' || substr(d, 2, 9)
              WHEN regexp_full_match(d, '7[0-9]{8}') THEN '+999' || d END AS phone_e164,
         CASE WHEN length(e) - length(replace(e, '@', '')) = 1 AND strpos(substr(e, strpos(e, '@') + 1), '.') > 0
              THEN e END AS email_clean
  FROM x
)
SELECT customer_id, phone_e164, email_clean, phone_e164 IS NOT NULL AS sms_ok, email_clean IS NOT NULL AS email_ok
FROM y
"""

DEVICE_ASSIGNMENT_SQL = """
SELECT customer_id, device_serial, installed_at, firmware
FROM devices
WHERE installed_at IS NOT NULL AND installed_at < TIMESTAMP '2026-07-01'
  AND (removed_at IS NULL OR removed_at >= TIMESTAMP '2026-07-01')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY installed_at DESC, device_serial) = 1
"""

INGESTION_LAG_REPORT_SQL = _q("""
, lags AS (SELECT CAST(paid_at AS DATE) AS paid_date,
                  (epoch_us(ingested_at) - epoch_us(paid_at)) // 1000000 AS lag FROM valid)
SELECT paid_date, count(*) AS payments, count(*) FILTER (WHERE lag > 3600) AS late_payments,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE lag > 3600) AS DOUBLE) / count(*) AS late_share
FROM lags GROUP BY 1
""")

MESSAGE_DELIVERY_STATS_SQL = """
WITH m AS (SELECT DISTINCT message_id, send_date, message_type, channel, upper(trim(delivery_status)) AS s
           FROM message_log)
SELECT send_date, message_type, channel, count(*) AS sent,
       count(*) FILTER (WHERE s = 'DELIVERED') AS delivered, count(*) FILTER (WHERE s = 'FAILED') AS failed,
       count(*) FILTER (WHERE s = 'PENDING') AS pending,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('DELIVERED', 'FAILED', 'PENDING')) AS unknown,
       CAST(count(*) FILTER (WHERE s = 'DELIVERED') AS DOUBLE) / count(*) AS delivery_rate
FROM m GROUP BY 1, 2, 3
"""

RESEND_FAILED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM message_log)
SELECT f.message_id, f.customer_id, f.message_type, f.channel, f.send_date, f.sent_at, f.recipient
FROM m f
WHERE upper(trim(f.delivery_status)) = 'FAILED'
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.customer_id = f.customer_id AND d.message_type = f.message_type
                    AND d.send_date = f.send_date AND upper(trim(d.delivery_status)) = 'DELIVERED'
                    AND d.sent_at >= f.sent_at)
"""

ACK_FAILURE_SUMMARY_SQL = """
SELECT CAST(sent_at AS DATE) AS sent_date, upper(trim(status)) AS status,
       CASE WHEN error_message IS NULL THEN NULL
            WHEN strpos(error_message, ' | ') > 0 THEN trim(substr(error_message, 1, strpos(error_message, ' | ') - 1))
            ELSE trim(error_message) END AS error_class,
       count(*) AS acks, count(DISTINCT customer_id) AS customers, count(responded_at) AS answered
FROM device_acks GROUP BY 1, 2, 3
"""

TOP_ARREARS_SQL = _q(f"""
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY charges_c - p_c DESC, customer_id) AS INTEGER) AS rank,
       customer_id, {money("charges_c - p_c")} AS balance, dues AS outstanding_dues
FROM snapshot WHERE charges_c - p_c > 0
QUALIFY row_number() OVER (PARTITION BY product ORDER BY charges_c - p_c DESC, customer_id) <= 100
""")

REMAINING_TERM_SQL = _q(f"""
SELECT customer_id, {money("p_c")} AS paid, {money("u_c - p_c")} AS remaining,
       CAST(CASE WHEN e_c <> 0 THEN (u_c - p_c + e_c - 1) // e_c END AS INTEGER) AS instalments_left,
       CASE WHEN e_c <> 0 THEN {add_months("DATE '2026-07-01'", "(u_c - p_c + e_c - 1) // e_c - 1")} END AS projected_unlock_month
FROM snapshot WHERE p_c < u_c
""")

DUES_HISTORY_SQL = _q(f"""
, ends AS (SELECT last_day(CAST(m AS DATE)) AS as_of_date
           FROM unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) g(m)),
h AS (
  SELECT t.customer_id, e.as_of_date, t.f_c, t.e_c,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(CAST(e.as_of_date + 1 AS DATE) AS TIMESTAMP)), 0) AS p,
         greatest(0, 12 * (year(e.as_of_date) - year(t.fbm)) + month(e.as_of_date) - month(t.fbm) + 1) AS billed
  FROM terms t, ends e WHERE t.registration_date <= e.as_of_date
)
SELECT customer_id, as_of_date, {money("p")} AS paid, CAST(billed AS INTEGER) AS months_billed,
       CAST(CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0
                 ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END AS INTEGER) AS outstanding_dues
FROM h
""")

COLLECTION_RATE_SQL = _q(f"""
, ms AS (SELECT CAST(m AS DATE) AS month_start
         FROM unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) g(m)),
b AS (SELECT billing_month_start AS month_start, sum(charge_c) AS billed_c,
             count(*) FILTER (WHERE charge_c > 0) AS n FROM calendar GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month_start, sum(a_c) AS col_c FROM valid GROUP BY 1)
SELECT ms.month_start, CAST({money("coalesce(b.billed_c, 0)")} AS DECIMAL(20,2)) AS billed,
       CAST({money("coalesce(c.col_c, 0)")} AS DECIMAL(20,2)) AS collected,
       CAST(coalesce(b.n, 0) AS BIGINT) AS billed_contracts,
       CASE WHEN coalesce(b.billed_c, 0) <> 0 THEN CAST(coalesce(c.col_c, 0) AS DOUBLE) / CAST(b.billed_c AS DOUBLE) END AS rate
FROM ms LEFT JOIN b USING (month_start) LEFT JOIN c USING (month_start)
""")

DAYS_LATE_BY_MONTH_SQL = _q(f"""
, ks AS (
  SELECT c.customer_id, k, c.fbm FROM (SELECT customer_id, fbm, max(mca) AS top FROM coverage GROUP BY 1, 2) c,
       unnest(range(1, CAST(coalesce(c.top, 0) AS BIGINT) + 1)) r(k)
),
firsts AS (
  SELECT ks.customer_id, ks.k, ks.fbm,
         (SELECT cv.last_payment_date FROM coverage cv WHERE cv.customer_id = ks.customer_id AND cv.mca >= ks.k
           ORDER BY cv.payment_hour LIMIT 1) AS covered_at
  FROM ks
)
SELECT customer_id, {add_months("fbm", "k - 1")} AS covered_month_start, covered_at,
       CAST(CAST(covered_at AS DATE) - {add_months("fbm", "k - 1")} AS INTEGER) AS days_late
FROM firsts WHERE {add_months("fbm", "k - 1")} <= DATE '2026-12-01'
""")

REFERENCE_SQL = {
    "price_lookup": PRICE_LOOKUP_SQL,
    "free_period": FREE_PERIOD_SQL,
    "first_billable_month": FIRST_BILLABLE_MONTH_SQL,
    "billing_calendar": BILLING_CALENDAR_SQL,
    "hourly_payments": HOURLY_PAYMENTS_SQL,
    "cumulative_payments": CUMULATIVE_PAYMENTS_SQL,
    "payment_coverage": PAYMENT_COVERAGE_SQL,
    "credit_balance": CREDIT_BALANCE_SQL,
    "paid_to_date": PAID_TO_DATE_SQL,
    "unlock_status": UNLOCK_STATUS_SQL,
    "paid_as_of": PAID_AS_OF_SQL,
    "outstanding_dues": OUTSTANDING_DUES_SQL,
    "dues_snapshot": DUES_SNAPSHOT_SQL,
    "first_missed_month": FIRST_MISSED_MONTH_SQL,
    "bad_actors": BAD_ACTORS_SQL,
    "light_windows": LIGHT_WINDOWS_SQL,
    "rolled_days": ROLLED_DAYS_SQL,
    "payment_grace": PAYMENT_GRACE_SQL,
    "monthly_grace": MONTHLY_GRACE_SQL,
    "dunning_notices": DUNNING_NOTICES_SQL,
    "daily_collections": DAILY_COLLECTIONS_SQL,
    "duplicate_payments": DUPLICATE_PAYMENTS_SQL,
    "unmatched_payments": UNMATCHED_PAYMENTS_SQL,
    "contact_cleanup": CONTACT_CLEANUP_SQL,
    "top_arrears": TOP_ARREARS_SQL,
    "remaining_term": REMAINING_TERM_SQL,
    "dues_history": DUES_HISTORY_SQL,
    "collection_rate": COLLECTION_RATE_SQL,
    "days_late_by_month": DAYS_LATE_BY_MONTH_SQL,
}


NEXT_MONTH_FIGURES_SQL = _q(f"""
SELECT c.customer_id, c.billing_month_start, {money("c.charge_c")} AS charge,
       {add_months("c.billing_month_start", "1")} AS next_billing_month_start,
       {money('''CASE WHEN {nm} < t.fbm THEN 0 WHEN {nm} = t.fbm THEN t.f_c ELSE t.e_c END''').format(
           nm=add_months("c.billing_month_start", "1"))} AS next_charge,
       CAST(c.cumulative_months_billed + CASE WHEN {add_months("c.billing_month_start", "1")} >= t.fbm THEN 1 ELSE 0 END
            AS INTEGER) AS next_cumulative_months_billed
FROM calendar c JOIN terms t USING (customer_id)
""")

MONTHLY_PAYMENTS_SQL = _q(f"""
, pm AS (SELECT customer_id, CAST(date_trunc('month', paid_at) AS DATE) AS billing_month_start,
                sum(a_c) AS s, count(*) AS n, min(paid_at) AS first_payment_at FROM valid GROUP BY 1, 2)
SELECT c.customer_id, c.billing_month_start, {money("coalesce(pm.s, 0)")} AS month_paid,
       CAST(coalesce(pm.n, 0) AS INTEGER) AS payments_count, pm.first_payment_at
FROM calendar c LEFT JOIN pm USING (customer_id, billing_month_start)
""")

PAYMENT_ATTRIBUTION_SQL = _q(f"""
SELECT customer_id, payment_hour, CAST(date_trunc('month', last_payment_date) AS DATE) AS payment_month,
       {add_months("fbm", "mcb")} AS covering_month_start,
       CASE WHEN mcb IS NULL THEN NULL
            WHEN CAST(date_trunc('month', last_payment_date) AS DATE) < {add_months("fbm", "mcb")} THEN 'EARLY'
            WHEN CAST(date_trunc('month', last_payment_date) AS DATE) = {add_months("fbm", "mcb")} THEN 'ON_TIME'
            ELSE 'ARREARS' END AS timing
FROM coverage
""")

GRACE_FLAGS_SQL = _q(f"""
, fl AS (
  SELECT t.*, c.billing_month_start AS m, c.cumulative_months_billed AS billed,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(CAST(c.billing_month_start + 4 AS DATE) AS TIMESTAMP)), 0) AS p,
         EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = t.customer_id
                   AND v.paid_at >= CAST(c.billing_month_start AS TIMESTAMP)
                   AND v.paid_at < CAST(CAST(c.billing_month_start + 4 AS DATE) AS TIMESTAMP)) AS before_5th
  FROM calendar c JOIN terms t USING (customer_id) WHERE c.billing_month_start >= t.fbm
),
fl2 AS (SELECT *, CAST(CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0
                            ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END AS INTEGER) AS dues FROM fl)
SELECT customer_id, m AS billing_month_start, dues AS outstanding_dues, free_days_end, fbm AS first_billable_month_start,
       (dues >= 2 OR p >= u_c) AS is_excluded, free_days_end < m AS free_days_ended,
       fb_days < fbm_days AS has_proration, CAST(date_trunc('month', free_days_end) AS DATE) = m AS free_days_end_this_month,
       before_5th AS payment_made_before_5th
FROM fl2
""")

_STATEMENT_GRID = """
, kinds AS (SELECT * FROM (VALUES ('INVOICE', 'EMAIL', 25), ('PAYMENT_REMINDER', 'SMS', 28),
                                  ('DUE_DATE_REMINDER', 'SMS', 0)) k(message_type, channel, d)),
bm AS (SELECT CAST(m AS DATE) AS billing_month_start
       FROM unnest(generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH)) g(m)),
sched AS (
  SELECT k.message_type, k.channel, bm.billing_month_start,
         CASE WHEN k.d = 0 THEN bm.billing_month_start
              ELSE CAST(CAST(bm.billing_month_start - INTERVAL 1 MONTH AS DATE) + (k.d - 1) AS DATE) END AS send_date
  FROM kinds k, bm
),
phones AS (
  SELECT customer_id, regexp_replace(regexp_replace(phone_number, '[\\s\\-]', '', 'g'), '^\\+', '') AS d,
         lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM usable
),
contacts AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(d, '999[0-9]{9}') THEN '+' || d
              WHEN regexp_full_match(d, '0[0-9]{9}') THEN '+999' || substr(d, 2, 9)
              WHEN regexp_full_match(d, '7[0-9]{8}') THEN '+999' || d END AS phone_e164,
         CASE WHEN length(e) - length(replace(e, '@', '')) = 1 AND strpos(substr(e, strpos(e, '@') + 1), '.') > 0
              THEN e END AS email_clean
  FROM phones
)
"""


def _statements_sql(first: str, last: str, kinds: tuple[str, ...] | None) -> str:
    kind_filter = "" if kinds is None else "AND s.message_type IN (" + ", ".join(f"'{k}'" for k in kinds) + ")"
    return _q(_STATEMENT_GRID + f"""
, ev AS (
  SELECT t.*, s.message_type, s.channel, s.billing_month_start, s.send_date,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = t.customer_id
                     AND v.paid_at < CAST(s.send_date AS TIMESTAMP)), 0) AS p,
         greatest(0, 12 * (year(s.billing_month_start) - year(t.fbm)) + month(s.billing_month_start) - month(t.fbm) + 1)
           AS billed
  FROM terms t, sched s
  WHERE s.send_date BETWEEN DATE '{first}' AND DATE '{last}' {kind_filter}
),
ev2 AS (SELECT *, CASE WHEN {covered("p", "f_c", "e_c")} IS NULL THEN 0
                       ELSE greatest(0, billed - {covered("p", "f_c", "e_c")}) END AS dues FROM ev)
SELECT e.customer_id, e.send_date, e.message_type, e.channel, e.billing_month_start,
       CASE WHEN e.channel = 'EMAIL' THEN c.email_clean ELSE c.phone_e164 END AS recipient,
       {money("least(CASE WHEN e.billed <= 0 THEN 0 ELSE e.f_c + (e.billed - 1) * e.e_c END, e.u_c) - e.p")} AS amount_due,
       CASE WHEN e.channel = 'EMAIL' THEN e.billing_month_start END AS period_start,
       CASE WHEN e.channel = 'EMAIL' THEN last_day(e.billing_month_start) END AS period_end,
       e.billing_month_start AS due_date,
       CASE WHEN e.channel = 'EMAIL' THEN 'https://pay.example.invalid/' || e.account_number END AS payment_link
FROM ev2 e JOIN contacts c USING (customer_id)
WHERE e.dues > 0 AND e.p < e.u_c
""")


BILL_STATEMENTS_SQL = _statements_sql("2026-01-01", "2026-06-30", None)
INVOICES_SQL = ("SELECT customer_id, send_date, billing_month_start, recipient, amount_due, period_start, period_end, "
                "due_date, payment_link FROM (" + _statements_sql("2026-01-01", "2026-06-30", ("INVOICE",)) + ")")
PAYMENT_REMINDERS_SQL = ("SELECT customer_id, send_date, billing_month_start, recipient, amount_due, due_date FROM ("
                         + _statements_sql("2026-01-01", "2026-06-30", ("PAYMENT_REMINDER",)) + ")")
DUE_DATE_REMINDERS_SQL = ("SELECT customer_id, send_date, billing_month_start, recipient, amount_due, due_date FROM ("
                          + _statements_sql("2026-01-01", "2026-06-30", ("DUE_DATE_REMINDER",)) + ")")

PORTFOLIO_AT_RISK_SQL = _q(f"""
, a AS (
  SELECT product, CASE WHEN county IS NULL OR trim(county) = '' THEN 'UNKNOWN' ELSE trim(county) END AS county,
         CASE WHEN dues > 0 THEN DATE '2026-07-01' - {add_months("fbm", "mc")} ELSE 0 END AS od,
         u_c - p_c AS owed_c
  FROM snapshot WHERE fbm <= DATE '2026-07-01' AND p_c < u_c
)
SELECT product, county, count(*) AS active_contracts, count(*) FILTER (WHERE od > 30) AS par30,
       count(*) FILTER (WHERE od > 60) AS par60, count(*) FILTER (WHERE od > 90) AS par90,
       CAST({money("coalesce(sum(owed_c) FILTER (WHERE od > 30), 0)")} AS DECIMAL(20,2)) AS par30_balance,
       CAST({money("sum(owed_c)")} AS DECIMAL(20,2)) AS active_balance
FROM a GROUP BY 1, 2
""")

COHORT_REPAYMENT_SQL = _q(f"""
, co AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month, count(*) AS contracts,
                sum(u_c) AS unlock_c FROM terms GROUP BY 1),
grid AS (SELECT co.*, k AS months_since FROM co,
         unnest(range(0, 12 * (2026 - year(co.cohort_month)) + 6 - month(co.cohort_month) + 1)) r(k)
         WHERE co.cohort_month <= DATE '2026-06-01'),
paid AS (
  SELECT g.cohort_month, g.months_since,
         coalesce((SELECT sum(v.a_c) FROM valid v JOIN terms t USING (customer_id)
                   WHERE CAST(date_trunc('month', t.registration_date) AS DATE) = g.cohort_month
                     AND v.paid_at < CAST({add_months("g.cohort_month", "g.months_since + 1")} AS TIMESTAMP)), 0) AS p
  FROM grid g
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.contracts,
       CAST({money("p.p")} AS DECIMAL(20,2)) AS paid, CAST({money("g.unlock_c")} AS DECIMAL(20,2)) AS unlock_total,
       CASE WHEN g.unlock_c <> 0 THEN CAST(p.p AS DOUBLE) / CAST(g.unlock_c AS DOUBLE) END AS share_paid
FROM grid g JOIN paid p USING (cohort_month, months_since)
""")

ARREARS_ROLL_RATE_SQL = "WITH h AS (" + DUES_HISTORY_SQL + """),
b AS (SELECT customer_id, as_of_date, CASE WHEN outstanding_dues >= 3 THEN '3+' ELSE CAST(outstanding_dues AS VARCHAR) END AS bucket FROM h),
pairs AS (
  SELECT a.as_of_date, p.bucket AS from_bucket, a.bucket AS to_bucket
  FROM b a JOIN b p ON a.customer_id = p.customer_id AND p.as_of_date = last_day(CAST(a.as_of_date - INTERVAL 1 MONTH AS DATE))
),
c AS (SELECT as_of_date, from_bucket, to_bucket, count(*) AS contracts FROM pairs GROUP BY 1, 2, 3)
SELECT *, CAST(contracts AS DOUBLE) / sum(contracts) OVER (PARTITION BY as_of_date, from_bucket) AS share FROM c
"""

ACTIVATION_RECONCILIATION_SQL = _q("""
, acts AS (SELECT customer_id, payment_hour, light_start_date, light_end_date FROM light_windows
           WHERE activates AND payment_hour >= TIMESTAMP '2026-06-01' AND payment_hour < TIMESTAMP '2026-07-01'),
m AS (
  SELECT a.*, k.ack_id, k.sent_at, upper(k.status) AS st, upper(trim(k.status)) AS norm
  FROM acts a LEFT JOIN device_acks k ON k.customer_id = a.customer_id AND k.light_start_date = a.light_start_date
       AND k.light_end_date IS NOT DISTINCT FROM a.light_end_date AND k.activation_reason = 'PAYMENT'
)
SELECT customer_id, payment_hour, light_start_date, light_end_date, CAST(count(ack_id) AS INTEGER) AS attempts,
       arg_max(st, (sent_at, ack_id)) FILTER (WHERE ack_id IS NOT NULL) AS last_status
FROM m GROUP BY 1, 2, 3, 4
HAVING NOT coalesce(bool_or(norm = 'ACCEPTED'), false)
""")

REFERENCE_SQL.update({
    "next_month_figures": NEXT_MONTH_FIGURES_SQL,
    "monthly_payments": MONTHLY_PAYMENTS_SQL,
    "payment_attribution": PAYMENT_ATTRIBUTION_SQL,
    "grace_flags": GRACE_FLAGS_SQL,
    "invoices": INVOICES_SQL,
    "payment_reminders": PAYMENT_REMINDERS_SQL,
    "due_date_reminders": DUE_DATE_REMINDERS_SQL,
    "portfolio_at_risk": PORTFOLIO_AT_RISK_SQL,
    "cohort_repayment": COHORT_REPAYMENT_SQL,
    "arrears_roll_rate": ARREARS_ROLL_RATE_SQL,
    "activation_reconciliation": ACTIVATION_RECONCILIATION_SQL,
})


ACTIVATION_LATENCY_BY_MONTH_SQL = _q("""
, a AS (SELECT CAST(date_trunc('month', last_payment_date) AS DATE) AS month_start,
               light_start_date - CAST(last_payment_date AS DATE) AS lag FROM light_windows WHERE activates)
SELECT month_start, count(*) AS activations, count(*) FILTER (WHERE lag <= 0) AS lit_same_day,
       count(*) FILTER (WHERE lag > 0) AS lit_later, avg(greatest(lag, 0)) AS mean_wait_days
FROM a GROUP BY 1
""")

CHANNEL_MIX_BY_MONTH_SQL = _q("""
, c AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month_start, channel, count(*) AS payments,
               sum(a_c) AS s FROM valid GROUP BY 1, 2)
SELECT month_start, channel, payments, CAST(CAST(s AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS amount,
       CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY month_start) AS DOUBLE) AS amount_share
FROM c
""")

REFERENCE_SQL.update({
    "activation_latency_by_month": ACTIVATION_LATENCY_BY_MONTH_SQL,
    "channel_mix_by_month": CHANNEL_MIX_BY_MONTH_SQL,
})

REACTIVATION_LATENCY_SQL = _q("""
, arrived AS (
  SELECT customer_id, date_trunc('hour', paid_at) AS payment_hour, max(ingested_at) AS arrived_at FROM valid GROUP BY 1, 2
),
settling AS (
  SELECT w.customer_id, w.payment_hour, w.last_payment_date,
         (SELECT min(a.responded_at) FROM activation_calls a
           WHERE a.customer_id = w.customer_id AND a.payment_hour = w.payment_hour AND upper(trim(a.status)) = 'ACCEPTED'
             AND a.sent_at >= r.arrived_at) AS answered_at
  FROM light_windows w JOIN arrived r USING (customer_id, payment_hour)
  WHERE w.activates AND w.payment_hour >= TIMESTAMP '2025-07-01' AND w.before_c < w.u_c
    AND CAST(date_trunc('month', w.last_payment_date) AS DATE) > """ + add_months("w.fbm", "w.mcb") + """
),
l AS (SELECT *, epoch_us(answered_at) - epoch_us(last_payment_date) AS us, us / 3600000000 AS h FROM settling)
SELECT CAST(date_trunc('month', payment_hour) AS DATE) AS month_start, count(*) AS settled, count(h) AS accepted,
       count(*) FILTER (h <= 1) AS within_hour, avg(us) / 3600000000 AS mean_hours, median(h) AS median_hours, max(h) AS max_hours
FROM l GROUP BY 1""")

MESSAGE_RESPONSE_SQL = _q("""
, sent AS (SELECT DISTINCT * FROM message_log WHERE upper(trim(delivery_status)) = 'DELIVERED'),
answers AS (
  SELECT v.payment_id, v.a_c, v.paid_at,
         (SELECT max({'t': s.sent_at, 'i': s.message_id}) FROM sent s
           WHERE s.customer_id = v.customer_id AND s.sent_at <= v.paid_at).i AS message_id
  FROM valid v
),
per AS (SELECT message_id, count(*) AS n, sum(a_c) AS c, min(paid_at) AS first_paid FROM answers GROUP BY 1)
SELECT message_type, CAST(date_trunc('month', sent_at) AS DATE) AS month_start, count(*) AS messages, count(p.n) AS answered,
       count(p.n) / count(*) AS answered_share, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS payments,
       """ + money("coalesce(sum(p.c), 0)") + """ AS amount,
       median(CAST(epoch_us(p.first_paid) - epoch_us(s.sent_at) AS DOUBLE) / 86400000000) AS median_days
FROM sent s LEFT JOIN per p USING (message_id) GROUP BY 1, 2""")

REFERENCE_SQL.update({
    "reactivation_latency": REACTIVATION_LATENCY_SQL,
    "message_response": MESSAGE_RESPONSE_SQL,
})

CUSTOMER_LEDGER_EXPORT_SQL = _q("""
, m AS (
  SELECT c.*, t.account_number, t.owner_name, t.f_c, t.e_c,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = c.customer_id
                                                     AND v.paid_at < c.billing_month_start), 0) AS before_c,
         coalesce((SELECT sum(v.a_c) FROM valid v WHERE v.customer_id = c.customer_id AND v.paid_at < TIMESTAMP '2026-07-01'
                                                     AND v.paid_at < c.billing_month_start + INTERVAL 1 MONTH), 0) AS total_c,
         coalesce(sum(c.charge_c) OVER (PARTITION BY c.customer_id ORDER BY c.billing_month_start
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS charged_c
  FROM calendar c JOIN terms t USING (customer_id)
),
n AS (SELECT *, """ + covered("total_c", "f_c", "e_c") + """ AS mc FROM m)
SELECT customer_id, billing_month_start, account_number, owner_name,
       """ + money("charged_c - before_c") + """ AS opening_balance, """ + money("charge_c") + """ AS charge,
       """ + money("total_c - before_c") + """ AS paid, """ + money("charged_c + charge_c - total_c") + """ AS closing_balance,
       """ + money("CASE WHEN mc IS NULL THEN NULL WHEN mc = 0 THEN total_c ELSE total_c - f_c - (mc - 1) * e_c END") + """ AS credit
FROM n""")

MISPOSTED_PAYMENT_REPAIR_SQL = _q("""
, named AS (
  SELECT upper(trim(account_number)) AS ref, min(customer_id) AS customer_id FROM contracts GROUP BY 1 HAVING count(*) = 1
),
repaired AS (
  SELECT n.customer_id, count(*) AS k, sum(CAST(round(d.amount * 100) AS HUGEINT)) AS add_c
  FROM dp d JOIN named n ON n.ref = upper(trim(d.account_ref))
  WHERE d.amount > 0 AND d.paid_at < TIMESTAMP '2026-07-01'
    AND (d.customer_id IS NULL OR d.customer_id NOT IN (SELECT customer_id FROM contracts))
  GROUP BY 1
),
a AS (
  SELECT s.customer_id, s.fbm, s.months_billed, s.mc, s.dues, r.k, r.add_c,
         """ + covered("(s.p_c + r.add_c)", "s.f_c", "s.e_c") + """ AS mc2
  FROM snapshot s JOIN repaired r USING (customer_id)
)
SELECT customer_id, k AS repaired_payments, """ + money("add_c") + """ AS repaired_amount, dues AS dues_before,
       CAST(CASE WHEN mc2 IS NULL THEN 0 ELSE greatest(0, months_billed - mc2) END AS INTEGER) AS dues_after,
       CASE WHEN mc > 0 THEN last_day(""" + add_months("fbm", "mc - 1") + """) END AS covered_until_before,
       CASE WHEN mc2 > 0 THEN last_day(""" + add_months("fbm", "mc2 - 1") + """) END AS covered_until_after
FROM a""")

REFERENCE_SQL.update({
})
