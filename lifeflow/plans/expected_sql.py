"""DuckDB SQL stating the expected result of queries.

Each constant computes, from the raw tables registered as views under their
own names, exactly what the query of the same (lower-case) name returns; tests
run it in DuckDB and compare.  Queries that depend on the run date use the
current UTC date, as the jobs' default run timestamp is the start of the
current UTC day.  The shared pieces below restate the cleansing, validation
and keep-latest rules in plain SQL.
"""

from __future__ import annotations

# The accepted date-time text layout (see lifeflow.functions.dates).
_LAYOUT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _date(c: str) -> str:
    return ("CASE WHEN regexp_full_match(" + c + ", '" + _LAYOUT + "') THEN CAST(try_strptime(substr(" + c
            + ", 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) END")


def _ts(c: str) -> str:
    return ("CASE WHEN regexp_full_match(" + c + ", '" + _LAYOUT + "') THEN try_strptime(substr(" + c
            + ", 1, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN length(" + c
            + ") > 20 THEN CAST(rpad(substr(" + c + ", 21), 6, '0') AS BIGINT) ELSE 0 END) END")


def _latest(table: str, key: str, ties: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ties.split(", "))
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "
            f"{_ts('update_timestamp')} DESC NULLS LAST, {order}) AS rn_ FROM {table}) WHERE rn_ = 1")


RUN_DATE = "CAST(timezone('UTC', current_timestamp) AS DATE)"

POLICY_TIES = "customer_id, coverage_id, policy_status, coverage_details, effective_date, end_date, premium_amount, update_timestamp"
CUSTOMER_TIES = ("full_name, gender, email, street_address, city, state_province, postal_code, country, "
                 "date_of_birth, update_timestamp")
PAYMENT_TIES = "policy_id, payment_amount, payment_date, payment_status, payment_method, update_timestamp"

CLEANSED_POLICIES = f"""
cp AS (
  SELECT policy_id, customer_id, coverage_id,
         trim(upper(policy_status), ' ') AS policy_status,
         CASE WHEN coverage_details IN ('N/A', 'NULL', '') THEN NULL ELSE coverage_details END AS coverage_details,
         {_date('effective_date')} AS effective_date,
         {_date('end_date')} AS end_date,
         CASE WHEN premium_amount IS NULL OR isnan(premium_amount) THEN 0.0 ELSE premium_amount END AS premium_amount,
         update_timestamp
  FROM policies_raw),
fl AS (
  SELECT *, list_filter([
      CASE WHEN premium_amount < 0 THEN 'NegativePremium' END,
      CASE WHEN effective_date > end_date THEN 'InvalidDateSequence' END,
      CASE WHEN policy_status IS NULL THEN 'NullPolicyStatus' END,
      CASE WHEN policy_id IS NULL THEN 'NullPolicyId' END], lambda x: x IS NOT NULL) AS validation_errors
  FROM cp),
valid AS (SELECT * EXCLUDE (validation_errors) FROM fl WHERE len(validation_errors) = 0),
rejected AS (SELECT * FROM fl WHERE len(validation_errors) > 0),
dd AS ({_latest('valid', 'policy_id', POLICY_TIES)})"""

CLEANSED_CUSTOMERS = f"""
cc AS (
  SELECT customer_id,
         trim(array_to_string(list_transform(string_split(lower(full_name), ' '),
              lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS full_name,
         CASE WHEN gender IN ('M', 'Male') THEN 'MALE' WHEN gender IN ('F', 'Female') THEN 'FEMALE'
              ELSE 'UNKNOWN' END AS gender,
         lower(trim(email, ' ')) AS email,
         street_address, city, state_province, postal_code, country, date_of_birth, update_timestamp
  FROM customers_raw),
dim AS (
  SELECT customer_id, full_name, gender, email, street_address, city, state_province, postal_code, country,
         {_date('date_of_birth')} AS date_of_birth
  FROM ({_latest('cc', 'customer_id', CUSTOMER_TIES)}))"""

DETAIL = f"""
detail AS (
  SELECT dd.customer_id, dd.policy_id, dd.coverage_id, dd.policy_status, dd.coverage_details, dd.effective_date,
         dd.end_date, dd.premium_amount, dd.update_timestamp, dim.full_name, dim.gender, dim.email,
         dim.street_address, dim.city, dim.state_province, dim.postal_code, dim.country, dim.date_of_birth,
         CAST({RUN_DATE} AS TIMESTAMP) AS processed_timestamp, {RUN_DATE} AS processing_date
  FROM dd JOIN dim ON dd.customer_id = dim.customer_id)"""

PIPELINE = "WITH " + CLEANSED_POLICIES + "," + CLEANSED_CUSTOMERS + "," + DETAIL

FACT = """,
fact AS (
  SELECT policy_id, customer_id, coverage_id, policy_status,
         CAST(CAST(premium_amount AS VARCHAR) AS DECIMAL(12, 2)) AS premium_amount,
         effective_date, end_date, """ + _ts("update_timestamp") + """ AS last_update_timestamp, processing_date
  FROM detail)"""

CLEANSED_PAYMENTS = f"""
cpay AS (
  SELECT payment_id, policy_id,
         CASE WHEN payment_amount IS NULL OR isnan(payment_amount) THEN 0.0 ELSE payment_amount END AS payment_amount,
         {_date('payment_date')} AS payment_date,
         CASE WHEN trim(upper(payment_status), ' ') IN ('N/A', 'NULL', '') THEN NULL
              ELSE trim(upper(payment_status), ' ') END AS payment_status,
         trim(upper(payment_method), ' ') AS payment_method,
         update_timestamp
  FROM payments_raw),
dpay AS ({_latest('cpay', 'payment_id', PAYMENT_TIES)})"""

CLEANSED_SCHEDULES = f"""
csch AS (
  SELECT schedule_id, policy_id, installment, {_date('due_date')} AS due_date, amount_due,
         CASE WHEN trim(upper(frequency), ' ') = '' THEN NULL ELSE trim(upper(frequency), ' ') END AS frequency
  FROM (SELECT DISTINCT ON (schedule_id) * FROM schedules_raw))"""

CLEANSED_COVERAGES = """
ccov AS (
  SELECT coverage_id, product_code, trim(upper(coverage_type), ' ') AS coverage_type,
         CASE WHEN description IN ('N/A', 'NULL', '') THEN NULL ELSE description END AS description,
         coverage_limit
  FROM coverages_raw)"""

POLICY_HISTORY = f"""
hist0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, valid_from ORDER BY
           {", ".join(c + " ASC NULLS LAST" for c in POLICY_TIES.split(", "))}) AS rn_
    FROM (SELECT *, {_ts('update_timestamp')} AS valid_from FROM valid) WHERE valid_from IS NOT NULL)
  WHERE rn_ = 1),
hist AS (
  SELECT policy_id, customer_id, coverage_id, policy_status, coverage_details, effective_date, end_date,
         premium_amount, valid_from,
         lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) AS valid_to,
         lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) IS NULL AS is_current
  FROM hist0)"""

# ----------------------------------------------------------------- queries

CLEANSE_POLICIES_JOB = "WITH " + CLEANSED_POLICIES + "\nSELECT * FROM cp"
CLEANSE_CUSTOMERS_JOB = "WITH " + CLEANSED_CUSTOMERS + "\nSELECT * FROM cc"
VALIDATE_POLICIES_JOB = "WITH " + CLEANSED_POLICIES + "\nSELECT * FROM valid"
POLICY_QUARANTINE = "WITH " + CLEANSED_POLICIES + "\nSELECT * FROM rejected"
DEDUP_POLICIES_JOB = "WITH " + CLEANSED_POLICIES + "\nSELECT * FROM dd"
CUSTOMER_DIMENSION = "WITH " + CLEANSED_CUSTOMERS + "\nSELECT * FROM dim"
PUBLISH_POLICY_DETAIL = PIPELINE + "\nSELECT * FROM detail"

_SUMMARY = """
SELECT processing_date, policy_status, CAST(count(policy_id) AS BIGINT) AS policy_count,
       sum(premium_amount) AS total_premium, sum(premium_amount) / count(*) AS average_premium,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customer_count
FROM detail GROUP BY processing_date, policy_status"""
DAILY_POLICY_SUMMARY = PIPELINE + _SUMMARY
DAILY_POLICY_RUN = PIPELINE + _SUMMARY

RERUN_DAILY_PUBLISH = PIPELINE + """
SELECT d AS processing_date, (SELECT CAST(count(*) AS BIGINT) FROM detail) AS detail_rows,
       (SELECT CAST(count(DISTINCT policy_status) AS BIGINT) FROM detail) AS summary_rows
FROM (SELECT """ + RUN_DATE + """ AS d UNION ALL SELECT CAST(""" + RUN_DATE + """ - INTERVAL 1 DAY AS DATE)) days"""

VALIDATION_COUNTS = "WITH " + CLEANSED_POLICIES + """
SELECT CAST(count_if(len(validation_errors) = 0) AS BIGINT) AS valid_count,
       CAST(count_if(len(validation_errors) > 0) AS BIGINT) AS rejected_count,
       CAST(count(*) AS BIGINT) AS total_count
FROM fl"""

VALIDATION_ERROR_COUNTS = "WITH " + CLEANSED_POLICIES + """
SELECT code AS error_code, CAST(count(r.validation_errors) AS BIGINT) AS row_count
FROM (VALUES ('NegativePremium'), ('InvalidDateSequence'), ('NullPolicyStatus'), ('NullPolicyId')) codes(code)
LEFT JOIN rejected r ON list_contains(r.validation_errors, code)
GROUP BY code"""

ORPHAN_POLICIES = "WITH " + CLEANSED_POLICIES + "," + CLEANSED_CUSTOMERS + """
SELECT policy_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'NullCustomerId' ELSE 'UnknownCustomer' END AS reason
FROM dd WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim)"""

STAGE_RECONCILIATION = PIPELINE + """
SELECT * FROM (VALUES
  (1, 'raw', (SELECT CAST(count(*) AS BIGINT) FROM fl)),
  (2, 'valid', (SELECT CAST(count(*) AS BIGINT) FROM valid)),
  (3, 'rejected', (SELECT CAST(count(*) AS BIGINT) FROM rejected)),
  (4, 'deduplicated', (SELECT CAST(count(*) AS BIGINT) FROM dd)),
  (5, 'orphaned', (SELECT CAST(count(*) AS BIGINT) FROM dd WHERE customer_id IS NULL
                   OR customer_id NOT IN (SELECT customer_id FROM dim))),
  (6, 'published', (SELECT CAST(count(*) AS BIGINT) FROM detail))) t(stage_order, stage, row_count)"""

CLEANSE_PAYMENTS = "WITH " + CLEANSED_PAYMENTS + "\nSELECT * FROM cpay"
DEDUP_PAYMENTS = "WITH " + CLEANSED_PAYMENTS + "\nSELECT * FROM dpay"
CLEANSE_SCHEDULES = "WITH " + CLEANSED_SCHEDULES + "\nSELECT * FROM csch"
CLEANSE_COVERAGES = "WITH " + CLEANSED_COVERAGES + "\nSELECT * FROM ccov"

VALIDATE_PAYMENTS = "WITH " + CLEANSED_PAYMENTS + """
SELECT *, list_filter([CASE WHEN policy_id IS NULL THEN 'NullPolicyId' END,
                       CASE WHEN payment_date IS NULL THEN 'NullPaymentDate' END],
                      lambda x: x IS NOT NULL) AS validation_errors
FROM cpay"""

PAYMENT_HISTORY_PER_POLICY = "WITH " + CLEANSED_PAYMENTS + """
SELECT policy_id, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count_if(coalesce(payment_status = 'PAID', false)) AS BIGINT) AS paid_count,
       CAST(count_if(coalesce(payment_status IN ('RETURNED', 'BOUNCED'), false)) AS BIGINT) AS returned_count,
       coalesce(sum(CASE WHEN payment_status = 'PAID' THEN payment_amount END), 0.0) AS amount_paid,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM dpay WHERE policy_id IS NOT NULL GROUP BY policy_id"""

PAYMENT_METHOD_MIX = "WITH " + CLEANSED_PAYMENTS + """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, payment_method,
       CAST(count(*) AS BIGINT) AS payment_count,
       coalesce(sum(CASE WHEN payment_status = 'PAID' THEN payment_amount END), 0.0) AS paid_amount
FROM dpay GROUP BY ALL"""

LATE_PAYMENT_POSTINGS = "WITH " + CLEANSED_PAYMENTS + """,
t AS (SELECT *, """ + _ts("update_timestamp") + """ AS posted FROM cpay)
SELECT CAST(date_trunc('month', posted) AS DATE) AS posting_month,
       CAST(count_if(payment_date IS NOT NULL) AS BIGINT) AS posted_count,
       CAST(count_if(payment_date IS NOT NULL AND CAST(posted AS DATE) - payment_date > 30) AS BIGINT) AS late_count,
       coalesce(sum(CASE WHEN payment_date IS NOT NULL AND CAST(posted AS DATE) - payment_date > 30
                         THEN payment_amount END), 0.0) AS late_amount
FROM t WHERE posted IS NOT NULL GROUP BY 1"""

PAYMENT_REVERSAL_REPORT = "WITH " + CLEANSED_PAYMENTS + """,
t AS (SELECT *, """ + _ts("update_timestamp") + """ AS ts FROM cpay),
tp AS (SELECT *, min(CASE WHEN payment_status = 'PAID' THEN ts END) OVER (PARTITION BY payment_id) AS first_paid
       FROM t WHERE ts IS NOT NULL),
rev AS (SELECT * EXCLUDE (rn_) FROM (
          SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ts, """ + ", ".join(
    c + " ASC NULLS LAST" for c in PAYMENT_TIES.split(", ")) + """) AS rn_
          FROM tp WHERE payment_status IN ('REVERSED', 'RETURNED', 'BOUNCED') AND ts > first_paid) WHERE rn_ = 1)
SELECT CAST(date_trunc('month', ts) AS DATE) AS reversal_month, CAST(count(*) AS BIGINT) AS reversal_count,
       coalesce(sum(coalesce(payment_amount, 0.0)), 0.0) AS reversed_amount
FROM rev GROUP BY 1"""

COLLECTION_RATE_MONTHLY = "WITH " + CLEANSED_PAYMENTS + "," + CLEANSED_SCHEDULES + """,
due AS (SELECT date_trunc('month', due_date) AS month, sum(coalesce(amount_due, 0.0)) AS amount_due
        FROM csch WHERE due_date IS NOT NULL GROUP BY 1),
paid AS (SELECT date_trunc('month', payment_date) AS month, sum(payment_amount) AS amount_collected
         FROM dpay WHERE payment_status = 'PAID' AND payment_date IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(due.month, paid.month) AS DATE) AS month, coalesce(amount_due, 0.0) AS amount_due,
       coalesce(amount_collected, 0.0) AS amount_collected,
       CASE WHEN coalesce(amount_due, 0.0) <> 0 THEN coalesce(amount_collected, 0.0) / amount_due END AS collection_rate
FROM due FULL OUTER JOIN paid ON due.month = paid.month"""

ARREARS_BY_POLICY = "WITH " + CLEANSED_PAYMENTS + "," + CLEANSED_SCHEDULES + """,
due AS (SELECT policy_id, sum(coalesce(amount_due, 0.0)) AS amount_due FROM csch
        WHERE policy_id IS NOT NULL AND due_date <= """ + RUN_DATE + """ GROUP BY 1),
paid AS (SELECT policy_id, sum(payment_amount) AS amount_paid FROM dpay
         WHERE payment_status = 'PAID' AND payment_date <= """ + RUN_DATE + """ AND policy_id IS NOT NULL GROUP BY 1)
SELECT due.policy_id, amount_due, coalesce(amount_paid, 0.0) AS amount_paid,
       greatest(amount_due - coalesce(amount_paid, 0.0), 0.0) AS arrears
FROM due LEFT JOIN paid ON due.policy_id = paid.policy_id"""

DORMANT_POLICIES = PIPELINE + "," + CLEANSED_PAYMENTS + """,
pp AS (SELECT policy_id, max(payment_date) AS last_paid_date,
              count_if(payment_date > """ + RUN_DATE + """ - INTERVAL 90 DAY) AS recent
       FROM dpay WHERE payment_status = 'PAID' AND payment_date <= """ + RUN_DATE + """ GROUP BY 1)
SELECT d.policy_id, d.customer_id, CAST(pp.last_paid_date AS DATE) AS last_paid_date
FROM detail d LEFT JOIN pp ON d.policy_id = pp.policy_id
WHERE d.policy_status = 'ACTIVE' AND coalesce(pp.recent, 0) = 0"""

POLICY_VERSION_HISTORY = "WITH " + CLEANSED_POLICIES + "," + POLICY_HISTORY + "\nSELECT * FROM hist"

CUSTOMER_HISTORY_SCD2 = "WITH " + CLEANSED_CUSTOMERS + """,
c0 AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY """ + ", ".join(
    c + " ASC NULLS LAST" for c in CUSTOMER_TIES.split(", ")) + """) AS rn_
    FROM (SELECT *, """ + _ts("update_timestamp") + """ AS valid_from FROM cc) WHERE valid_from IS NOT NULL)
  WHERE rn_ = 1)
SELECT customer_id, full_name, gender, email, street_address, city, state_province, postal_code, country,
       """ + _date("date_of_birth") + """ AS date_of_birth, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM c0"""

POLICY_STATUS_TRANSITIONS = "WITH " + CLEANSED_POLICIES + "," + POLICY_HISTORY + """,
pairs AS (SELECT policy_id, lag(policy_status) OVER (PARTITION BY policy_id ORDER BY valid_from) AS from_status,
                 policy_status AS to_status,
                 row_number() OVER (PARTITION BY policy_id ORDER BY valid_from) AS n FROM hist)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transition_count,
       CAST(count(DISTINCT policy_id) AS BIGINT) AS policy_count
FROM pairs WHERE n > 1 AND from_status <> to_status GROUP BY 1, 2"""

PREMIUM_CHANGE_HISTORY = "WITH " + CLEANSED_POLICIES + "," + POLICY_HISTORY + """,
pairs AS (SELECT policy_id, valid_from, premium_amount,
                 lag(premium_amount) OVER (PARTITION BY policy_id ORDER BY valid_from) AS old_premium,
                 row_number() OVER (PARTITION BY policy_id ORDER BY valid_from) AS n FROM hist)
SELECT policy_id, valid_from AS changed_at, old_premium, premium_amount AS new_premium,
       premium_amount - old_premium AS change
FROM pairs WHERE n > 1 AND premium_amount IS DISTINCT FROM old_premium"""

PERSISTENCY_13_MONTH = "WITH " + CLEANSED_POLICIES + "," + POLICY_HISTORY + """,
cur AS (SELECT policy_id, effective_date AS start_date FROM hist
        WHERE is_current AND effective_date IS NOT NULL
          AND effective_date <= """ + RUN_DATE + """ - INTERVAL 13 MONTH),
cand AS (SELECT h.policy_id, h.policy_status, h.valid_from, c.start_date,
                row_number() OVER (PARTITION BY h.policy_id ORDER BY h.valid_from DESC) AS rn
         FROM hist h JOIN cur c ON h.policy_id = c.policy_id
         WHERE h.valid_from <= CAST(c.start_date + INTERVAL 13 MONTH AS TIMESTAMP))
SELECT CAST(date_trunc('month', start_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS eligible_count,
       CAST(count_if(policy_status NOT IN ('LAPSED', 'CANCELLED')) AS BIGINT) AS persisted_count,
       count_if(policy_status NOT IN ('LAPSED', 'CANCELLED')) / count(*) AS persistency_rate
FROM cand WHERE rn = 1 GROUP BY 1"""

PREMIUM_AS_OF_PAYMENT = "WITH " + CLEANSED_POLICIES + "," + POLICY_HISTORY + "," + CLEANSED_PAYMENTS + """,
ev AS (SELECT payment_id, policy_id, payment_date, payment_amount FROM dpay
       WHERE policy_id IS NOT NULL AND payment_date IS NOT NULL),
m AS (SELECT ev.payment_id, h.policy_status, h.premium_amount,
             row_number() OVER (PARTITION BY ev.payment_id ORDER BY h.valid_from DESC) AS rn
      FROM ev JOIN hist h ON ev.policy_id = h.policy_id AND CAST(h.valid_from AS DATE) <= ev.payment_date)
SELECT ev.payment_id, ev.policy_id, ev.payment_date, ev.payment_amount, m.policy_status, m.premium_amount
FROM ev LEFT JOIN m ON ev.payment_id = m.payment_id AND m.rn = 1"""

ENDORSEMENT_PREMIUM_IMPACT = """
WITH e AS (SELECT * EXCLUDE (rn_) FROM (
             SELECT *, row_number() OVER (PARTITION BY endorsement_id ORDER BY landing_date) AS rn_
             FROM endorsements_raw WHERE policy_id IS NOT NULL) WHERE rn_ = 1)
SELECT policy_id, CAST(count(*) AS BIGINT) AS endorsement_count,
       coalesce(sum(premium_change), 0.0) AS net_premium_change, max(update_timestamp) AS last_change_at
FROM e GROUP BY policy_id"""

ENDORSEMENT_DAILY_COUNTS = """
SELECT CAST(timezone('UTC', update_timestamp) AS DATE) AS change_date,
       replace(trim(upper(endorsement_type), ' '), ' ', '_') AS endorsement_type,
       CAST(count(DISTINCT endorsement_id) AS BIGINT) AS endorsement_count
FROM endorsements_raw GROUP BY 1, 2"""

LAGGED_LANDING_READ = """
SELECT * FROM endorsements_raw WHERE landing_date = (SELECT max(landing_date) FROM endorsements_raw)"""

MONTHLY_NEW_ENROLLMENTS = "WITH " + CLEANSED_POLICIES + """
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS effective_month, CAST(count(*) AS BIGINT) AS policy_count,
       sum(premium_amount) AS total_premium
FROM dd GROUP BY 1"""

LAPSE_RATE_BY_COHORT = "WITH " + CLEANSED_POLICIES + """
SELECT CAST(year(effective_date) AS INTEGER) AS effective_year, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(count_if(policy_status = 'LAPSED') AS BIGINT) AS lapsed_count,
       count_if(policy_status = 'LAPSED') / count(*) AS lapse_rate
FROM dd GROUP BY 1"""

ENROLLMENT_BY_STATE = PIPELINE + """
SELECT trim(upper(state_province), ' ') AS state, policy_status, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count, sum(premium_amount) AS total_premium
FROM detail GROUP BY 1, 2"""

CUSTOMER_AGE_BAND_SUMMARY = PIPELINE + """,
aged AS (SELECT *, year(processing_date) - year(date_of_birth)
                   - CASE WHEN month(processing_date) < month(date_of_birth)
                            OR (month(processing_date) = month(date_of_birth)
                                AND day(processing_date) < day(date_of_birth)) THEN 1 ELSE 0 END AS age
         FROM detail)
SELECT CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'UNKNOWN'
            WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS policy_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       avg(premium_amount) AS average_premium
FROM aged GROUP BY 1"""

MULTI_POLICY_CUSTOMERS = PIPELINE + """
SELECT customer_id, any_value(full_name) AS full_name, CAST(count(*) AS BIGINT) AS policy_count,
       sum(premium_amount) AS total_premium, CAST(count(DISTINCT policy_status) AS BIGINT) AS status_count
FROM detail GROUP BY customer_id HAVING count(*) >= 2"""

TOP_CUSTOMERS_BY_PREMIUM = PIPELINE + """,
pc AS (SELECT customer_id, any_value(full_name) AS full_name, sum(premium_amount) AS total_premium,
              CAST(count(*) AS BIGINT) AS policy_count FROM detail GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_premium DESC, customer_id) AS INTEGER) AS rank,
       customer_id, full_name, total_premium, policy_count
FROM pc ORDER BY total_premium DESC, customer_id LIMIT 100"""

_WITH_TYPE = PIPELINE + "," + CLEANSED_COVERAGES + """,
typed AS (SELECT d.*, c.coverage_type FROM detail d LEFT JOIN ccov c ON d.coverage_id = c.coverage_id)"""

PREMIUM_BY_COVERAGE_TYPE = _WITH_TYPE + """
SELECT coverage_type, CAST(count(*) AS BIGINT) AS policy_count, sum(premium_amount) AS total_premium,
       sum(premium_amount) / count(*) AS average_premium
FROM typed GROUP BY coverage_type"""

STATUS_BY_COVERAGE_PIVOT = _WITH_TYPE + """
SELECT coverage_type,
       CAST(count_if(policy_status = 'ACTIVE') AS BIGINT) AS active,
       CAST(count_if(policy_status = 'PENDING') AS BIGINT) AS pending,
       CAST(count_if(policy_status = 'EXPIRED') AS BIGINT) AS expired,
       CAST(count_if(policy_status = 'LAPSED') AS BIGINT) AS lapsed,
       CAST(count_if(policy_status = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count_if(policy_status NOT IN ('ACTIVE', 'PENDING', 'EXPIRED', 'LAPSED', 'CANCELLED')) AS BIGINT)
         AS other_status
FROM typed GROUP BY coverage_type"""

CUSTOMER_360 = PIPELINE + "," + CLEANSED_PAYMENTS + """,
pc AS (SELECT customer_id, count(*) AS policy_count, count_if(policy_status = 'ACTIVE') AS active_policy_count,
              sum(premium_amount) AS total_premium FROM detail GROUP BY 1),
pay AS (SELECT d.customer_id, count(*) AS payment_count,
               sum(CASE WHEN p.payment_status = 'PAID' THEN p.payment_amount END) AS amount_paid
        FROM dpay p JOIN detail d ON p.policy_id = d.policy_id GROUP BY 1),
endo AS (SELECT d.customer_id, count(DISTINCT e.endorsement_id) AS endorsement_count
         FROM endorsements_raw e JOIN detail d ON e.policy_id = d.policy_id GROUP BY 1)
SELECT dim.customer_id, dim.full_name,
       CAST(coalesce(pc.policy_count, 0) AS BIGINT) AS policy_count,
       CAST(coalesce(pc.active_policy_count, 0) AS BIGINT) AS active_policy_count,
       coalesce(pc.total_premium, 0.0) AS total_premium,
       CAST(coalesce(pay.payment_count, 0) AS BIGINT) AS payment_count,
       coalesce(pay.amount_paid, 0.0) AS amount_paid,
       CAST(coalesce(endo.endorsement_count, 0) AS BIGINT) AS endorsement_count
FROM dim LEFT JOIN pc ON dim.customer_id = pc.customer_id
LEFT JOIN pay ON dim.customer_id = pay.customer_id
LEFT JOIN endo ON dim.customer_id = endo.customer_id"""

CUSTOMER_DUPLICATES_BY_EMAIL = "WITH " + CLEANSED_CUSTOMERS + """
SELECT email, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM dim WHERE email IS NOT NULL AND regexp_matches(email, '(?s).@.')
GROUP BY email HAVING count(DISTINCT customer_id) >= 2"""

POLICY_FACT = PIPELINE + FACT + "\nSELECT * FROM fact"

SUMMARY_MART = PIPELINE + FACT + """
SELECT processing_date AS summary_date, policy_status, CAST(count(policy_id) AS BIGINT) AS total_policies,
       CAST(sum(premium_amount) AS DECIMAL(18, 2)) AS total_premium_value,
       CAST(round(sum(premium_amount) / count(*), 2) AS DECIMAL(12, 2)) AS average_premium,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customer_count
FROM fact GROUP BY 1, 2"""

QUARTERLY_ENROLLMENT_REPORT = PIPELINE + FACT + """
SELECT CAST(year(effective_date) AS INTEGER) AS effective_year, CAST(quarter(effective_date) AS INTEGER)
         AS effective_quarter, policy_status, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(sum(premium_amount) AS DECIMAL(18, 2)) AS total_premium
FROM fact GROUP BY 1, 2, 3"""

PREMIUM_ROLLUP_YEAR_STATUS = PIPELINE + FACT + """
SELECT CAST(grouping(y, policy_status) AS INTEGER) - CASE WHEN grouping(y, policy_status) = 3 THEN 1 ELSE 0 END
         AS level,
       y AS effective_year, policy_status, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(sum(premium_amount) AS DECIMAL(18, 2)) AS total_premium
FROM (SELECT CAST(year(effective_date) AS INTEGER) AS y, * FROM fact)
GROUP BY ROLLUP (y, policy_status)"""

# Built warehouse state: twelve run dates ending today, each a full snapshot.
_DAYS = "(SELECT " + RUN_DATE + " - INTERVAL (i) DAY AS d FROM range(12) t(i))"

PREMIUM_TREND_BY_PROCESSING_DATE = PIPELINE + FACT + """
SELECT CAST(days.d AS DATE) AS processing_date, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(sum(premium_amount) AS DECIMAL(18, 2)) AS total_premium
FROM fact, """ + _DAYS + """ days GROUP BY days.d"""

RECENT_LOAD_SIZES = PIPELINE + """
SELECT CAST(days.d AS DATE) AS processing_date, CAST((SELECT count(*) FROM detail) AS BIGINT) AS row_count
FROM """ + _DAYS + """ days ORDER BY 1 DESC LIMIT 10"""

LIST_FACT_PARTITIONS = "SELECT CAST(d AS DATE) AS processing_date FROM " + _DAYS + " days"

ONE_DAY_SUMMARY = SUMMARY_MART

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count "
    f"FROM {t}"
    for t, cols in (
        ("policies_raw", POLICY_TIES.replace("customer_id", "policy_id, customer_id", 1)),
        ("customers_raw", "customer_id, " + CUSTOMER_TIES),
        ("payments_raw", "payment_id, " + PAYMENT_TIES),
        ("coverages_raw", "coverage_id, product_code, coverage_type, description, coverage_limit"),
        ("schedules_raw", "schedule_id, policy_id, installment, due_date, amount_due, frequency"),
        ("endorsements_raw", "endorsement_id, policy_id, endorsement_type, premium_change, update_timestamp, "
                             "landing_date, details"),
    ) for c in cols.split(", "))

UNREADABLE_DATE_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null_count, "
    f"CAST(count_if({c} IS NOT NULL AND ({_date(c)}) IS NULL) AS BIGINT) AS unreadable_count FROM {t}"
    for t, cols in (("policies_raw", ("effective_date", "end_date", "update_timestamp")),
                    ("customers_raw", ("date_of_birth", "update_timestamp")),
                    ("payments_raw", ("payment_date", "update_timestamp")),
                    ("schedules_raw", ("due_date",))) for c in cols)

REFERENTIAL_INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count_if(c.{col} IS NULL) AS BIGINT) AS null_refs, "
    f"CAST(count_if(c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) "
    f"AS BIGINT) AS dangling_rows, "
    f"CAST(count(DISTINCT CASE WHEN c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"THEN c.{col} END) AS BIGINT) AS dangling_keys FROM {child} c"
    for child, col, parent, pcol in (
        ("policies_raw", "customer_id", "customers_raw", "customer_id"),
        ("policies_raw", "coverage_id", "coverages_raw", "coverage_id"),
        ("payments_raw", "policy_id", "policies_raw", "policy_id"),
        ("schedules_raw", "policy_id", "policies_raw", "policy_id"),
        ("endorsements_raw", "policy_id", "policies_raw", "policy_id")))

DUPLICATE_ROW_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows, "
    f"CAST((SELECT count(*) FROM {t} WHERE {k} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) "
    f"AS BIGINT) AS repeated_keys"
    for t, k in (("policies_raw", "policy_id"), ("customers_raw", "customer_id"), ("payments_raw", "payment_id"),
                 ("coverages_raw", "coverage_id"), ("schedules_raw", "schedule_id"),
                 ("endorsements_raw", "endorsement_id")))

RAW_TABLE_IMPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("policies_raw", "customers_raw", "payments_raw", "coverages_raw", "schedules_raw", "endorsements_raw"))

MODULO_SLICED_IMPORT = "SELECT * FROM policies_raw"
QUERY_IMPORT_POLICIES = "SELECT policy_id, customer_id, coverage_details, premium_amount, effective_date FROM policies_raw"

# The merge law: the merged table equals keep-latest over every row with a
# readable update time, whatever the cut-off.
INCREMENTAL_POLICY_MERGE = "WITH " + CLEANSED_POLICIES.replace(
    "dd AS (", "readable AS (SELECT * FROM valid WHERE (" + _ts("update_timestamp") + ") IS NOT NULL),\ndd_all AS (") + """,
dd2 AS (""" + _latest("readable", "policy_id", POLICY_TIES) + """)
SELECT * FROM dd2"""

INCREMENTAL_CUSTOMER_MERGE = "WITH " + CLEANSED_CUSTOMERS.replace(
    "FROM customers_raw)", "FROM customers_raw WHERE (" + _ts("update_timestamp") + ") IS NOT NULL)") + """
SELECT * FROM dim"""


# Streaming jobs: after the whole feed has arrived, each equals its batch twin.
STREAMING_ENDORSEMENT_LANDING = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY endorsement_id ORDER BY landing_date) AS rn_ FROM endorsements_raw)
WHERE rn_ = 1"""

STREAMING_POLICY_UPSERT = DEDUP_POLICIES_JOB

STREAMING_PAYMENT_DAILY_TOTALS = "WITH " + CLEANSED_PAYMENTS + """
SELECT payment_date, CAST(count(*) AS BIGINT) AS payment_count,
       coalesce(sum(CASE WHEN payment_status = 'PAID' THEN payment_amount END), 0.0) AS paid_amount
FROM dpay WHERE payment_date IS NOT NULL GROUP BY payment_date"""

STREAMING_VALIDATION_COUNTS = "WITH " + CLEANSED_POLICIES + """
SELECT code AS error_code, CAST(count(r.validation_errors) AS BIGINT) AS row_count
FROM (VALUES ('NegativePremium'), ('InvalidDateSequence'), ('NullPolicyStatus'), ('NullPolicyId')) codes(code)
LEFT JOIN rejected r ON list_contains(r.validation_errors, code)
GROUP BY code
UNION ALL
SELECT 'Valid', CAST(count(*) AS BIGINT) FROM valid"""


PREMIUM_IN_FORCE_MONTHLY = "WITH " + CLEANSED_POLICIES + """,
months AS (
  SELECT DISTINCT last_day(CAST(m AS DATE)) AS month_end
  FROM range((SELECT CAST(date_trunc('month', min(effective_date)) AS TIMESTAMP) FROM dd),
             CAST(""" + RUN_DATE + """ AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))
SELECT months.month_end, CAST(count(dd.policy_id) AS BIGINT) AS policies_in_force,
       CAST(coalesce(sum(CAST(CAST(dd.premium_amount AS VARCHAR) AS DECIMAL(18, 2))), 0) AS DECIMAL(20, 2)) AS premium_in_force
FROM months LEFT JOIN dd ON dd.effective_date <= months.month_end
                        AND (dd.end_date IS NULL OR dd.end_date > months.month_end)
GROUP BY months.month_end"""


LANDING_LATENCY_REPORT = """
WITH e AS (
  SELECT *, datediff('day', CAST(timezone('UTC', update_timestamp) AS DATE), landing_date) AS delay,
         min(landing_date) OVER (PARTITION BY endorsement_id) AS first_landing
  FROM endorsements_raw)
SELECT landing_date, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(delay <= 2) AS BIGINT) AS within_sla_count,
       CAST(max(delay) AS INTEGER) AS max_delay_days, avg(delay) AS avg_delay_days,
       CAST(count_if(landing_date > first_landing) AS BIGINT) AS relanded_count
FROM e GROUP BY landing_date"""


PAYMENT_PUNCTUALITY = "WITH " + CLEANSED_PAYMENTS + "," + CLEANSED_SCHEDULES + """,
due AS (
  SELECT policy_id, due_date, row_number() OVER (PARTITION BY policy_id ORDER BY due_date) AS n FROM csch
  WHERE policy_id IS NOT NULL AND due_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-01'),
paid AS (
  SELECT policy_id, payment_date, row_number() OVER (PARTITION BY policy_id ORDER BY payment_date) AS n FROM dpay
  WHERE payment_status = 'PAID' AND payment_date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31' AND payment_amount >= 0)
SELECT due.policy_id, CAST(count(*) AS BIGINT) AS installment_count,
       CAST(count_if(coalesce(payment_date <= due_date + 30, false)) AS BIGINT) AS on_time_count,
       count_if(coalesce(payment_date <= due_date + 30, false)) / count(*) AS punctuality
FROM due LEFT JOIN paid USING (policy_id, n) GROUP BY due.policy_id"""

_SNAPSHOTS = "WITH " + CLEANSED_POLICIES + "," + CLEANSED_CUSTOMERS + "," + POLICY_HISTORY + """,
ends AS (SELECT CAST(date_trunc('month', DATE '2015-01-01' + INTERVAL (i) MONTH) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
         FROM range(144) t(i)),
snap AS (
  SELECT d, policy_id, customer_id, coverage_id, policy_status, effective_date, end_date,
         CAST(CAST(premium_amount AS VARCHAR) AS DECIMAL(12, 2)) AS premium_amount
  FROM hist JOIN ends ON valid_from < d + 1 AND (valid_to IS NULL OR valid_to >= d + 1)
  WHERE customer_id IN (SELECT customer_id FROM dim))"""

HISTORICAL_BACKFILL = _SNAPSHOTS + """
SELECT d AS summary_date, policy_status, CAST(count(policy_id) AS BIGINT) AS total_policies,
       CAST(sum(premium_amount) AS DECIMAL(18, 2)) AS total_premium_value,
       CAST((2 * CAST(sum(premium_amount) * 100 AS BIGINT) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(12, 2))
         AS average_premium,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customer_count
FROM snap GROUP BY 1, 2"""

SNAPSHOT_CHANGES = _SNAPSHOTS + """,
o AS (SELECT * FROM snap WHERE d = DATE '2026-11-30'), n AS (SELECT * FROM snap WHERE d = DATE '2026-12-31'),
c AS (
  SELECT coalesce(o.policy_id, n.policy_id) AS policy_id,
         CASE WHEN o.d IS NULL THEN 'ADDED' WHEN n.d IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
         CASE WHEN o.d IS NULL OR n.d IS NULL THEN [] ELSE list_filter([""" + ", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
    for c in ("customer_id", "coverage_id", "policy_status", "premium_amount", "effective_date", "end_date")) + """],
           lambda x: x IS NOT NULL) END AS changed_columns
  FROM o FULL JOIN n USING (policy_id))
SELECT * FROM c WHERE change_type <> 'CHANGED' OR len(changed_columns) > 0"""

HIDDEN_POLICY_UPDATES = "WITH " + CLEANSED_POLICIES + """,
timed AS (SELECT *, """ + _ts("update_timestamp") + """ AS ts FROM fl WHERE policy_id IS NOT NULL),
good AS (SELECT policy_id, max(ts) AS valid_at FROM timed WHERE len(validation_errors) = 0 GROUP BY 1),
bad AS (SELECT policy_id, max(ts) AS rejected_at FROM timed WHERE len(validation_errors) > 0 GROUP BY 1),
codes AS (
  SELECT bad.policy_id, list_distinct(flatten(list(validation_errors))) AS broken
  FROM bad JOIN timed ON timed.policy_id = bad.policy_id AND len(validation_errors) > 0
       AND (rejected_at IS NULL OR ts = rejected_at) GROUP BY 1)
SELECT policy_id, good.policy_id IS NOT NULL AS has_valid_version,
       timezone('UTC', valid_at) AS valid_version_at, timezone('UTC', rejected_at) AS rejected_version_at,
       list_filter(['NegativePremium', 'InvalidDateSequence', 'NullPolicyStatus', 'NullPolicyId'],
                   lambda x: list_contains(broken, x)) AS validation_errors
FROM bad JOIN codes USING (policy_id) LEFT JOIN good USING (policy_id)
WHERE good.policy_id IS NULL OR rejected_at > valid_at OR (rejected_at IS NOT NULL AND valid_at IS NULL)"""



def load_all() -> dict[str, str]:
    """Query name -> expected-result SQL, for every query stated here."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and isinstance(value, str) and value.lstrip().upper().startswith(("WITH", "SELECT"))
            and name.lower() in QUERY_NAMES}


QUERY_NAMES = {
    "cleanse_policies_job", "cleanse_customers_job", "validate_policies_job", "policy_quarantine",
    "dedup_policies_job", "customer_dimension", "publish_policy_detail", "daily_policy_summary",
    "daily_policy_run", "rerun_daily_publish", "validation_counts", "validation_error_counts",
    "orphan_policies", "stage_reconciliation", "cleanse_payments", "dedup_payments", "cleanse_schedules",
    "cleanse_coverages", "validate_payments", "payment_history_per_policy", "payment_method_mix",
    "late_payment_postings", "payment_reversal_report", "collection_rate_monthly", "arrears_by_policy",
    "dormant_policies", "policy_version_history", "customer_history_scd2", "policy_status_transitions",
    "premium_change_history", "persistency_13_month", "premium_as_of_payment", "endorsement_premium_impact",
    "endorsement_daily_counts", "lagged_landing_read", "monthly_new_enrollments", "lapse_rate_by_cohort",
    "enrollment_by_state", "customer_age_band_summary", "multi_policy_customers", "top_customers_by_premium",
    "premium_by_coverage_type", "status_by_coverage_pivot", "customer_360", "customer_duplicates_by_email",
    "policy_fact", "summary_mart", "quarterly_enrollment_report", "premium_rollup_year_status",
    "premium_trend_by_processing_date", "recent_load_sizes", "list_fact_partitions", "one_day_summary",
    "column_profile", "unreadable_date_report", "referential_integrity_report", "duplicate_row_report",
    "raw_table_import", "modulo_sliced_import", "query_import_policies", "incremental_policy_merge",
    "incremental_customer_merge", "streaming_endorsement_landing", "streaming_policy_upsert",
    "streaming_payment_daily_totals", "streaming_validation_counts", "premium_in_force_monthly",
    "landing_latency_report", "payment_punctuality", "historical_backfill", "snapshot_changes", "hidden_policy_updates",
}
