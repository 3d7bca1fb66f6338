"""Reference SQL (DuckDB dialect) stating what the core queries return.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with the
Spark jobs.  They restate the rules independently of the Spark code: JSON is
typed with DuckDB's JSON functions, and versions, validation, reconciliation
and classification are written as plain SQL.  Evaluation date: 2024-12-31.
"""

from __future__ import annotations

AS_OF = "DATE '2024-12-31'"

# Parsed feed rows: kind of each field as DuckDB's json_type names it, and its text.
_FIELD = """
    CASE WHEN is_object THEN coalesce(json_type(body, '$.{f}'), 'ABSENT') END AS {a}_type,
    CASE WHEN is_object THEN json_extract_string(body, '$.{f}') END AS {a}_text"""


def _fields(pairs: list[tuple[str, str]]) -> str:
    return ",".join(_FIELD.format(f=f, a=a) for f, a in pairs)


TX_FIELDS = [
    ("transaction_id", "tid"), ("customer_id", "cust"), ("amount", "amount"), ("currency", "cur"),
    ("transaction_date", "td"), ("due_date", "dd"), ("payment_terms", "terms"), ("status", "st"),
    ("metadata", "meta"), ("metadata.product_category", "cat"), ("metadata.sales_rep", "rep"),
    ("metadata.channel", "ch"), ("metadata.discount_applied", "disc"), ("metadata.installments", "inst"),
]
PAY_FIELDS = [
    ("payment_id", "pid"), ("transaction_id", "tid"), ("customer_id", "cust"), ("amount_paid", "amount"),
    ("currency", "cur"), ("payment_date", "pd"), ("payment_method", "pm"), ("payment_type", "ptype"),
    ("status", "st"), ("metadata", "meta"), ("metadata.processor", "proc"), ("metadata.fee_amount", "fee"),
    ("metadata.reference_number", "ref"), ("metadata.ip_address", "ip"), ("metadata.user_agent", "ua"),
]

_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def _money(prefix: str) -> str:
    """Two-place decimal from a JSON number or numeric text, half away from zero."""
    return (
        f"CASE WHEN {prefix}_type IN {_NUM_TYPES} THEN TRY_CAST(round(TRY_CAST({prefix}_text AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) "
        f"WHEN {prefix}_type = 'VARCHAR' AND regexp_full_match(trim({prefix}_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({prefix}_text) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END"
    )


def _date(prefix: str) -> str:
    return (
        f"CASE WHEN {prefix}_type = 'VARCHAR' AND regexp_full_match({prefix}_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00)?') "
        f"THEN TRY_CAST(substr({prefix}_text, 1, 10) AS DATE) END"
    )


def _str(prefix: str) -> str:
    return f"CASE WHEN {prefix}_type = 'VARCHAR' THEN {prefix}_text END"


def _nonempty(prefix: str) -> str:
    return f"CASE WHEN {prefix}_type = 'VARCHAR' AND trim({prefix}_text) <> '' THEN {prefix}_text END"


def _datetime_form(prefix: str) -> str:
    return (
        f"coalesce({prefix}_type = 'VARCHAR' AND regexp_full_match({prefix}_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T00:00:00') "
        f"AND TRY_CAST(substr({prefix}_text, 1, 10) AS DATE) IS NOT NULL, false)"
    )


def _flags(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in pairs)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


FEEDS = f"""
files AS (
    SELECT source_file, min(arrived_at) AS arrived_at FROM feed_files GROUP BY source_file
),
tx_rows AS (
    SELECT t.source_file, t.record_no, t.body, f.arrived_at, md5(t.body) AS content_id,
           coalesce(try(json_valid(t.body)) AND try(json_type(t.body)) = 'OBJECT', false) AS is_object
    FROM transaction_feed t LEFT JOIN files f USING (source_file)
),
tx_parsed AS (
    SELECT *, {_fields(TX_FIELDS)}
    FROM tx_rows
),
pay_rows AS (
    SELECT p.source_file, p.record_no, p.body, f.arrived_at, md5(p.body) AS content_id,
           coalesce(try(json_valid(p.body)) AND try(json_type(p.body)) = 'OBJECT', false) AS is_object
    FROM payment_feed p LEFT JOIN files f USING (source_file)
),
pay_parsed AS (
    SELECT *, {_fields(PAY_FIELDS)}
    FROM pay_rows
)"""

INGEST = f"""
tx_keyed AS (
    SELECT *, coalesce('i:' || {_nonempty('tid')}, 'h:' || content_id) AS rec_key FROM tx_parsed
),
tx_bodies AS (
    SELECT rec_key, content_id, min((arrived_at, source_file, record_no)) AS first_arrival, count(*) AS n_rows,
           any_value(source_file) AS any_file
    FROM tx_keyed GROUP BY rec_key, content_id
),
tx_latest AS (
    SELECT b.rec_key, b.content_id, b.first_arrival FROM tx_bodies b
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY first_arrival DESC) = 1
),
tx_latest_rows AS (
    SELECT k.* FROM tx_keyed k JOIN tx_latest l
      ON k.rec_key = l.rec_key AND k.content_id = l.content_id
     AND (k.arrived_at, k.source_file, k.record_no) = l.first_arrival
),
tx_typed0 AS (
    SELECT rec_key, content_id, is_object,
           {_nonempty('tid')} AS transaction_id,
           {_nonempty('cust')} AS customer_id,
           {_money('amount')} AS amount,
           nullif(upper(trim({_str('cur')})), '') AS currency,
           {_date('td')} AS td0, {_date('dd')} AS dd0,
           CASE WHEN regexp_full_match({_str('terms')}, '[0-9]+_days')
                 AND TRY_CAST(regexp_extract({_str('terms')}, '^([0-9]+)_days$', 1) AS INTEGER) > 0
                THEN TRY_CAST(regexp_extract({_str('terms')}, '^([0-9]+)_days$', 1) AS INTEGER) END AS terms_days,
           lower(trim({_str('st')})) AS status0,
           {_str('st')} AS status_raw, {_str('cur')} AS currency_raw,
           amount_type = 'VARCHAR' AS amount_as_text,
           {_datetime_form('td')} AS td_datetime, {_datetime_form('dd')} AS dd_datetime,
           coalesce(meta_type <> 'OBJECT', false) AS metadata_missing,
           {_str('cat')} AS product_category, {_str('rep')} AS sales_rep, {_str('ch')} AS channel,
           CASE WHEN disc_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(disc_text AS INTEGER) END AS discount_applied,
           CASE WHEN inst_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(inst_text AS INTEGER) END AS installments
    FROM tx_latest_rows
),
tx_typed AS (
    SELECT *,
           CASE WHEN NOT is_object THEN ['malformed'] ELSE {_flags([
               ("transaction_id IS NULL", "missing_transaction_id"),
               ("customer_id IS NULL", "missing_customer_id"),
               ("amount IS NULL OR amount <= 0", "bad_amount"),
               ("transaction_date IS NULL OR due_date IS NULL", "bad_date"),
               ("coalesce(status0 NOT IN ('pending', 'completed', 'cancelled', 'refunded'), true)", "bad_status"),
           ])} END AS reasons,
           {_flags([
               ("amount_as_text", "amount_as_text"),
               ("currency_raw IS NOT NULL AND currency IS NULL", "currency_empty"),
               ("currency IS NOT NULL AND currency NOT IN ('BRL', 'USD', 'EUR')", "currency_unknown"),
               ("currency_raw <> coalesce(currency, '')", "currency_normalised"),
               ("status_raw <> status0", "status_normalised"),
               ("td0 IS NULL AND transaction_date IS NOT NULL", "transaction_date_repaired"),
               ("dd0 IS NULL AND due_date IS NOT NULL", "due_date_repaired"),
               ("td_datetime", "transaction_date_datetime"),
               ("dd_datetime", "due_date_datetime"),
               ("td0 IS NOT NULL AND dd0 IS NOT NULL AND terms_days IS NOT NULL AND CAST(td0 + terms_days AS DATE) <> dd0", "due_date_disagrees_with_terms"),
               ("metadata_missing", "metadata_missing"),
           ])} AS warnings
    FROM (
        SELECT *,
               coalesce(td0, CASE WHEN terms_days IS NOT NULL THEN CAST(dd0 - terms_days AS DATE) END) AS transaction_date,
               coalesce(dd0, CASE WHEN terms_days IS NOT NULL THEN CAST(td0 + terms_days AS DATE) END) AS due_date,
               CASE WHEN status0 IN ('pending', 'completed', 'cancelled', 'refunded') THEN status0 END AS status
        FROM tx_typed0
    )
),
transactions AS (
    SELECT transaction_id, customer_id, amount, currency, transaction_date, due_date, terms_days, status,
           product_category, sales_rep, channel, discount_applied, installments, warnings
    FROM tx_typed WHERE len(reasons) = 0
),
tx_lookup AS (
    SELECT transaction_id AS tx_id, len(reasons) = 0 AS tx_accepted, customer_id AS tx_customer_id,
           currency AS tx_currency, transaction_date AS tx_date
    FROM tx_typed WHERE transaction_id IS NOT NULL
),
pay_keyed AS (
    SELECT *, coalesce('i:' || {_nonempty('pid')}, 'h:' || content_id) AS rec_key FROM pay_parsed
),
pay_bodies AS (
    SELECT rec_key, content_id, min((arrived_at, source_file, record_no)) AS first_arrival, count(*) AS n_rows
    FROM pay_keyed GROUP BY rec_key, content_id
),
pay_latest AS (
    SELECT rec_key, content_id, first_arrival FROM pay_bodies
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY first_arrival DESC) = 1
),
pay_latest_rows AS (
    SELECT k.* FROM pay_keyed k JOIN pay_latest l
      ON k.rec_key = l.rec_key AND k.content_id = l.content_id
     AND (k.arrived_at, k.source_file, k.record_no) = l.first_arrival
),
pay_typed0 AS (
    SELECT rec_key, content_id, is_object,
           {_nonempty('pid')} AS payment_id,
           CASE WHEN is_object THEN {_nonempty('tid')} END AS transaction_id,
           trim({_nonempty('cust')}) AS own_customer,
           nullif(upper(trim({_str('cur')})), '') AS own_currency,
           {_money('amount')} AS amount_paid,
           {_date('pd')} AS payment_date,
           lower(trim({_str('pm')})) AS payment_method,
           {_str('pm')} AS method_raw, {_str('st')} AS status_raw,
           amount_type = 'VARCHAR' AS amount_as_text, {_datetime_form('pd')} AS pd_datetime,
           coalesce(meta_type <> 'OBJECT', false) AS metadata_missing,
           {_str('ptype')} AS payment_type,
           CASE WHEN regexp_full_match({_str('ptype')}, 'partial_[0-9]+')
                 AND TRY_CAST(regexp_extract({_str('ptype')}, '^partial_([0-9]+)$', 1) AS INTEGER) > 0
                THEN TRY_CAST(regexp_extract({_str('ptype')}, '^partial_([0-9]+)$', 1) AS INTEGER) END AS installment,
           lower(trim({_str('st')})) AS status0,
           {_str('proc')} AS processor, {_money('fee')} AS fee_amount, {_str('ref')} AS reference_number,
           {_str('ip')} AS ip_address, {_str('ua')} AS user_agent
    FROM pay_latest_rows
),
pay_typed AS (
    SELECT p.*,
           coalesce(p.own_customer, l.tx_customer_id) AS customer_id,
           coalesce(p.own_currency, l.tx_currency) AS currency,
           CASE WHEN p.status0 IN ('completed', 'processing', 'failed') THEN p.status0 END AS status,
           CASE WHEN NOT p.is_object THEN ['malformed'] ELSE {_flags([
               ("p.payment_id IS NULL", "missing_payment_id"),
               ("p.transaction_id IS NULL", "missing_transaction_id"),
               ("p.amount_paid IS NULL OR p.amount_paid <= 0", "bad_amount"),
               ("p.payment_date IS NULL", "bad_date"),
               ("coalesce(p.status0 NOT IN ('completed', 'processing', 'failed'), true)", "bad_status"),
               ("p.transaction_id IS NOT NULL AND l.tx_id IS NULL", "orphan"),
               ("l.tx_id IS NOT NULL AND NOT l.tx_accepted", "parent_rejected"),
               ("l.tx_accepted AND p.own_customer IS NOT NULL AND p.own_customer <> l.tx_customer_id", "customer_mismatch"),
               ("l.tx_accepted AND p.own_currency IS NOT NULL AND l.tx_currency IS NOT NULL AND p.own_currency <> l.tx_currency", "currency_mismatch"),
               ("l.tx_accepted AND p.payment_date IS NOT NULL AND p.payment_date < l.tx_date", "before_purchase"),
           ])} END AS reasons,
           {_flags([
               ("p.amount_as_text", "amount_as_text"),
               ("p.pd_datetime", "payment_date_datetime"),
               ("p.own_customer IS NULL", "customer_inherited"),
               ("p.own_currency IS NULL", "currency_inherited"),
               ("p.method_raw <> p.payment_method", "payment_method_normalised"),
               ("p.status_raw <> p.status0", "status_normalised"),
               ("p.installment IS NULL AND p.payment_type <> 'full'", "payment_type_unknown"),
               ("p.metadata_missing", "metadata_missing"),
           ])} AS warnings
    FROM pay_typed0 p LEFT JOIN tx_lookup l ON p.transaction_id = l.tx_id
),
payments AS (
    SELECT payment_id, transaction_id, customer_id, amount_paid, currency, payment_date, payment_method,
           payment_type, installment, status, processor, fee_amount, reference_number, ip_address, user_agent, warnings
    FROM pay_typed WHERE len(reasons) = 0
),
quarantine AS (
    SELECT 'transactions' AS dataset, k.source_file, k.record_no, k.body AS raw_json, t.reasons
    FROM tx_keyed k JOIN tx_typed t ON k.rec_key = t.rec_key AND k.content_id = t.content_id
    WHERE len(t.reasons) > 0
    UNION ALL
    SELECT 'payments', k.source_file, k.record_no, k.body, t.reasons
    FROM pay_keyed k JOIN pay_typed t ON k.rec_key = t.rec_key AND k.content_id = t.content_id
    WHERE len(t.reasons) > 0
),
incomplete AS (
    SELECT DISTINCT transaction_id FROM pay_typed
    WHERE len(reasons) > 0 AND transaction_id IS NOT NULL AND (status0 = 'completed' OR status IS NULL)
)"""


def _ledger(as_of: str) -> str:
    return f"""
collectible AS (
    SELECT * FROM transactions WHERE status IN ('pending', 'completed') AND transaction_date <= {as_of}
),
effective AS (
    SELECT p.payment_id, p.transaction_id, p.payment_date, p.amount_paid, p.payment_method, p.fee_amount,
           c.customer_id, c.currency, c.amount, c.due_date,
           row_number() OVER w AS seq,
           sum(p.amount_paid) OVER w AS cumulative_paid
    FROM payments p JOIN collectible c USING (transaction_id)
    WHERE p.status = 'completed' AND p.payment_date <= {as_of}
    WINDOW w AS (PARTITION BY p.transaction_id ORDER BY p.payment_date, p.payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
running AS (
    SELECT *, amount - (cumulative_paid - amount_paid) AS open_before,
           least(amount_paid, greatest(amount - (cumulative_paid - amount_paid), 0)) AS applied,
           amount - cumulative_paid AS remaining
    FROM effective
),
paid AS (
    SELECT transaction_id, sum(amount_paid) AS total_paid, count(*) AS n_payments,
           min(CASE WHEN cumulative_paid >= amount THEN payment_date END) AS settled_date
    FROM running GROUP BY transaction_id
),
settled0 AS (
    SELECT c.transaction_id, c.customer_id, c.currency, c.amount, c.transaction_date, c.due_date,
           c.product_category, c.channel, c.sales_rep,
           coalesce(p.total_paid, 0) AS total_paid, c.amount - coalesce(p.total_paid, 0) AS balance,
           coalesce(p.n_payments, 0) AS n_payments, p.settled_date,
           i.transaction_id IS NOT NULL AS evidence_incomplete
    FROM collectible c LEFT JOIN paid p USING (transaction_id) LEFT JOIN incomplete i USING (transaction_id)
),
events AS (
    SELECT transaction_id, customer_id, payment_id, 'payment' AS kind, due_date, payment_date AS event_date,
           CAST(payment_date - due_date AS INTEGER) AS days_late, CAST(least(amount_paid, open_before) AS DECIMAL(18,2)) AS amount, currency
    FROM running WHERE open_before > 0
    UNION ALL
    SELECT transaction_id, customer_id, NULL, 'open_balance', due_date, {as_of},
           CAST({as_of} - due_date AS INTEGER), CAST(balance AS DECIMAL(18,2)), currency
    FROM settled0 WHERE balance > 0 AND due_date < {as_of} AND NOT evidence_incomplete
),
settled AS (
    SELECT s.*, e.max_days_late, coalesce(e.violating, false) AS has_violation
    FROM settled0 s LEFT JOIN (
        SELECT transaction_id, max(days_late) AS max_days_late,
               bool_or(days_late > 15 AND event_date > CAST({as_of} - INTERVAL 6 MONTH AS DATE) AND event_date <= {as_of}) AS violating
        FROM events GROUP BY transaction_id
    ) e USING (transaction_id)
),
anchors AS (
    SELECT customer_id, min(transaction_date) AS anchor FROM settled GROUP BY customer_id
),
violations AS (
    SELECT e.*, a.anchor,
           e.days_late > 30 AND e.event_date > CAST(a.anchor + INTERVAL 3 MONTH AS DATE) AS severe
    FROM events e JOIN anchors a USING (customer_id)
    WHERE e.days_late > 15 AND e.event_date > CAST({as_of} - INTERVAL 6 MONTH AS DATE) AND e.event_date <= {as_of}
),
customers AS (
    SELECT a.customer_id, {as_of} AS as_of,
           coalesce(bool_or(v.severe), false) AS criterion_1,
           count(v.transaction_id) > 0 AS criterion_2,
           coalesce(bool_or(v.severe), false) OR count(v.transaction_id) > 0 AS inadimplente,
           count(v.transaction_id) AS n_violations,
           max(v.days_late) AS max_days_late
    FROM anchors a LEFT JOIN violations v USING (customer_id)
    GROUP BY a.customer_id
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


BASE = _with(FEEDS, INGEST)
RECONCILED = _with(FEEDS, INGEST, _ledger(AS_OF))

INGEST_TRANSACTIONS_SQL = BASE + "\nSELECT * FROM transactions"
INGEST_PAYMENTS_SQL = BASE + "\nSELECT * FROM payments"
QUARANTINE_RECORDS_SQL = BASE + "\nSELECT * FROM quarantine"
UNPAID_TRANSACTIONS_SQL = BASE + """
SELECT transaction_id, customer_id, amount, currency, due_date, status FROM transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM payments)"""
PAYABLE_TRANSACTIONS_SQL = BASE + """
SELECT transaction_id, customer_id, amount, currency, status, due_date FROM transactions WHERE status <> 'cancelled'"""
AMOUNT_TIERS_SQL = BASE + """
SELECT transaction_id, currency, amount,
       CASE WHEN amount < 2000 THEN 'low' WHEN amount < 10000 THEN 'high' ELSE 'very_high' END AS tier
FROM transactions"""
INSTALLMENT_NUMBERS_SQL = BASE + """
SELECT payment_id, payment_type, installment, coalesce(payment_type = 'full' OR installment IS NOT NULL, false) AS known
FROM payments"""
DUE_DATE_FROM_TERMS_SQL = BASE + """
SELECT transaction_id, transaction_date, terms_days, due_date,
       CAST(transaction_date + terms_days AS DATE) AS derived_due_date,
       CAST(transaction_date + terms_days AS DATE) = due_date AS agrees
FROM transactions"""
PAID_TRANSACTION_IDS_SQL = "WITH " + FEEDS + """
SELECT DISTINCT tid_text AS transaction_id FROM pay_parsed
WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> ''"""
DATASET_SUMMARY_SQL = "WITH " + FEEDS + """
SELECT (SELECT count(*) FROM tx_parsed) AS n_transaction_records,
       (SELECT count(*) FROM pay_parsed) AS n_payment_records,
       (SELECT count(DISTINCT cust_text) FROM tx_parsed WHERE is_object AND cust_type = 'VARCHAR' AND cust_text <> '') AS n_customers,
       (SELECT count(DISTINCT tid_text) FROM tx_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> '') AS n_transactions,
       (SELECT count(DISTINCT tid_text) FROM pay_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> '') AS n_paid_ids,
       (SELECT count(DISTINCT tid_text) FROM tx_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> '')
         - (SELECT count(DISTINCT tid_text) FROM pay_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> '')
         AS unpaid_by_subtraction"""
APPARENT_DELINQUENCY_RATE_SQL = "WITH " + FEEDS + """,
ids AS (SELECT DISTINCT tid_text AS t FROM tx_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> ''),
paid AS (SELECT DISTINCT tid_text AS t FROM pay_parsed WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> '')
SELECT count(*) AS n_transactions, count(*) FILTER (WHERE t NOT IN (SELECT t FROM paid)) AS n_unpaid,
       CAST(round(CAST(100 * count(*) FILTER (WHERE t NOT IN (SELECT t FROM paid)) AS DECIMAL(38,6)) / nullif(count(*), 0), 1) AS DOUBLE) AS pct_unpaid
FROM ids"""
SETTLE_TRANSACTIONS_SQL = RECONCILED + """
SELECT transaction_id, customer_id, currency, amount, transaction_date, due_date,
       CAST(total_paid AS DECIMAL(18,2)) AS total_paid, CAST(balance AS DECIMAL(18,2)) AS balance,
       n_payments, settled_date, evidence_incomplete, max_days_late
FROM settled"""
DELAY_EVENTS_SQL = RECONCILED + "\nSELECT * FROM events"
RUNNING_BALANCE_SQL = RECONCILED + """
SELECT transaction_id, payment_id, CAST(seq AS INTEGER) AS seq, payment_date, amount_paid,
       CAST(cumulative_paid AS DECIMAL(18,2)) AS cumulative_paid, CAST(applied AS DECIMAL(18,2)) AS applied,
       CAST(remaining AS DECIMAL(18,2)) AS remaining
FROM running"""
CUSTOMER_DELINQUENCY_SQL = RECONCILED + "\nSELECT * FROM customers"
DELINQUENCY_RATE_SQL = RECONCILED + """
SELECT {as_of} AS as_of, count(*) AS n_customers, count(*) FILTER (WHERE inadimplente) AS n_delinquent,
       100.0 * count(*) FILTER (WHERE inadimplente) / nullif(count(*), 0) AS pct_delinquent
FROM customers""".replace("{as_of}", AS_OF)
CRITERION_2_CUSTOMERS_SQL = RECONCILED + """
SELECT customer_id, count(*) AS n_events, max(days_late) AS max_days_late, min(event_date) AS first_event_date
FROM violations GROUP BY customer_id"""
CRITERION_1_CUSTOMERS_SQL = RECONCILED + """
SELECT customer_id, count(*) AS n_events, max(days_late) AS max_days_late, min(event_date) AS first_event_date
FROM violations WHERE severe GROUP BY customer_id"""
DELINQUENT_CUSTOMER_VIOLATIONS_SQL = RECONCILED + """
SELECT customer_id, transaction_id, payment_id, kind, due_date, event_date, days_late, amount, currency,
       severe AS criterion_1, true AS criterion_2
FROM violations"""
CUSTOMER_BEHAVIOR_SQL = RECONCILED + """
SELECT customer_id, count(*) AS n_transactions,
       count(*) FILTER (WHERE settled_date <= due_date) AS n_on_time,
       count(*) FILTER (WHERE settled_date > due_date) AS n_late,
       count(*) FILTER (WHERE settled_date IS NULL) AS n_open,
       avg(settled_date - due_date) AS avg_settle_delay,
       max(max_days_late) AS max_days_late
FROM settled GROUP BY customer_id"""
PAYMENT_SCENARIOS_SQL = RECONCILED + """
SELECT transaction_id, customer_id,
       CASE WHEN n_payments = 0 THEN 'no_payment' WHEN balance < 0 THEN 'overpayment'
            WHEN n_payments > 1 OR balance > 0 THEN 'partial_multiple'
            WHEN settled_date > due_date THEN 'full_late' WHEN settled_date < due_date THEN 'early_payment'
            ELSE 'full_on_time' END AS scenario
FROM settled"""
OVERPAYMENTS_SQL = RECONCILED + """
SELECT customer_id, currency, count(*) AS n_transactions, CAST(sum(-balance) AS DECIMAL(18,2)) AS excess
FROM settled WHERE balance < 0 GROUP BY customer_id, currency"""
DELINQUENCY_BY_CATEGORY_SQL = RECONCILED + """
SELECT product_category, count(*) AS n_transactions, count(*) FILTER (WHERE has_violation) AS n_violating,
       count(*) FILTER (WHERE has_violation) / count(*) AS violation_rate
FROM settled GROUP BY product_category"""
DELINQUENCY_BY_CHANNEL_SQL = RECONCILED + """
SELECT channel, count(*) AS n_transactions, count(*) FILTER (WHERE has_violation) AS n_violating,
       count(*) FILTER (WHERE has_violation) / count(*) AS violation_rate
FROM settled GROUP BY channel"""
DELINQUENCY_BY_SALES_REP_SQL = RECONCILED + """
SELECT sales_rep, count(*) AS n_transactions, count(*) FILTER (WHERE has_violation) AS n_violating,
       count(*) FILTER (WHERE has_violation) / count(*) AS violation_rate, count(DISTINCT customer_id) AS n_customers
FROM settled GROUP BY sales_rep"""
DELINQUENCY_SCORE_SQL = RECONCILED + """
SELECT customer_id, count(*) AS n_transactions,
       100.0 * avg(least(greatest(coalesce(max_days_late, 0), 0), 120)) / 120 AS score
FROM settled GROUP BY customer_id"""
CUSTOMER_LTV_SQL = RECONCILED + """
SELECT customer_id, currency, count(*) AS n_payments, CAST(sum(applied) AS DECIMAL(18,2)) AS applied_total,
       CAST(sum(coalesce(fee_amount, 0)) AS DECIMAL(18,2)) AS fees,
       CAST(sum(applied) - sum(coalesce(fee_amount, 0)) AS DECIMAL(18,2)) AS ltv
FROM running GROUP BY customer_id, currency"""
AGING_REPORT_SQL = RECONCILED + """
SELECT currency, bucket, count(*) AS n_transactions, CAST(sum(balance) AS DECIMAL(18,2)) AS open_amount,
       count(*) FILTER (WHERE evidence_incomplete) AS n_incomplete
FROM (
    SELECT *, CASE WHEN age <= 0 THEN 'not_late' WHEN age <= 15 THEN '1_15' WHEN age <= 30 THEN '16_30'
                   WHEN age <= 60 THEN '31_60' WHEN age <= 120 THEN '61_120' ELSE 'over_120' END AS bucket
    FROM (SELECT *, {as_of} - due_date AS age FROM settled WHERE balance > 0)
) GROUP BY currency, bucket""".replace("{as_of}", AS_OF)
PROCESSOR_FEES_SQL = BASE + """
SELECT processor, currency, count(*) AS n_payments, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS gross,
       CAST(sum(coalesce(fee_amount, 0)) AS DECIMAL(18,2)) AS fees,
       CAST(sum(amount_paid) - sum(coalesce(fee_amount, 0)) AS DECIMAL(18,2)) AS net,
       CAST(sum(coalesce(fee_amount, 0)) AS DOUBLE) / nullif(CAST(sum(amount_paid) AS DOUBLE), 0) AS fee_rate
FROM payments WHERE status = 'completed' GROUP BY processor, currency"""

ORACLE_SQL = {
    "ingest_transactions": INGEST_TRANSACTIONS_SQL,
    "ingest_payments": INGEST_PAYMENTS_SQL,
    "quarantine_records": QUARANTINE_RECORDS_SQL,
    "unpaid_transactions": UNPAID_TRANSACTIONS_SQL,
    "payable_transactions": PAYABLE_TRANSACTIONS_SQL,
    "amount_tiers": AMOUNT_TIERS_SQL,
    "installment_numbers": INSTALLMENT_NUMBERS_SQL,
    "due_date_from_terms": DUE_DATE_FROM_TERMS_SQL,
    "paid_transaction_ids": PAID_TRANSACTION_IDS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "apparent_delinquency_rate": APPARENT_DELINQUENCY_RATE_SQL,
    "settle_transactions": SETTLE_TRANSACTIONS_SQL,
    "delay_events": DELAY_EVENTS_SQL,
    "running_balance": RUNNING_BALANCE_SQL,
    "customer_delinquency": CUSTOMER_DELINQUENCY_SQL,
    "delinquency_rate": DELINQUENCY_RATE_SQL,
    "criterion_1_customers": CRITERION_1_CUSTOMERS_SQL,
    "criterion_2_customers": CRITERION_2_CUSTOMERS_SQL,
    "delinquent_customer_violations": DELINQUENT_CUSTOMER_VIOLATIONS_SQL,
    "customer_behavior": CUSTOMER_BEHAVIOR_SQL,
    "payment_scenarios": PAYMENT_SCENARIOS_SQL,
    "overpayments": OVERPAYMENTS_SQL,
    "delinquency_by_category": DELINQUENCY_BY_CATEGORY_SQL,
    "delinquency_by_channel": DELINQUENCY_BY_CHANNEL_SQL,
    "delinquency_by_sales_rep": DELINQUENCY_BY_SALES_REP_SQL,
    "delinquency_score": DELINQUENCY_SCORE_SQL,
    "customer_ltv": CUSTOMER_LTV_SQL,
    "aging_report": AGING_REPORT_SQL,
    "processor_fees": PROCESSOR_FEES_SQL,
}

_FEEDS_ONLY = "WITH " + FEEDS

FLATTEN_METADATA_SQL = _FEEDS_ONLY + f"""
SELECT source_file, record_no, {_str('tid')} AS transaction_id, meta_type = 'OBJECT' AS metadata_present,
       {_str('cat')} AS product_category, {_str('rep')} AS sales_rep, {_str('ch')} AS channel,
       CASE WHEN disc_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(disc_text AS INTEGER) END AS discount_applied,
       CASE WHEN inst_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(inst_text AS INTEGER) END AS installments
FROM tx_parsed WHERE is_object"""


def _per_dataset(select: str) -> str:
    """The same select over both parsed feeds, with the dataset name."""
    return (
        f"SELECT 'transactions' AS dataset, {select} FROM tx_parsed WHERE is_object\n"
        f"UNION ALL\nSELECT 'payments' AS dataset, {select} FROM pay_parsed WHERE is_object"
    )


CLEAN_CURRENCY_SQL = _FEEDS_ONLY + "\n" + _per_dataset(
    f"source_file, record_no, {_str('cur')} AS raw_currency, nullif(upper(trim({_str('cur')})), '') AS currency, "
    f"{_str('cur')} IS NOT NULL AND trim({_str('cur')}) = '' AS was_empty, "
    f"CASE WHEN nullif(upper(trim({_str('cur')})), '') IS NOT NULL "
    f"THEN nullif(upper(trim({_str('cur')})), '') IN ('BRL', 'USD', 'EUR') END AS known"
)
COERCE_AMOUNTS_SQL = _FEEDS_ONLY + "\n" + _per_dataset(
    f"source_file, record_no, CASE WHEN amount_type IN {_NUM_TYPES} THEN 'number' WHEN amount_type = 'VARCHAR' THEN 'text' "
    f"WHEN amount_type = 'NULL' THEN 'null' WHEN amount_type = 'ABSENT' THEN 'absent' ELSE 'other' END AS form, "
    f"{_money('amount')} AS amount_value"
)
CHECK_AMOUNTS_SQL = _FEEDS_ONLY + f""",
amounts AS (
    SELECT 'transactions' AS dataset, source_file, record_no, {_str('tid')} AS record_id, amount_type, {_money('amount')} AS v
    FROM tx_parsed WHERE is_object
    UNION ALL
    SELECT 'payments', source_file, record_no, {_str('pid')}, amount_type, {_money('amount')}
    FROM pay_parsed WHERE is_object
)
SELECT dataset, source_file, record_no, record_id,
       CASE WHEN amount_type = 'ABSENT' THEN 'absent' WHEN amount_type = 'NULL' THEN 'null'
            WHEN v IS NULL THEN 'not_numeric' ELSE 'non_positive' END AS problem
FROM amounts WHERE amount_type IN ('ABSENT', 'NULL') OR v IS NULL OR v <= 0"""
MISSING_FIELDS_SQL = _FEEDS_ONLY + f"""
SELECT * FROM (
    SELECT 'transactions' AS dataset, source_file, record_no, {_flags([
        (f"{a}_type = 'ABSENT'", f) for f, a in TX_FIELDS if "." not in f
    ])} AS missing FROM tx_parsed WHERE is_object
    UNION ALL
    SELECT 'payments', source_file, record_no, {_flags([
        (f"{a}_type = 'ABSENT'", f) for f, a in PAY_FIELDS if "." not in f
    ])} FROM pay_parsed WHERE is_object
) WHERE len(missing) > 0"""
INHERIT_PARENT_FIELDS_SQL = BASE + """
SELECT payment_id, customer_id, currency, own_customer IS NULL AS customer_inherited, own_currency IS NULL AS currency_inherited
FROM pay_typed WHERE len(reasons) = 0"""
PAYMENT_CONSISTENCY_SQL = BASE + """
SELECT payment_id, transaction_id, finding FROM (
    SELECT payment_id, transaction_id, unnest(list_filter(reasons, lambda r: r IN
        ('orphan', 'parent_rejected', 'customer_mismatch', 'currency_mismatch', 'before_purchase'))) AS finding
    FROM pay_typed WHERE transaction_id IS NOT NULL
)"""
_BUCKET = (
    "CASE WHEN days_late <= 0 THEN 'not_late' WHEN days_late <= 15 THEN '1_15' WHEN days_late <= 30 THEN '16_30' "
    "WHEN days_late <= 60 THEN '31_60' WHEN days_late <= 120 THEN '61_120' ELSE 'over_120' END"
)
DELAY_BUCKETS_SQL = RECONCILED + f"\nSELECT transaction_id, kind, payment_id, days_late, {_BUCKET} AS bucket FROM events"
DELAY_DISTRIBUTION_SQL = RECONCILED + f"""
SELECT {_BUCKET} AS bucket, kind, currency, count(*) AS n_events, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM events GROUP BY ALL"""
COHORT_DELINQUENCY_SQL = RECONCILED + """
SELECT date_trunc('month', a.anchor)::DATE AS cohort_month, count(*) AS n_customers,
       count(*) FILTER (WHERE c.inadimplente) AS n_delinquent,
       100.0 * count(*) FILTER (WHERE c.inadimplente) / count(*) AS pct_delinquent
FROM customers c JOIN anchors a USING (customer_id) GROUP BY 1"""
EARLY_PAYMENT_RISK_SQL = RECONCILED + """
SELECT early_payer, count(*) AS n_customers, count(*) FILTER (WHERE inadimplente) AS n_delinquent,
       100.0 * count(*) FILTER (WHERE inadimplente) / count(*) AS pct_delinquent
FROM (
    SELECT c.customer_id, c.inadimplente, coalesce(bool_or(s.settled_date < s.due_date), false) AS early_payer
    FROM customers c JOIN settled s USING (customer_id) GROUP BY c.customer_id, c.inadimplente
) GROUP BY early_payer"""
TOP_CUSTOMERS_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS INTEGER) AS customer_rank, customer_id, n AS n_transactions,
       n / (SELECT count(*) FROM transactions) AS share
FROM (SELECT customer_id, count(*) AS n FROM transactions GROUP BY customer_id)
QUALIFY customer_rank <= 50"""

ORACLE_SQL.update(
    {
        "flatten_metadata": FLATTEN_METADATA_SQL,
        "clean_currency": CLEAN_CURRENCY_SQL,
        "coerce_amounts": COERCE_AMOUNTS_SQL,
        "check_amounts": CHECK_AMOUNTS_SQL,
        "missing_fields": MISSING_FIELDS_SQL,
        "inherit_parent_fields": INHERIT_PARENT_FIELDS_SQL,
        "payment_consistency": PAYMENT_CONSISTENCY_SQL,
        "delay_buckets": DELAY_BUCKETS_SQL,
        "delay_distribution": DELAY_DISTRIBUTION_SQL,
        "cohort_delinquency": COHORT_DELINQUENCY_SQL,
        "early_payment_risk": EARLY_PAYMENT_RISK_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
    }
)


def _date_rows(dataset: str, table: str, field: str, prefix: str) -> str:
    valid = f"TRY_CAST(substr({prefix}_text, 1, 10) AS DATE) IS NOT NULL"
    form = (
        f"CASE WHEN {prefix}_type = 'NULL' THEN 'null' WHEN {prefix}_type = 'ABSENT' THEN 'absent' "
        f"WHEN {prefix}_type = 'VARCHAR' AND regexp_full_match({prefix}_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {valid} THEN 'date' "
        f"WHEN {prefix}_type = 'VARCHAR' AND regexp_full_match({prefix}_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T00:00:00') AND {valid} THEN 'datetime' "
        "ELSE 'invalid' END"
    )
    return (
        f"SELECT '{dataset}' AS dataset, source_file, record_no, '{field}' AS field, {form} AS form, {_date(prefix)} AS date_value "
        f"FROM {table} WHERE is_object"
    )


PARSE_DATES_SQL = _FEEDS_ONLY + "\n" + "\nUNION ALL\n".join(
    [
        _date_rows("transactions", "tx_parsed", "transaction_date", "td"),
        _date_rows("transactions", "tx_parsed", "due_date", "dd"),
        _date_rows("payments", "pay_parsed", "payment_date", "pd"),
    ]
)
FILE_COMPLETENESS_SQL = _FEEDS_ONLY + """,
notices AS (
    SELECT source_file, min(dataset) AS dataset, min(arrived_at) AS arrived_at, max(declared_records) AS declared_records,
           CAST(count(*) AS INTEGER) AS n_notices
    FROM feed_files GROUP BY source_file
),
landed AS (
    SELECT source_file, 'transactions' AS dataset, count(*) AS n, count(*) FILTER (WHERE NOT is_object) AS m FROM tx_parsed GROUP BY source_file
    UNION ALL
    SELECT source_file, 'payments', count(*), count(*) FILTER (WHERE NOT is_object) FROM pay_parsed GROUP BY source_file
)
SELECT n.source_file, n.dataset, n.arrived_at, n.n_notices, n.declared_records,
       coalesce(l.n, 0) AS landed_records, coalesce(l.m, 0) AS malformed_records,
       n.declared_records - coalesce(l.n, 0) AS missing_records,
       coalesce(n.declared_records = coalesce(l.n, 0) AND coalesce(l.m, 0) = 0, false) AS complete
FROM notices n LEFT JOIN landed l ON n.source_file = l.source_file AND n.dataset = l.dataset"""
DUPLICATE_KEYS_SQL = _FEEDS_ONLY + """,
ids AS (
    SELECT 'transactions' AS dataset, tid_text AS record_id, content_id, source_file FROM tx_parsed
    WHERE is_object AND tid_type = 'VARCHAR' AND tid_text <> ''
    UNION ALL
    SELECT 'payments', pid_text, content_id, source_file FROM pay_parsed
    WHERE is_object AND pid_type = 'VARCHAR' AND pid_text <> ''
)
SELECT dataset, record_id, count(*) AS n_rows, count(DISTINCT content_id) AS n_bodies, count(DISTINCT source_file) AS n_files
FROM ids GROUP BY dataset, record_id HAVING count(*) > 1"""

ORACLE_SQL.update(
    {
        "parse_dates": PARSE_DATES_SQL,
        "file_completeness": FILE_COMPLETENESS_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
    }
)

INSTALLMENT_GAPS_SQL = BASE + """
SELECT p.payment_id, p.transaction_id,
       CAST(row_number() OVER w AS INTEGER) AS payment_order, p.installment, p.payment_date,
       CAST(p.payment_date - coalesce(lag(p.payment_date) OVER w, t.transaction_date) AS INTEGER) AS days_since_previous
FROM payments p JOIN transactions t ON p.transaction_id = t.transaction_id
WINDOW w AS (PARTITION BY p.transaction_id ORDER BY p.payment_date, p.payment_id)"""
DAILY_COLLECTIONS_SQL = BASE + """,
daily AS (
    SELECT payment_date, currency, count(*) AS n_payments, sum(amount_paid) AS collected
    FROM payments WHERE status = 'completed' GROUP BY payment_date, currency
)
SELECT payment_date, currency, n_payments, CAST(collected AS DECIMAL(18,2)) AS collected,
       CAST(sum(collected) OVER (PARTITION BY currency ORDER BY payment_date
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS rolling_30d
FROM daily"""
DELINQUENCY_BY_METHOD_SQL = RECONCILED + """,
methods AS (SELECT DISTINCT transaction_id, payment_method FROM running)
SELECT CASE WHEN m.transaction_id IS NULL THEN 'none' ELSE m.payment_method END AS payment_method,
       count(*) AS n_transactions, count(*) FILTER (WHERE s.has_violation) AS n_violating,
       count(*) FILTER (WHERE s.has_violation) / count(*) AS violation_rate
FROM settled s LEFT JOIN methods m ON s.transaction_id = m.transaction_id
GROUP BY 1"""

ORACLE_SQL.update(
    {
        "installment_gaps": INSTALLMENT_GAPS_SQL,
        "daily_collections": DAILY_COLLECTIONS_SQL,
        "delinquency_by_method": DELINQUENCY_BY_METHOD_SQL,
    }
)

PARTIAL_PAYMENT_IMPACT_SQL = RECONCILED + """,
event_value AS (
    SELECT transaction_id, sum(amount) FILTER (WHERE days_late > 0) AS late_value, sum(amount) AS all_value
    FROM events WHERE kind = 'payment' GROUP BY transaction_id
)
SELECT CASE WHEN s.n_payments = 1 THEN 'single' ELSE 'multiple' END AS plan, s.currency,
       count(*) AS n_transactions, count(*) FILTER (WHERE s.has_violation) AS n_violating,
       count(*) FILTER (WHERE s.has_violation) / count(*) AS violation_rate,
       CASE WHEN sum(coalesce(e.all_value, 0)) <> 0
            THEN CAST(sum(coalesce(e.late_value, 0)) AS DOUBLE) / CAST(sum(coalesce(e.all_value, 0)) AS DOUBLE) END AS late_value_share
FROM settled s LEFT JOIN event_value e ON s.transaction_id = e.transaction_id
WHERE s.n_payments >= 1
GROUP BY 1, 2"""

ORACLE_SQL["partial_payment_impact"] = PARTIAL_PAYMENT_IMPACT_SQL
