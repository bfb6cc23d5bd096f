"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each entry is the whole computation written as plain SQL over the landed
tables (registered as views under their table names).  It is a second,
independent statement of each job's rules; the test suite runs it in DuckDB
and compares the result with the Spark job.  Shared steps are common table
expressions defined once below.
"""

# Postings reduced to the latest delivery of each posting_id.
POSTINGS_LATEST = """
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) AS rn FROM postings)
  WHERE rn = 1)"""

# Official rate per currency and day: the latest publication of that day.
RATE_POINTS = """
r AS (
  SELECT currency, rate_date, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn FROM fx_rates)
  WHERE rn = 1)"""

# Each deduplicated posting with its rouble amount (as-of rate on the booking date).
POSTINGS_RUB = POSTINGS_LATEST + "," + RATE_POINTS + """,
pr AS (
  SELECT p.*, CAST(p.booked_at AS DATE) AS booked_date,
         CASE WHEN p.currency = 'RUB' THEN NULL ELSE r.rate_date END AS rate_date,
         CASE WHEN p.currency = 'RUB' THEN CAST(1 AS DECIMAL(18,6)) ELSE r.rate END AS rate
  FROM p ASOF LEFT JOIN r ON p.currency = r.currency AND CAST(p.booked_at AS DATE) >= r.rate_date),
prub AS (
  SELECT *, CAST(round(amount * rate, 2) AS DECIMAL(38,2)) AS amount_rub FROM pr)"""

# Branch lookup: name, city and nearest MACRO ancestor (itself included).
BRANCH_LOOKUP = """
anc AS (
  WITH RECURSIVE up(branch_id, ancestor_id, depth) AS (
    SELECT branch_id, branch_id, 0 FROM branches
    UNION ALL
    SELECT up.branch_id, b.parent_id, up.depth + 1
    FROM up JOIN branches b ON b.branch_id = up.ancestor_id
    WHERE b.parent_id IN (SELECT branch_id FROM branches) AND up.depth < 64)
  SELECT branch_id, ancestor_id, min(depth) AS depth FROM up GROUP BY ALL),
region AS (
  SELECT branch_id, region_name FROM (
    SELECT anc.branch_id, b.branch_name AS region_name,
           row_number() OVER (PARTITION BY anc.branch_id ORDER BY anc.depth, anc.ancestor_id) AS rn
    FROM anc JOIN branches b ON b.branch_id = anc.ancestor_id WHERE b.branch_kind = 'MACRO')
  WHERE rn = 1),
blook AS (
  SELECT branch_code, branch_name, branch_city, region_name FROM (
    SELECT b.branch_code, b.branch_name, b.city AS branch_city, region.region_name,
           row_number() OVER (PARTITION BY b.branch_code ORDER BY b.branch_id) AS rn
    FROM branches b LEFT JOIN region ON region.branch_id = b.branch_id)
  WHERE rn = 1)"""

PRODUCT_MAP = """
pm AS (
  SELECT DISTINCT source_code, target_code, target_name FROM code_map
  WHERE source_system = 'CBS' AND code_domain = 'product')"""

# Type 2 account versions over status, credit_limit and conformed branch_code,
# with the owner/product/currency of each version's last change.
ACCOUNT_VERSIONS = """
ach AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM account_feed))
  WHERE rn = 1),
acc AS (
  SELECT account_id, change_id, op, changed_at, status, credit_limit, party_ref,
         NULLIF(upper(trim(branch_code)), '') AS branch_code,
         NULLIF(upper(trim(product_code)), '') AS product_code,
         CASE WHEN NULLIF(upper(trim(currency)), '') = '810' THEN 'RUB' ELSE NULLIF(upper(trim(currency)), '') END AS currency
  FROM ach),
alag AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(status) OVER w AS p_status, lag(credit_limit) OVER w AS p_limit,
         lag(branch_code) OVER w AS p_branch, row_number() OVER w AS k
  FROM acc WINDOW w AS (PARTITION BY account_id ORDER BY changed_at)),
astart AS (
  SELECT *, (op <> 'D' AND (k = 1 OR prev_op = 'D' OR status IS DISTINCT FROM p_status
             OR credit_limit IS DISTINCT FROM p_limit OR branch_code IS DISTINCT FROM p_branch)) AS is_start
  FROM alag),
agrp AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY account_id ORDER BY changed_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM astart),
aev AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS next_event
  FROM agrp WHERE is_start OR op = 'D'),
alast AS (
  SELECT account_id, grp, party_ref AS owner_ref, product_code, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, grp ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM agrp WHERE op <> 'D')
  WHERE rn = 1),
v AS (
  SELECT aev.account_id,
         CAST(row_number() OVER (PARTITION BY aev.account_id ORDER BY aev.changed_at) AS INTEGER) AS version,
         aev.status, aev.credit_limit, aev.branch_code, aev.changed_at AS valid_from, aev.next_event AS valid_to,
         aev.next_event IS NULL AS is_current, alast.owner_ref, alast.product_code, alast.currency
  FROM aev JOIN alast ON alast.account_id = aev.account_id AND alast.grp = aev.grp
  WHERE aev.is_start)"""

# Posting fact rows with the attributes of the account version in force.
FACT = POSTINGS_RUB + "," + ACCOUNT_VERSIONS + "," + BRANCH_LOOKUP + "," + PRODUCT_MAP + """,
fact AS (
  SELECT prub.*, v.account_id AS dim_account_id, v.version, v.branch_code AS v_branch_code, v.valid_from AS v_valid_from,
         blook.region_name, pm.target_code AS product_family,
         ch.target_code AS channel_c, tx.target_code AS txn_category,
         CAST(date_trunc('month', prub.booked_at) AS DATE) AS month
  FROM prub
  LEFT JOIN v ON v.account_id = prub.account_id AND v.valid_from <= prub.booked_at
             AND (v.valid_to IS NULL OR prub.booked_at < v.valid_to)
  LEFT JOIN blook ON blook.branch_code = v.branch_code
  LEFT JOIN pm ON pm.source_code = v.product_code
  LEFT JOIN (SELECT DISTINCT source_code, target_code FROM code_map
             WHERE source_system = 'CBS' AND code_domain = 'channel') ch
         ON ch.source_code = NULLIF(upper(trim(prub.channel)), '')
  LEFT JOIN (SELECT DISTINCT source_code, target_code FROM code_map
             WHERE source_system = 'CBS' AND code_domain = 'txn') tx
         ON tx.source_code = NULLIF(upper(trim(prub.txn_code)), ''))"""

# Current accounts (latest change, deletes dropped), flattened.
FLAT_ACCOUNTS = BRANCH_LOOKUP + "," + PRODUCT_MAP + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM account_feed))
  WHERE rn = 1 AND op <> 'D'),
flat AS (
  SELECT cur.account_id, cur.party_ref AS owner_ref, NULLIF(upper(trim(cur.product_code)), '') AS product_code,
         pm.target_code AS product_family, pm.target_name AS product_name,
         CASE WHEN NULLIF(upper(trim(cur.currency)), '') = '810' THEN 'RUB' ELSE NULLIF(upper(trim(cur.currency)), '') END AS currency,
         cur.status, NULLIF(upper(trim(cur.branch_code)), '') AS branch_code, blook.branch_name, blook.branch_city,
         blook.region_name, cur.opened_on
  FROM cur
  LEFT JOIN pm ON pm.source_code = NULLIF(upper(trim(cur.product_code)), '')
  LEFT JOIN blook ON blook.branch_code = NULLIF(upper(trim(cur.branch_code)), ''))"""

# Balance reports (latest restatement) and the daily snapshot through 2024-12-31.
SNAPSHOT = """
brep AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, balance_date ORDER BY reported_at DESC) AS rn FROM balances)
  WHERE rn = 1),
bfirst AS (SELECT account_id, min(balance_date) AS first_day FROM brep WHERE balance_date <= DATE '2024-12-31' GROUP BY 1),
bdays AS (
  SELECT account_id, CAST(unnest(generate_series(first_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d FROM bfirst),
snap AS (
  SELECT bdays.account_id, bdays.d AS balance_date, brep.ledger_balance, brep.available_balance, brep.currency,
         bdays.d = brep.balance_date AS is_reported
  FROM bdays ASOF JOIN brep ON bdays.account_id = brep.account_id AND bdays.d >= brep.balance_date)"""

# Loan application accumulating snapshot.
MILESTONES = """
le AS (SELECT DISTINCT * FROM loan_events),
lfirst AS (
  SELECT application_id, party_ref, product_code FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY event_ts, event_id) AS rn FROM le)
  WHERE rn = 1),
lstage AS (
  SELECT application_id, stage, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id, stage ORDER BY event_ts, event_id) AS rn FROM le)
  WHERE rn = 1),
lm AS (
  SELECT application_id,
    min(event_ts) FILTER (WHERE stage = 'SUBMITTED') AS submitted_at,
    min(event_ts) FILTER (WHERE stage = 'SCORED') AS scored_at,
    min(event_ts) FILTER (WHERE stage = 'APPROVED') AS approved_at,
    min(event_ts) FILTER (WHERE stage = 'REJECTED') AS rejected_at,
    min(event_ts) FILTER (WHERE stage = 'SIGNED') AS signed_at,
    min(event_ts) FILTER (WHERE stage = 'DISBURSED') AS disbursed_at,
    min(event_ts) FILTER (WHERE stage = 'CANCELLED') AS cancelled_at
  FROM le GROUP BY 1),
ms AS (
  SELECT lm.application_id, lfirst.party_ref, lfirst.product_code, submitted_at, scored_at, approved_at, rejected_at,
    signed_at, disbursed_at, cancelled_at, s.amount AS requested_amount, a.amount AS approved_amount,
    CAST(date_diff('day', CAST(submitted_at AS DATE), CAST(least(approved_at, rejected_at) AS DATE)) AS INTEGER) AS days_to_decision,
    CASE WHEN disbursed_at IS NOT NULL THEN 'DISBURSED' WHEN cancelled_at IS NOT NULL THEN 'CANCELLED'
         WHEN rejected_at IS NOT NULL THEN 'REJECTED' WHEN signed_at IS NOT NULL THEN 'SIGNED'
         WHEN approved_at IS NOT NULL THEN 'APPROVED' WHEN scored_at IS NOT NULL THEN 'SCORED'
         WHEN submitted_at IS NOT NULL THEN 'SUBMITTED' END AS status
  FROM lm JOIN lfirst USING (application_id)
  LEFT JOIN lstage s ON s.application_id = lm.application_id AND s.stage = 'SUBMITTED'
  LEFT JOIN lstage a ON a.application_id = lm.application_id AND a.stage = 'APPROVED')"""

APP_STARTS = """
le AS (SELECT DISTINCT * FROM loan_events),
starts AS (
  SELECT application_id, event_ts AS started_at, party_ref, product_code FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY event_ts, event_id) AS rn FROM le)
  WHERE rn = 1),
lost AS (
  SELECT o.* FROM offers o WHERE NOT EXISTS (
    SELECT 1 FROM starts s WHERE s.party_ref = o.party_ref AND s.product_code = o.product_code
      AND s.started_at >= o.offered_at AND s.started_at < CAST(o.expires_on + INTERVAL 1 DAY AS TIMESTAMP)))"""

# Raw party changes, one per change_id.
PARTY_CHANGES = """
pch AS (SELECT DISTINCT * FROM party_feed)"""

PARTY_RAW_COLS = "source_system, party_ref, change_id, changed_at, tax_id, full_name, segment_code, city, email, phone"

# Conformed party changes (the core).
PARTY_CORE = PARTY_CHANGES + """,
seg AS (SELECT DISTINCT source_system, source_code, target_code FROM code_map WHERE code_domain = 'segment'),
pcore AS (
  SELECT pch.change_id, pch.source_system, pch.party_ref, pch.op, pch.changed_at, pch.extracted_at,
    NULLIF(trim(pch.tax_id), '') AS tax_id,
    NULLIF(trim(regexp_replace(nfc_normalize(pch.full_name), '\\s+', ' ', 'g')), '') AS full_name,
    CASE WHEN regexp_full_match(trim(pch.birth_date), '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(trim(pch.birth_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(pch.birth_date), '\\d{2}\\.\\d{2}\\.\\d{4}')
              THEN CAST(try_strptime(trim(pch.birth_date), '%d.%m.%Y') AS DATE) END AS birth_date,
    seg.target_code AS segment,
    NULLIF(trim(regexp_replace(nfc_normalize(pch.city), '\\s+', ' ', 'g')), '') AS city,
    NULLIF(upper(trim(pch.branch_code)), '') AS branch_code,
    NULLIF(lower(trim(pch.email)), '') AS email,
    CASE WHEN length(regexp_replace(pch.phone, '[^0-9]', '', 'g')) = 11
              AND starts_with(regexp_replace(pch.phone, '[^0-9]', '', 'g'), '8')
         THEN '7' || substr(regexp_replace(pch.phone, '[^0-9]', '', 'g'), 2)
         ELSE NULLIF(regexp_replace(pch.phone, '[^0-9]', '', 'g'), '') END AS phone,
    CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(pch.monthly_income, '\\s', '', 'g'), 'руб\\.?$', ''), ',', '.'),
                                '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
         THEN TRY_CAST(replace(regexp_replace(regexp_replace(pch.monthly_income, '\\s', '', 'g'), 'руб\\.?$', ''), ',', '.')
                       AS DECIMAL(18,2)) END AS monthly_income
  FROM pch LEFT JOIN seg ON seg.source_system = pch.source_system
                        AND seg.source_code = NULLIF(upper(trim(pch.segment_code)), ''))"""

PARTY_CURRENT = PARTY_CORE + """,
pcur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM pcore)
  WHERE rn = 1 AND op <> 'D')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ORACLE_SQL: dict[str, str] = {
    "dedupe_postings": _with(POSTINGS_LATEST) + " SELECT * FROM p",

    "conform_posting_codes": """
SELECT p.posting_id, p.account_id, p.booked_at, CAST(p.booked_at AS DATE) AS booked_date, p.amount,
       upper(trim(p.currency)) AS currency, ch.target_code AS channel, tx.target_code AS txn_category, p.loaded_at
FROM postings p
LEFT JOIN (SELECT DISTINCT source_code, target_code FROM code_map WHERE source_system = 'CBS' AND code_domain = 'channel') ch
       ON ch.source_code = NULLIF(upper(trim(p.channel)), '')
LEFT JOIN (SELECT DISTINCT source_code, target_code FROM code_map WHERE source_system = 'CBS' AND code_domain = 'txn') tx
       ON tx.source_code = NULLIF(upper(trim(p.txn_code)), '')""",

    "extract_posting_increment": """
SELECT * FROM postings
WHERE loaded_at > TIMESTAMP '2024-03-01 00:00:00' AND loaded_at <= TIMESTAMP '2024-04-01 00:00:00'""",

    "fx_convert_postings": _with(POSTINGS_RUB) + """
SELECT posting_id, currency, booked_date, amount, rate_date, rate, amount_rub FROM prub""",

    "fx_daily_rate_series": _with(RATE_POINTS) + """,
grid AS (
  SELECT c.currency, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT currency FROM fx_rates) c,
       (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day) d)
SELECT grid.currency, grid.day, r.rate_date, r.rate, CAST(grid.day - r.rate_date AS INTEGER) AS days_stale
FROM grid ASOF LEFT JOIN r ON grid.currency = r.currency AND grid.day >= r.rate_date""",

    "check_posting_constraints": """
SELECT 'value_date_not_null' AS rule, 'not_null' AS kind, CAST(count(*) FILTER (WHERE value_date IS NULL) AS BIGINT) AS violations FROM postings
UNION ALL SELECT 'amount_not_zero', 'check', count(*) FILTER (WHERE amount = 0) FROM postings
UNION ALL SELECT 'value_not_before_booking', 'check', count(*) FILTER (WHERE value_date < CAST(booked_at AS DATE)) FROM postings
UNION ALL SELECT 'posting_id_unique', 'unique', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM postings GROUP BY posting_id HAVING count(*) > 1)
UNION ALL SELECT 'account_exists', 'foreign_key', count(*) FROM postings
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_feed WHERE account_id IS NOT NULL)
UNION ALL SELECT 'reversal_exists', 'foreign_key', count(*) FROM postings
  WHERE reversal_of IS NOT NULL AND reversal_of NOT IN (SELECT posting_id FROM postings WHERE posting_id IS NOT NULL)
UNION ALL SELECT 'reversal_code', 'check',
  count(*) FILTER (WHERE (txn_code = 'REV' AND reversal_of IS NULL) OR (reversal_of IS NOT NULL AND txn_code <> 'REV'))
  FROM postings""",

    "late_arrival_report": """
SELECT load_date, count(*) AS row_count, count(*) FILTER (WHERE lag_days > 1) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       coalesce(list_sort(list_distinct(list(CAST(date_trunc('month', bd) AS DATE)) FILTER (WHERE lag_days > 1))), []) AS reopened_months
FROM (SELECT CAST(loaded_at AS DATE) AS load_date, CAST(booked_at AS DATE) AS bd,
             CAST(loaded_at AS DATE) - CAST(booked_at AS DATE) AS lag_days FROM postings)
GROUP BY load_date""",

    "duplicate_delivery_report": """
WITH rr AS (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at) AS rn FROM postings),
d AS (SELECT posting_id, loaded_at, lag(amount) OVER (PARTITION BY posting_id ORDER BY loaded_at) AS prev_amount
      FROM (SELECT DISTINCT posting_id, loaded_at, amount FROM postings))
SELECT batch_id, count(*) AS row_count, count(DISTINCT rr.posting_id) AS distinct_postings,
       count(*) FILTER (WHERE rn > 1) AS repeats,
       count(*) FILTER (WHERE rn > 1 AND prev_amount IS NOT NULL AND amount <> prev_amount) AS corrected
FROM rr JOIN d USING (posting_id, loaded_at) GROUP BY batch_id""",

    "tiered_turnover_summary": _with(POSTINGS_LATEST) + """,
t AS (SELECT *, CAST(booked_at AS DATE) AS d FROM p)
SELECT CASE WHEN d >= DATE '2024-12-01' THEN 'day' WHEN d >= DATE '2024-01-01' THEN 'month' ELSE 'year' END AS grain,
       CASE WHEN d >= DATE '2024-12-01' THEN d WHEN d >= DATE '2024-01-01' THEN CAST(date_trunc('month', d) AS DATE)
            ELSE CAST(date_trunc('year', d) AS DATE) END AS period_start,
       currency, txn_code, count(*) AS postings, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM t GROUP BY ALL""",

    "reversal_matching": _with(POSTINGS_LATEST) + """
SELECT x.posting_id, x.reversal_of AS original_id, x.account_id, x.amount, o.amount AS original_amount,
       CASE WHEN o.posting_id IS NULL THEN 'orphan'
            WHEN x.account_id = o.account_id AND x.currency = o.currency AND x.amount = -o.amount THEN 'matched'
            ELSE 'mismatch' END AS status
FROM p x LEFT JOIN p o ON o.posting_id = x.reversal_of
WHERE x.txn_code = 'REV' OR x.reversal_of IS NOT NULL""",

    "running_account_balance": _with(POSTINGS_LATEST) + """
SELECT posting_id, account_id, currency, booked_at, amount, CAST(row_number() OVER w AS BIGINT) AS seq,
       CAST(sum(amount) OVER w AS DECIMAL(38,2)) AS running_amount
FROM p WINDOW w AS (PARTITION BY account_id, currency ORDER BY booked_at, posting_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",

    "monthly_account_snapshot": _with(POSTINGS_LATEST) + """,
m AS (SELECT account_id, currency, CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS n,
             sum(amount) AS flow FROM p GROUP BY ALL),
f AS (SELECT account_id, currency, min(month) AS first_month FROM m GROUP BY ALL),
g AS (SELECT account_id, currency,
             CAST(unnest(generate_series(first_month, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM f WHERE first_month <= DATE '2024-12-01')
SELECT g.account_id, g.currency, g.month, CAST(coalesce(m.n, 0) AS BIGINT) AS postings,
       CAST(coalesce(m.flow, 0) AS DECIMAL(38,2)) AS flow,
       CAST(sum(coalesce(m.flow, 0)) OVER (PARTITION BY g.account_id, g.currency ORDER BY g.month) AS DECIMAL(38,2)) AS closing
FROM g LEFT JOIN m USING (account_id, currency, month)""",

    "scd2_account_dimension": _with(ACCOUNT_VERSIONS) + """
SELECT account_id, version, status, credit_limit, branch_code, valid_from, valid_to, is_current FROM v""",

    "posting_account_version_lookup": _with(POSTINGS_LATEST, ACCOUNT_VERSIONS) + """
SELECT p.posting_id, p.account_id, p.booked_at, coalesce(v.version, -1) AS version, v.status, v.branch_code
FROM p LEFT JOIN v ON v.account_id = p.account_id AND v.valid_from <= p.booked_at
                   AND (v.valid_to IS NULL OR p.booked_at < v.valid_to)""",

    "diff_account_states": """
WITH ch AS (SELECT DISTINCT * FROM account_feed),
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                      FROM ch WHERE changed_at <= TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1 AND op <> 'D'),
s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                      FROM ch WHERE changed_at <= TIMESTAMP '2024-07-01 00:00:00') WHERE rn = 1 AND op <> 'D')
SELECT coalesce(s2.account_id, s1.account_id) AS account_id,
       CASE WHEN s1.account_id IS NULL THEN 'I' WHEN s2.account_id IS NULL THEN 'D' ELSE 'U' END AS op,
       CASE WHEN s2.account_id IS NULL THEN s1.party_ref ELSE s2.party_ref END AS party_ref,
       CASE WHEN s2.account_id IS NULL THEN s1.product_code ELSE s2.product_code END AS product_code,
       CASE WHEN s2.account_id IS NULL THEN s1.currency ELSE s2.currency END AS currency,
       CASE WHEN s2.account_id IS NULL THEN s1.branch_code ELSE s2.branch_code END AS branch_code,
       CASE WHEN s2.account_id IS NULL THEN s1.status ELSE s2.status END AS status,
       CASE WHEN s2.account_id IS NULL THEN s1.credit_limit ELSE s2.credit_limit END AS credit_limit,
       CASE WHEN s2.account_id IS NULL THEN s1.rate_pct ELSE s2.rate_pct END AS rate_pct
FROM s1 FULL JOIN s2 ON s1.account_id = s2.account_id
WHERE s1.account_id IS NULL OR s2.account_id IS NULL
   OR s1.party_ref IS DISTINCT FROM s2.party_ref OR s1.product_code IS DISTINCT FROM s2.product_code
   OR s1.currency IS DISTINCT FROM s2.currency OR s1.branch_code IS DISTINCT FROM s2.branch_code
   OR s1.status IS DISTINCT FROM s2.status OR s1.credit_limit IS DISTINCT FROM s2.credit_limit
   OR s1.rate_pct IS DISTINCT FROM s2.rate_pct""",

    "monthly_account_history": """
WITH ch AS (SELECT DISTINCT * FROM account_feed),
ts AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS t),
st AS (SELECT * FROM (SELECT ts.t, ch.*, row_number() OVER (PARTITION BY ch.account_id, ts.t
                                                          ORDER BY ch.changed_at DESC, ch.change_id DESC) AS rn
                      FROM ts JOIN ch ON ch.changed_at <= ts.t) WHERE rn = 1),
grid AS (SELECT a.account_id, ts.t FROM (SELECT DISTINCT account_id FROM ch) a, ts),
x AS (
  SELECT grid.account_id, grid.t, st.op IS NOT NULL AND st.op <> 'D' AS present,
         st.party_ref, st.product_code, st.currency, st.branch_code, st.status, st.credit_limit, st.rate_pct
  FROM grid LEFT JOIN st ON st.account_id = grid.account_id AND st.t = grid.t),
y AS (
  SELECT *, coalesce(lag(present) OVER w, false) AS was_present,
         lag(party_ref) OVER w AS o1, lag(product_code) OVER w AS o2, lag(currency) OVER w AS o3,
         lag(branch_code) OVER w AS o4, lag(status) OVER w AS o5, lag(credit_limit) OVER w AS o6, lag(rate_pct) OVER w AS o7
  FROM x WINDOW w AS (PARTITION BY account_id ORDER BY t)),
z AS (
  SELECT *, CASE WHEN present AND NOT was_present THEN 'I'
                 WHEN present AND was_present AND (party_ref IS DISTINCT FROM o1 OR product_code IS DISTINCT FROM o2
                      OR currency IS DISTINCT FROM o3 OR branch_code IS DISTINCT FROM o4 OR status IS DISTINCT FROM o5
                      OR credit_limit IS DISTINCT FROM o6 OR rate_pct IS DISTINCT FROM o7) THEN 'U'
                 WHEN NOT present AND was_present THEN 'D' END AS op
  FROM y)
SELECT account_id, t AS load_ts, op,
       CASE WHEN op = 'D' THEN NULL ELSE party_ref END AS party_ref,
       CASE WHEN op = 'D' THEN NULL ELSE product_code END AS product_code,
       CASE WHEN op = 'D' THEN NULL ELSE currency END AS currency,
       CASE WHEN op = 'D' THEN NULL ELSE branch_code END AS branch_code,
       CASE WHEN op = 'D' THEN NULL ELSE status END AS status,
       CASE WHEN op = 'D' THEN NULL ELSE credit_limit END AS credit_limit,
       CASE WHEN op = 'D' THEN NULL ELSE rate_pct END AS rate_pct
FROM z WHERE op IS NOT NULL""",

    "assign_account_keys": """
WITH l1 AS (SELECT DISTINCT account_id FROM account_feed WHERE changed_at < TIMESTAMP '2024-01-01 00:00:00'),
k1 AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_key FROM l1),
l2 AS (SELECT DISTINCT account_id FROM account_feed WHERE account_id NOT IN (SELECT account_id FROM l1))
SELECT account_id, CAST(account_key AS BIGINT) AS account_key, 1 AS loaded_in FROM k1
UNION ALL
SELECT account_id, CAST((SELECT coalesce(max(account_key), 0) FROM k1) + row_number() OVER (ORDER BY account_id) AS BIGINT),
       2 FROM l2""",

    "infer_missing_accounts": """
WITH m AS (SELECT account_id, min(booked_at) AS first_booked_at, count(DISTINCT posting_id) AS postings
           FROM postings WHERE account_id NOT IN (SELECT account_id FROM account_feed) GROUP BY account_id)
SELECT account_id,
       CAST((SELECT count(DISTINCT account_id) FROM account_feed) + row_number() OVER (ORDER BY account_id) AS BIGINT) AS account_key,
       first_booked_at, postings, true AS inferred
FROM m""",

    "account_flag_junk_dimension": """
SELECT CAST(row_number() OVER (ORDER BY overdraft_flag NULLS FIRST, paperless_flag NULLS FIRST, sms_flag NULLS FIRST,
                                  status NULLS FIRST) AS BIGINT) AS junk_key, *
FROM (SELECT DISTINCT overdraft_flag, paperless_flag, sms_flag, status FROM account_feed)""",

    "posting_transaction_fact": _with(POSTINGS_LATEST) + """,
l1 AS (SELECT DISTINCT account_id FROM account_feed WHERE changed_at < TIMESTAMP '2024-01-01 00:00:00'),
k1 AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_key FROM l1),
l2 AS (SELECT DISTINCT account_id FROM account_feed WHERE account_id NOT IN (SELECT account_id FROM l1)),
k AS (SELECT account_id, account_key FROM k1 UNION ALL
      SELECT account_id, (SELECT coalesce(max(account_key), 0) FROM k1) + row_number() OVER (ORDER BY account_id) FROM l2)
SELECT p.posting_id, CAST(coalesce(k.account_key, -1) AS BIGINT) AS account_key,
       CAST(strftime(p.booked_at, '%Y%m%d') AS INTEGER) AS date_key, p.amount, p.currency, p.txn_code, p.batch_id
FROM p LEFT JOIN k ON k.account_id = p.account_id""",

    "flatten_account_dimension": _with(FLAT_ACCOUNTS) + """
SELECT account_id, owner_ref, product_code, product_family, product_name, currency, status, branch_code, branch_name,
       branch_city, region_name FROM flat""",

    "branch_hierarchy_closure": _with(BRANCH_LOOKUP) + """
SELECT anc.ancestor_id, anc.branch_id AS descendant_id, CAST(anc.depth AS INTEGER) AS depth, b.branch_kind AS ancestor_kind
FROM anc JOIN branches b ON b.branch_id = anc.ancestor_id""",

    "dormant_accounts": _with(FLAT_ACCOUNTS, POSTINGS_LATEST) + """,
last AS (SELECT account_id, max(booked_at) AS last_booked_at FROM p GROUP BY 1)
SELECT flat.account_id, last.last_booked_at,
       CAST(DATE '2024-12-31' - CAST(last.last_booked_at AS DATE) AS INTEGER) AS days_idle
FROM flat LEFT JOIN last USING (account_id)
WHERE flat.status = 'OPEN' AND (last.last_booked_at IS NULL OR DATE '2024-12-31' - CAST(last.last_booked_at AS DATE) > 180)""",

    "account_open_cohorts": _with(FLAT_ACCOUNTS, POSTINGS_LATEST) + """,
acc AS (SELECT account_id, CAST(date_trunc('month', opened_on) AS DATE) AS cohort FROM flat
        WHERE opened_on IS NOT NULL AND opened_on >= DATE '2023-01-01'),
sizes AS (SELECT cohort, count(*) AS accounts FROM acc GROUP BY 1),
grid AS (SELECT cohort, accounts, CAST(unnest(generate_series(cohort, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
         FROM sizes WHERE cohort <= DATE '2024-12-01'),
act AS (SELECT acc.cohort, m.month, count(*) AS active
        FROM (SELECT DISTINCT account_id, CAST(date_trunc('month', booked_at) AS DATE) AS month FROM p) m
        JOIN acc USING (account_id) GROUP BY ALL)
SELECT grid.cohort, grid.month, CAST(grid.accounts AS BIGINT) AS accounts, CAST(coalesce(act.active, 0) AS BIGINT) AS active,
       CAST(coalesce(act.active, 0) AS DOUBLE) / grid.accounts AS share
FROM grid LEFT JOIN act USING (cohort, month)""",

    "account_holder_bridge": """
WITH h AS (SELECT account_id, party_ref, max(share_pct) AS share_pct FROM account_holders
           WHERE holder_role IN ('OWNER', 'JOINT') AND valid_from <= DATE '2024-12-31'
             AND (valid_to IS NULL OR valid_to > DATE '2024-12-31') GROUP BY ALL),
a AS (SELECT account_id, count(*) AS members, count(share_pct) AS known, sum(share_pct) AS total FROM h GROUP BY 1)
SELECT h.account_id, h.party_ref,
       CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(h.share_pct AS DOUBLE) / CAST(a.total AS DOUBLE)
            ELSE 1.0 / a.members END AS weight,
       CAST(a.members AS INTEGER) AS members
FROM h JOIN a USING (account_id)""",

    "allocate_balance_to_holders": """
WITH h AS (SELECT account_id, party_ref, max(share_pct) AS share_pct FROM account_holders
           WHERE holder_role IN ('OWNER', 'JOINT') AND valid_from <= DATE '2024-12-31'
             AND (valid_to IS NULL OR valid_to > DATE '2024-12-31') GROUP BY ALL),
a AS (SELECT account_id, count(*) AS members, count(share_pct) AS known, sum(share_pct) AS total FROM h GROUP BY 1),
w AS (SELECT h.account_id, h.party_ref, a.known = a.members AND a.total > 0 AS by_share,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(h.share_pct AS DOUBLE) / CAST(a.total AS DOUBLE)
                  ELSE 1.0 / a.members END AS weight,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(h.share_pct * 100 AS HUGEINT) ELSE 1 END AS num,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(a.total * 100 AS HUGEINT) ELSE a.members END AS den
      FROM h JOIN a USING (account_id)),
hdr AS (SELECT account_id, ledger_balance FROM (
          SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY balance_date DESC, reported_at DESC) AS rn
          FROM balances WHERE balance_date <= DATE '2024-12-31') WHERE rn = 1),
c AS (SELECT w.*, hdr.ledger_balance, CAST(abs(hdr.ledger_balance) * 100 AS HUGEINT) AS cents FROM w JOIN hdr USING (account_id)),
b AS (SELECT *, (cents * num) // den AS base, (cents * num) % den AS rem FROM c),
e AS (SELECT *, cents - sum(base) OVER (PARTITION BY account_id) AS leftover,
             row_number() OVER (PARTITION BY account_id ORDER BY rem DESC, party_ref) AS rk FROM b)
SELECT account_id, party_ref, weight,
       CAST(CASE WHEN ledger_balance < 0 THEN -1 ELSE 1 END * (base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END)
            / 100.0 AS DECIMAL(18,2)) AS allocated
FROM e""",

    "daily_balance_snapshot": _with(SNAPSHOT) + " SELECT * FROM snap",

    "average_daily_balance": _with(SNAPSHOT) + """
SELECT account_id, currency, CAST(date_trunc('month', balance_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(ledger_balance) AS DOUBLE) / count(*) AS avg_balance, min(ledger_balance) AS min_balance,
       max(ledger_balance) AS max_balance
FROM snap GROUP BY ALL""",

    "closing_balance_by_product": _with(SNAPSHOT, FLAT_ACCOUNTS) + """,
cl AS (SELECT account_id, year(balance_date) AS year, ledger_balance, currency FROM (
         SELECT *, row_number() OVER (PARTITION BY account_id, year(balance_date) ORDER BY balance_date DESC) AS rn FROM snap)
       WHERE rn = 1)
SELECT CAST(cl.year AS INTEGER) AS year, flat.product_family, cl.currency, count(*) AS accounts,
       CAST(sum(cl.ledger_balance) AS DECIMAL(38,2)) AS closing_balance
FROM cl LEFT JOIN flat USING (account_id) GROUP BY ALL""",

    "drill_across_turnover_balances": _with(SNAPSHOT, POSTINGS_LATEST) + """,
t AS (SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, currency, count(*) AS postings,
             CAST(sum(amount) AS DECIMAL(38,2)) AS net_amount FROM p GROUP BY ALL),
b AS (SELECT CAST(date_trunc('month', balance_date) AS DATE) AS month, currency, count(*) AS balance_accounts,
             CAST(sum(ledger_balance) AS DECIMAL(38,2)) AS closing_balance
      FROM snap WHERE balance_date = last_day(balance_date) GROUP BY ALL)
SELECT coalesce(t.month, b.month) AS month, coalesce(t.currency, b.currency) AS currency, t.postings, t.net_amount,
       b.balance_accounts, b.closing_balance
FROM t FULL JOIN b ON t.month = b.month AND t.currency = b.currency""",

    "reconcile_balances_to_postings": _with(POSTINGS_LATEST) + """,
brep AS (SELECT * EXCLUDE (rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY account_id, balance_date ORDER BY reported_at DESC) AS rn FROM balances)
         WHERE rn = 1),
cl AS (SELECT account_id, month, ledger_balance AS closing FROM (
         SELECT *, CAST(date_trunc('month', balance_date) AS DATE) AS month,
                row_number() OVER (PARTITION BY account_id, date_trunc('month', balance_date) ORDER BY balance_date DESC) AS rn
         FROM brep) WHERE rn = 1),
tg AS (SELECT account_id, month, CAST(closing - prev AS DECIMAL(38,2)) AS target_move FROM (
         SELECT *, lag(closing) OVER (PARTITION BY account_id ORDER BY month) AS prev FROM cl) WHERE prev IS NOT NULL),
src AS (SELECT account_id, CAST(date_trunc('month', coalesce(value_date, CAST(booked_at AS DATE))) AS DATE) AS month,
               CAST(sum(amount) AS DECIMAL(38,2)) AS source_sum
        FROM p WHERE (account_id, currency) IN (SELECT DISTINCT account_id, currency FROM brep) GROUP BY ALL)
SELECT coalesce(src.account_id, tg.account_id) AS account_id, coalesce(src.month, tg.month) AS month, src.source_sum,
       tg.target_move,
       CASE WHEN tg.account_id IS NULL THEN 'missing_target' WHEN src.account_id IS NULL THEN 'missing_source'
            WHEN abs(src.source_sum - tg.target_move) <= 0.01 THEN 'matched' ELSE 'mismatched' END AS status
FROM src FULL JOIN tg ON src.account_id = tg.account_id AND src.month = tg.month""",

    "loan_application_milestones": _with(MILESTONES) + " SELECT * FROM ms",

    "loan_funnel_by_month": _with(MILESTONES) + """
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, product_code, count(*) AS applications,
       count(scored_at) AS scored, count(approved_at) AS approved, count(rejected_at) AS rejected,
       count(signed_at) AS signed, count(disbursed_at) AS disbursed,
       CASE WHEN count(approved_at) + count(rejected_at) > 0
            THEN CAST(count(approved_at) AS DOUBLE) / (count(approved_at) + count(rejected_at)) END AS approval_rate
FROM ms WHERE submitted_at IS NOT NULL GROUP BY ALL""",

    "loan_stage_durations": _with(MILESTONES) + """
SELECT product_code,
  count(*) FILTER (WHERE submitted_at IS NOT NULL AND scored_at IS NOT NULL) AS n_scoring,
  avg((epoch_us(scored_at) - epoch_us(submitted_at)) / 3.6e9) AS avg_scoring_hours,
  count(*) FILTER (WHERE scored_at IS NOT NULL AND least(approved_at, rejected_at) IS NOT NULL) AS n_decision,
  avg((epoch_us(least(approved_at, rejected_at)) - epoch_us(scored_at)) / 3.6e9) AS avg_decision_hours,
  count(*) FILTER (WHERE approved_at IS NOT NULL AND disbursed_at IS NOT NULL) AS n_payout,
  avg((epoch_us(disbursed_at) - epoch_us(approved_at)) / 3.6e9) AS avg_payout_hours
FROM ms GROUP BY product_code""",

    "offers_without_application": _with(APP_STARTS) + """
SELECT offer_id, campaign_code, party_ref, product_code, channel, offered_at, expires_on FROM lost""",

    "offer_response_rates": _with(APP_STARTS) + """
SELECT campaign_code, channel, count(*) AS offers, count(response) AS responded,
       count(*) FILTER (WHERE response = 'CLICKED') AS clicked,
       count(*) FILTER (WHERE offer_id NOT IN (SELECT offer_id FROM lost)) AS converted,
       CAST(count(*) FILTER (WHERE offer_id NOT IN (SELECT offer_id FROM lost)) AS DOUBLE) / count(*) AS conversion
FROM offers GROUP BY ALL""",

    "turnover_by_region_month": _with(FACT) + """
SELECT region_name, month, count(*) AS postings, count(DISTINCT dim_account_id) AS accounts,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE amount_rub > 0), 0) AS DECIMAL(38,2)) AS credit_rub,
       CAST(coalesce(sum(-amount_rub) FILTER (WHERE amount_rub < 0), 0) AS DECIMAL(38,2)) AS debit_rub,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub
FROM fact GROUP BY ALL""",

    "turnover_star_query": _with(FACT) + """
SELECT product_family, channel_c AS channel, CAST(quarter(booked_at) AS INTEGER) AS quarter, count(*) AS postings,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS sum_rub,
       CAST(sum(amount_rub) AS DOUBLE) / count(amount_rub) AS avg_rub,
       CAST(min(amount_rub) AS DECIMAL(38,2)) AS min_rub, CAST(max(amount_rub) AS DECIMAL(38,2)) AS max_rub,
       count(DISTINCT dim_account_id) AS accounts
FROM fact WHERE year(booked_at) = 2024 AND txn_category IS DISTINCT FROM 'REVERSAL' GROUP BY ALL""",

    "turnover_rollup": _with(FACT) + """
SELECT CAST(year(booked_at) AS INTEGER) AS year, region_name, product_family,
       CAST(grouping(year(booked_at)) * 4 + grouping(region_name) * 2 + grouping(product_family) AS INTEGER) AS level,
       count(*) AS postings, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub
FROM fact GROUP BY ROLLUP (year(booked_at), region_name, product_family)""",

    "turnover_cube": _with(FACT) + """
SELECT CAST(year(booked_at) AS INTEGER) AS year, region_name, product_family,
       CAST(grouping(year(booked_at)) * 4 + grouping(region_name) * 2 + grouping(product_family) AS INTEGER) AS level,
       count(*) AS postings, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub
FROM fact GROUP BY CUBE (year(booked_at), region_name, product_family)""",

    "turnover_crosstab_by_channel": _with(FACT) + """
SELECT region_name,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'MOBILE') AS DECIMAL(38,2)) AS mobile_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'WEB') AS DECIMAL(38,2)) AS web_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'BRANCH') AS DECIMAL(38,2)) AS branch_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'ATM') AS DECIMAL(38,2)) AS atm_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'POS') AS DECIMAL(38,2)) AS pos_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c = 'API') AS DECIMAL(38,2)) AS api_rub,
  CAST(sum(amount_rub) FILTER (WHERE channel_c IS NULL OR channel_c NOT IN ('MOBILE','WEB','BRANCH','ATM','POS','API'))
       AS DECIMAL(38,2)) AS other_rub
FROM fact WHERE year(booked_at) = 2024 GROUP BY region_name""",

    "turnover_period_compare": _with(FACT) + """,
m AS (SELECT region_name, month, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub FROM fact GROUP BY ALL)
SELECT a.region_name, a.month, a.net_rub,
  (SELECT CAST(sum(b.net_rub) AS DECIMAL(38,2)) FROM m b WHERE b.region_name IS NOT DISTINCT FROM a.region_name
     AND year(b.month) = year(a.month) AND b.month <= a.month) AS ytd_rub,
  (SELECT CAST(sum(b.net_rub) AS DECIMAL(38,2)) FROM m b WHERE b.region_name IS NOT DISTINCT FROM a.region_name
     AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS trailing_3m_rub,
  (SELECT b.net_rub FROM m b WHERE b.region_name IS NOT DISTINCT FROM a.region_name
     AND b.month = a.month - INTERVAL 12 MONTH) AS last_year_rub
FROM m a""",

    "top_accounts_per_region": _with(FACT) + """,
c AS (SELECT region_name, dim_account_id AS account_id,
             CAST(coalesce(sum(amount_rub) FILTER (WHERE amount_rub > 0), 0) AS DECIMAL(38,2)) AS credit_rub
      FROM fact WHERE year(booked_at) = 2024 AND region_name IS NOT NULL AND dim_account_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY region_name ORDER BY credit_rub DESC) AS INTEGER) AS rnk FROM c)
WHERE rnk <= 3""",

    "turnover_by_weekday": _with(FACT) + """,
dd AS (SELECT CAST(d AS DATE) AS d FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)),
dw AS (SELECT isodow(d) AS iso_weekday, count(*) AS days FROM dd GROUP BY 1),
fw AS (SELECT isodow(booked_date) AS iso_weekday, count(*) AS postings, sum(amount_rub) AS net FROM fact
       WHERE booked_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT CAST(dw.iso_weekday AS INTEGER) AS iso_weekday, dw.iso_weekday >= 6 AS is_weekend, dw.days,
       CAST(coalesce(fw.postings, 0) AS BIGINT) AS postings, CAST(coalesce(fw.net, 0) AS DECIMAL(38,2)) AS net_rub,
       CAST(coalesce(fw.postings, 0) AS DOUBLE) / dw.days AS postings_per_day
FROM dw LEFT JOIN fw USING (iso_weekday)""",

    "branch_turnover_rollup": _with(FACT) + """,
fb AS (SELECT b.branch_id, fact.dim_account_id, fact.amount_rub FROM fact
       JOIN (SELECT branch_code, min(branch_id) AS branch_id FROM branches GROUP BY 1) b ON b.branch_code = fact.v_branch_code),
s AS (SELECT anc.ancestor_id AS branch_id, count(*) AS postings, count(DISTINCT fb.dim_account_id) AS accounts,
             sum(fb.amount_rub) AS net FROM fb JOIN anc ON anc.branch_id = fb.branch_id GROUP BY 1)
SELECT b.branch_id, b.branch_kind, CAST(coalesce(s.postings, 0) AS BIGINT) AS postings,
       CAST(coalesce(s.accounts, 0) AS BIGINT) AS accounts, CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_rub
FROM branches b LEFT JOIN s USING (branch_id)""",

    "party_history_as_of": _with(PARTY_CHANGES) + f"""
SELECT {PARTY_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM pch WHERE changed_at <= TIMESTAMP '2024-06-30 23:59:59')
WHERE rn = 1 AND op <> 'D'""",

    "party_state_as_known": _with(PARTY_CHANGES) + """
SELECT source_system, party_ref, change_id, changed_at, extracted_at, tax_id, full_name, segment_code, city, email, phone
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM pch WHERE extracted_at <= TIMESTAMP '2024-06-30 23:59:59')
WHERE rn = 1 AND op <> 'D'""",

    "load_party_core": _with(PARTY_CORE) + """
SELECT change_id, source_system, party_ref, op, changed_at, extracted_at, tax_id, full_name, birth_date, segment, city,
       branch_code, email, phone, monthly_income FROM pcore""",

    "integrate_parties": _with(PARTY_CURRENT) + """,
o AS (SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY CASE WHEN source_system = 'CBS' THEN 0 ELSE 1 END,
                                   changed_at DESC, party_ref) AS k
      FROM pcur WHERE tax_id IS NOT NULL)
SELECT tax_id,
  arg_min(full_name, k) FILTER (WHERE full_name IS NOT NULL) AS full_name,
  arg_min(birth_date, k) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
  arg_min(segment, k) FILTER (WHERE segment IS NOT NULL) AS segment,
  arg_min(city, k) FILTER (WHERE city IS NOT NULL) AS city,
  arg_min(email, k) FILTER (WHERE email IS NOT NULL) AS email,
  arg_min(phone, k) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_min(monthly_income, k) FILTER (WHERE monthly_income IS NOT NULL) AS monthly_income,
  arg_min(party_ref, k) FILTER (WHERE source_system = 'CBS') AS cbs_ref,
  arg_min(party_ref, k) FILTER (WHERE source_system = 'CRM') AS crm_ref,
  count(*) AS records
FROM o GROUP BY tax_id""",

    "scd3_party_segment": _with(PARTY_CORE) + """,
x AS (SELECT *, row_number() OVER w AS k, lag(segment) OVER w AS prev_seg FROM pcore WHERE op <> 'D'
      WINDOW w AS (PARTITION BY source_system, party_ref ORDER BY changed_at, change_id)),
runs AS (SELECT * FROM x WHERE k = 1 OR segment IS DISTINCT FROM prev_seg)
SELECT source_system, party_ref, segment AS current_segment, prev_seg AS previous_segment, changed_at AS segment_since
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn FROM runs)
WHERE rn = 1""",

    "party_income_mini_dimension": _with(PARTY_CORE) + """,
b AS (SELECT DISTINCT segment,
        CASE WHEN monthly_income IS NULL OR monthly_income < 0 THEN 'unknown' WHEN monthly_income < 50000 THEN '0-50000'
             WHEN monthly_income < 150000 THEN '50000-150000' ELSE '150000+' END AS income_band,
        CASE WHEN birth_date IS NULL THEN 'unknown'
             WHEN date_sub('year', birth_date, DATE '2025-01-01') < 30 THEN 'under 30'
             WHEN date_sub('year', birth_date, DATE '2025-01-01') < 50 THEN '30-49' ELSE '50+' END AS age_band
      FROM pcore)
SELECT CAST(row_number() OVER (ORDER BY segment NULLS FIRST, income_band, age_band) AS BIGINT) AS mini_key, *
FROM b""",

    "scd1_party_contacts": _with(PARTY_CHANGES) + """,
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn
                      FROM pch WHERE changed_at <= TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1 AND op <> 'D'),
s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) AS rn
                      FROM pch WHERE changed_at <= TIMESTAMP '2025-01-01 00:00:00') WHERE rn = 1 AND op <> 'D'
                      AND changed_at >= TIMESTAMP '2024-01-01 00:00:00'),
u AS (SELECT source_system, party_ref, email, phone, city, true AS updated FROM s2
      UNION ALL
      SELECT source_system, party_ref, email, phone, city, false FROM s1
      WHERE (source_system, party_ref) NOT IN (SELECT source_system, party_ref FROM s2))
SELECT source_system, party_ref, NULLIF(lower(trim(email)), '') AS email,
       NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone, NULLIF(trim(city), '') AS city, updated
FROM u""",
}

# Keyed account dimension: versions numbered in (account_id, valid_from) order, with attributes.
ACCOUNT_DIM = ACCOUNT_VERSIONS + "," + BRANCH_LOOKUP + "," + PRODUCT_MAP + """,
adim AS (
  SELECT CAST(row_number() OVER (ORDER BY v.account_id, v.valid_from) AS BIGINT) AS account_key, v.account_id, v.version,
         v.owner_ref, v.product_code, pm.target_code AS product_family, v.currency, v.status, v.credit_limit,
         v.branch_code, blook.branch_name, blook.region_name, v.valid_from, v.valid_to, v.is_current
  FROM v LEFT JOIN pm ON pm.source_code = v.product_code LEFT JOIN blook ON blook.branch_code = v.branch_code)"""

FACT_KEYED = FACT + """,
kv AS (SELECT account_key, account_id, valid_from FROM (
  SELECT CAST(row_number() OVER (ORDER BY account_id, valid_from) AS BIGINT) AS account_key, account_id, valid_from FROM v)),
fk AS (
  SELECT fact.posting_id, CAST(coalesce(kv.account_key, -1) AS BIGINT) AS account_key,
         CAST(strftime(fact.booked_at, '%Y%m%d') AS INTEGER) AS date_key, fact.booked_at, fact.currency, fact.amount,
         fact.amount_rub, fact.channel_c AS channel, fact.txn_category, fact.reversal_of
  FROM fact LEFT JOIN kv ON kv.account_id = fact.dim_account_id AND kv.valid_from = fact.v_valid_from)"""

TURNOVER_AGG = """
SELECT region_name, product_family, channel_c AS channel, month, count(*) AS postings, count(amount_rub) AS rub_count,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS rub_sum, CAST(min(amount_rub) AS DECIMAL(38,2)) AS rub_min,
       CAST(max(amount_rub) AS DECIMAL(38,2)) AS rub_max
FROM fact GROUP BY ALL"""

POSTINGS_COLS = ("posting_id, account_id, booked_at, value_date, amount, currency, txn_code, channel, counterparty, "
                 "narrative, reversal_of, batch_id, loaded_at")

ORACLE_SQL.update({
    "load_account_core": _with(PRODUCT_MAP) + """
SELECT change_id, account_id, op, changed_at, extracted_at, party_ref, NULLIF(upper(trim(product_code)), '') AS product_code,
       pm.target_code AS product_family,
       CASE WHEN NULLIF(upper(trim(currency)), '') = '810' THEN 'RUB' ELSE NULLIF(upper(trim(currency)), '') END AS currency,
       NULLIF(upper(trim(branch_code)), '') AS branch_code, status, opened_on, closed_on, credit_limit, rate_pct,
       overdraft_flag, paperless_flag, sms_flag
FROM (SELECT DISTINCT * FROM account_feed) f LEFT JOIN pm ON pm.source_code = NULLIF(upper(trim(f.product_code)), '')""",

    "scd2_late_change_merge": _with(ACCOUNT_VERSIONS) + """
SELECT account_id, version, status, credit_limit, branch_code, valid_from, valid_to, is_current FROM v""",

    "relink_facts_after_late_changes": _with(POSTINGS_LATEST, ACCOUNT_VERSIONS) + """
SELECT p.posting_id, p.account_id, p.booked_at, coalesce(v.version, -1) AS version, v.status, v.branch_code
FROM p LEFT JOIN v ON v.account_id = p.account_id AND v.valid_from <= p.booked_at
                   AND (v.valid_to IS NULL OR p.booked_at < v.valid_to)""",

    "build_account_dimension": _with(ACCOUNT_DIM) + """
SELECT * FROM adim
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true""",

    "build_posting_fact": _with(FACT_KEYED) + " SELECT * FROM fk",

    "optimize_posting_layout": _with(FACT_KEYED) + """
SELECT * FROM fk WHERE booked_at >= TIMESTAMP '2024-03-01 00:00:00' AND booked_at < TIMESTAMP '2024-04-01 00:00:00'""",

    "build_turnover_aggregate": _with(FACT) + TURNOVER_AGG,

    "refresh_turnover_aggregate": _with(FACT) + TURNOVER_AGG,

    "roll_up_turnover_aggregate": _with(FACT) + """
SELECT region_name, CAST(year(booked_at) AS INTEGER) AS year, CAST(quarter(booked_at) AS INTEGER) AS quarter,
       count(*) AS postings, count(amount_rub) AS rub_count, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS rub_sum,
       CAST(min(amount_rub) AS DECIMAL(38,2)) AS rub_min, CAST(max(amount_rub) AS DECIMAL(38,2)) AS rub_max,
       CASE WHEN count(amount_rub) > 0 THEN CAST(coalesce(sum(amount_rub), 0) AS DOUBLE) / count(amount_rub) END AS avg_rub
FROM fact GROUP BY ALL""",

    "publish_postings_by_month": _with(POSTINGS_LATEST) + """
SELECT *, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month FROM p""",

    "publish_mart_to_database": _with(FACT) + """
SELECT region_name, month, count(*) AS postings, count(DISTINCT dim_account_id) AS accounts,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE amount_rub > 0), 0) AS DECIMAL(38,2)) AS credit_rub,
       CAST(coalesce(sum(-amount_rub) FILTER (WHERE amount_rub < 0), 0) AS DECIMAL(38,2)) AS debit_rub,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub
FROM fact GROUP BY ALL""",

    "jdbc_branch_roundtrip": "SELECT * FROM branches",

    "nightly_incremental_load": _with(POSTINGS_LATEST) + """
SELECT account_id, currency, CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS postings,
       CAST(sum(amount) AS DECIMAL(38,2)) AS net_amount
FROM p GROUP BY ALL""",

    "profile_postings_exact": " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
FROM postings""" for c in POSTINGS_COLS.split(", ")),

    "referential_orphans_report": " UNION ALL ".join(
        f"""SELECT '{name}' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE k NOT IN (SELECT k FROM ({parent}) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT k FROM ({parent}) WHERE k IS NOT NULL)) AS orphan_keys
FROM ({child}) WHERE k IS NOT NULL""" for name, child, parent in [
            ("postings.account_id -> account_feed.account_id", "SELECT account_id AS k FROM postings",
             "SELECT account_id AS k FROM account_feed"),
            ("postings.reversal_of -> postings.posting_id", "SELECT reversal_of AS k FROM postings",
             "SELECT posting_id AS k FROM postings"),
            ("account_holders.account_id -> account_feed.account_id", "SELECT account_id AS k FROM account_holders",
             "SELECT account_id AS k FROM account_feed"),
            ("account_holders.party_ref -> party_feed.party_ref", "SELECT party_ref AS k FROM account_holders",
             "SELECT party_ref AS k FROM party_feed WHERE source_system = 'CBS'"),
            ("account_feed.party_ref -> party_feed.party_ref", "SELECT party_ref AS k FROM account_feed",
             "SELECT party_ref AS k FROM party_feed WHERE source_system = 'CBS'"),
            ("account_feed.branch_code -> branches.branch_code", "SELECT upper(trim(branch_code)) AS k FROM account_feed",
             "SELECT upper(trim(branch_code)) AS k FROM branches"),
            ("party_feed.branch_code -> branches.branch_code", "SELECT upper(trim(branch_code)) AS k FROM party_feed",
             "SELECT upper(trim(branch_code)) AS k FROM branches"),
            ("loan_events.party_ref -> party_feed.party_ref", "SELECT party_ref AS k FROM loan_events",
             "SELECT party_ref AS k FROM party_feed WHERE source_system = 'CRM'"),
            ("offers.party_ref -> party_feed.party_ref", "SELECT party_ref AS k FROM offers",
             "SELECT party_ref AS k FROM party_feed WHERE source_system = 'CRM'"),
        ]),

    "quarantine_party_rows": _with(PARTY_CHANGES) + """,
x AS (
  SELECT change_id, source_system, party_ref, list_sort(list_filter([
    CASE WHEN NULLIF(trim(tax_id), '') IS NULL THEN 'missing_tax_id' END,
    CASE WHEN NULLIF(trim(birth_date), '') IS NOT NULL AND NOT coalesce(
         (regexp_full_match(trim(birth_date), '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(trim(birth_date), '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(trim(birth_date), '\\d{2}\\.\\d{2}\\.\\d{4}') AND try_strptime(trim(birth_date), '%d.%m.%Y') IS NOT NULL), false)
         THEN 'bad_birth_date' END,
    CASE WHEN NULLIF(trim(monthly_income), '') IS NOT NULL AND NOT regexp_full_match(
         replace(regexp_replace(regexp_replace(monthly_income, '\\s', '', 'g'), 'руб\\.?$', ''), ',', '.'), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
         THEN 'bad_income' END,
    CASE WHEN NULLIF(upper(trim(segment_code)), '') IS NOT NULL AND (source_system, upper(trim(segment_code))) NOT IN
         (SELECT source_system, source_code FROM code_map WHERE code_domain = 'segment') THEN 'unknown_segment' END,
    CASE WHEN NULLIF(upper(trim(branch_code)), '') IS NOT NULL AND upper(trim(branch_code)) NOT IN
         (SELECT branch_code FROM branches) THEN 'unknown_branch' END], lambda x: x IS NOT NULL)) AS reasons
  FROM pch)
SELECT * FROM x WHERE len(reasons) > 0""",

    "normalize_party_entities": _with(PARTY_CORE) + """,
live AS (SELECT * FROM pcore WHERE op <> 'D'),
per AS (SELECT 'person' AS entity, tax_id AS key_value, 'birth_date' AS attribute,
               list_sort(list_distinct(list(strftime(birth_date, '%Y-%m-%d')))) AS vals
        FROM live WHERE tax_id IS NOT NULL AND birth_date IS NOT NULL GROUP BY tax_id),
rec AS (SELECT 'record' AS entity, source_system || ':' || party_ref AS key_value, 'tax_id' AS attribute,
               list_sort(list_distinct(list(tax_id))) AS vals
        FROM live WHERE tax_id IS NOT NULL GROUP BY source_system, party_ref)
SELECT entity, key_value, attribute, CAST(len(vals) AS BIGINT) AS n_values, vals FROM (SELECT * FROM per UNION ALL SELECT * FROM rec)
WHERE len(vals) > 1""",

    "cross_system_party_mismatch": _with(PARTY_CURRENT) + """,
f AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tax_id, source_system ORDER BY changed_at DESC, party_ref) AS rn
        FROM pcur WHERE tax_id IS NOT NULL) WHERE rn = 1),
b AS (SELECT a.tax_id, a.full_name AS crm_name, c.full_name AS cbs_name, a.birth_date AS crm_birth, c.birth_date AS cbs_birth,
             a.email AS crm_email, c.email AS cbs_email, a.phone AS crm_phone, c.phone AS cbs_phone
      FROM f a JOIN f c ON a.tax_id = c.tax_id AND a.source_system = 'CRM' AND c.source_system = 'CBS')
SELECT tax_id, 'full_name' AS attribute, crm_name AS crm_value, cbs_name AS cbs_value FROM b
  WHERE replace(lower(crm_name), 'ё', 'е') <> replace(lower(cbs_name), 'ё', 'е')
UNION ALL SELECT tax_id, 'birth_date', strftime(crm_birth, '%Y-%m-%d'), strftime(cbs_birth, '%Y-%m-%d') FROM b
  WHERE crm_birth <> cbs_birth
UNION ALL SELECT tax_id, 'email', crm_email, cbs_email FROM b WHERE lower(crm_email) <> lower(cbs_email)
UNION ALL SELECT tax_id, 'phone', crm_phone, cbs_phone FROM b WHERE crm_phone <> cbs_phone""",

    "build_party_dimension": _with(PARTY_CURRENT) + """,
o AS (SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY CASE WHEN source_system = 'CBS' THEN 0 ELSE 1 END,
                                   changed_at DESC, party_ref) AS k
      FROM pcur WHERE tax_id IS NOT NULL),
i AS (SELECT tax_id,
        arg_min(full_name, k) FILTER (WHERE full_name IS NOT NULL) AS full_name,
        arg_min(birth_date, k) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
        arg_min(segment, k) FILTER (WHERE segment IS NOT NULL) AS segment,
        arg_min(city, k) FILTER (WHERE city IS NOT NULL) AS city,
        arg_min(party_ref, k) FILTER (WHERE source_system = 'CBS') AS cbs_ref,
        arg_min(party_ref, k) FILTER (WHERE source_system = 'CRM') AS crm_ref
      FROM o GROUP BY tax_id)
SELECT CAST(row_number() OVER (ORDER BY tax_id) AS BIGINT) AS party_key, * FROM i
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL""",

    "party_portfolio_summary": _with(FLAT_ACCOUNTS, RATE_POINTS, PARTY_CURRENT) + """,
bal AS (SELECT account_id, ledger_balance FROM (
          SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY balance_date DESC, reported_at DESC) AS rn
          FROM balances WHERE balance_date <= DATE '2024-12-31') WHERE rn = 1),
yr AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM r WHERE rate_date <= DATE '2024-12-31' GROUP BY 1),
a AS (SELECT flat.owner_ref, flat.product_family,
             CAST(round(bal.ledger_balance * CASE WHEN flat.currency = 'RUB' THEN 1 ELSE yr.rate END, 2) AS DECIMAL(38,2)) AS rub
      FROM flat LEFT JOIN bal USING (account_id) LEFT JOIN yr ON yr.currency = flat.currency
      WHERE flat.status <> 'CLOSED'),
g AS (SELECT owner_ref, count(*) AS accounts,
             coalesce(list_sort(list_distinct(list(product_family) FILTER (WHERE product_family IS NOT NULL))), []) AS families,
             CAST(coalesce(sum(rub), 0) AS DECIMAL(38,2)) AS balance_rub FROM a GROUP BY 1)
SELECT g.owner_ref, c.tax_id, g.accounts, g.families, g.balance_rub
FROM g LEFT JOIN (SELECT party_ref, tax_id FROM pcur WHERE source_system = 'CBS') c ON c.party_ref = g.owner_ref""",
})

ORACLE_SQL.update({
    "party_segment_history": _with(PARTY_CORE) + """,
t AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_system, party_ref, changed_at ORDER BY change_id DESC) AS rn
        FROM pcore) WHERE rn = 1),
l AS (SELECT *, lag(op) OVER w AS prev_op, lag(segment) OVER w AS prev_seg, row_number() OVER w AS k
      FROM t WINDOW w AS (PARTITION BY source_system, party_ref ORDER BY changed_at)),
e AS (SELECT *, op <> 'D' AND (k = 1 OR prev_op = 'D' OR segment IS DISTINCT FROM prev_seg) AS is_start FROM l),
ev AS (SELECT *, lead(changed_at) OVER (PARTITION BY source_system, party_ref ORDER BY changed_at) AS next_event
       FROM e WHERE is_start OR op = 'D')
SELECT source_system, party_ref,
       CAST(row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at) AS INTEGER) AS version,
       segment, changed_at AS valid_from, next_event AS valid_to, next_event IS NULL AS is_current
FROM ev WHERE is_start""",

    "holder_turnover_allocation": _with(POSTINGS_RUB) + """,
tov AS (SELECT account_id, CAST(date_trunc('month', booked_at) AS DATE) AS month,
               CAST(sum(amount_rub) AS DECIMAL(18,2)) AS net_rub FROM prub GROUP BY ALL HAVING sum(amount_rub) IS NOT NULL),
h AS (SELECT tov.account_id, tov.month, ah.party_ref, max(ah.share_pct) AS share_pct
      FROM tov JOIN account_holders ah ON ah.account_id = tov.account_id
      WHERE ah.holder_role IN ('OWNER', 'JOINT') AND ah.valid_from <= last_day(tov.month)
        AND (ah.valid_to IS NULL OR ah.valid_to > last_day(tov.month))
      GROUP BY ALL),
a AS (SELECT account_id, month, count(*) AS members, count(share_pct) AS known, sum(share_pct) AS total FROM h GROUP BY ALL),
w AS (SELECT h.account_id, h.month, h.party_ref,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(h.share_pct AS DOUBLE) / CAST(a.total AS DOUBLE)
                  ELSE 1.0 / a.members END AS weight,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(h.share_pct * 100 AS HUGEINT) ELSE 1 END AS num,
             CASE WHEN a.known = a.members AND a.total > 0 THEN CAST(a.total * 100 AS HUGEINT) ELSE a.members END AS den
      FROM h JOIN a USING (account_id, month)),
c AS (SELECT w.*, tov.net_rub, CAST(abs(tov.net_rub) * 100 AS HUGEINT) AS cents FROM w JOIN tov USING (account_id, month)),
b AS (SELECT *, (cents * num) // den AS base, (cents * num) % den AS rem FROM c),
e AS (SELECT *, cents - sum(base) OVER (PARTITION BY account_id, month) AS leftover,
             row_number() OVER (PARTITION BY account_id, month ORDER BY rem DESC, party_ref) AS rk FROM b)
SELECT account_id, month, party_ref, weight, net_rub,
       CAST(CASE WHEN net_rub < 0 THEN -1 ELSE 1 END * (base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END)
            / 100.0 AS DECIMAL(18,2)) AS allocated_rub
FROM e""",
})
