"""Reference SQL for the jobs in ``jobs``, written independently for DuckDB.

Each constant is a complete query over the landed tables registered as views
under their own names (card_transactions, terminal_snapshots,
passport_blacklist, cards, accounts, bank_clients, feed_files). The tests run
both and compare the rows. The SQL takes the simple, unscalable route on
purpose (row_number dedup, full windows per card, an ASOF join, a keys x dates
grid for history), so it checks the Spark plans by a different method.
"""

from __future__ import annotations

# Shared steps: typed lines, counted transactions, enriched transactions.
LINES_CTE = r"""
lines AS (
  SELECT t.*,
         try_strptime(regexp_extract(feed_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE AS file_day,
         CASE WHEN regexp_full_match(trim(amt, ' '), '[0-9]+(,[0-9]+)?')
              THEN try_cast(replace(trim(amt, ' '), ',', '.') AS DECIMAL(38,3)) END AS amt_wide
  FROM card_transactions t
),
checked AS (
  SELECT *,
    CASE WHEN trans_date IS NULL THEN 'null_trans_date'
         WHEN card_num IS NULL THEN 'null_card_num'
         WHEN NOT (amt IS NULL OR trim(amt, ' ') = '' OR coalesce(amt_wide < 100000, false)) THEN 'bad_amount'
         WHEN coalesce(length(trans_id) > 200, false) OR coalesce(length(amt) > 200, false)
           OR coalesce(length(card_num) > 200, false) OR coalesce(length(oper_type) > 200, false)
           OR coalesce(length(oper_result) > 200, false) OR coalesce(length(terminal) > 200, false)
           THEN 'too_long'
    END AS reason,
    CASE WHEN amt_wide < 100000 THEN amt_wide::DECIMAL(8,3) END AS amount
  FROM lines
),
counted AS (
  SELECT * FROM checked WHERE reason IS NULL AND file_day <= trans_date::DATE
),
staged AS (
  SELECT trans_id, trans_date, amount AS amt, card_num, oper_type, oper_result, terminal,
         file_day AS business_date, feed_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_day DESC, amount DESC NULLS LAST,
                                 oper_result DESC NULLS LAST, trans_date DESC, card_num DESC, oper_type DESC,
                                 terminal DESC) AS rn
    FROM counted)
  WHERE rn = 1
)"""

HOLDERS_CTE = r"""
holders AS (
  SELECT trim(c.card_num, ' ') AS card_num, c.account, a.valid_to, b.client_id, b.last_name, b.first_name,
         b.patronymic, b.passport_num, b.passport_valid_to, b.phone
  FROM cards c JOIN accounts a ON c.account = a.account JOIN bank_clients b ON a.client = b.client_id
),
enriched AS (
  SELECT s.trans_id, s.trans_date, s.amt, s.card_num, s.oper_result, s.terminal, h.account, h.valid_to,
         h.client_id, h.passport_num, h.passport_valid_to, h.last_name, h.first_name, h.patronymic, h.phone
  FROM staged s JOIN holders h ON s.card_num = h.card_num
),
blocks AS (
  SELECT trim(passport_num, ' ') AS passport_key,
         min(greatest(entry_dt,
             try_strptime(regexp_extract(list_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE)) AS blocked_from
  FROM passport_blacklist WHERE entry_dt IS NOT NULL GROUP BY 1
),
eb AS (
  SELECT e.*, b.blocked_from FROM enriched e LEFT JOIN blocks b ON trim(e.passport_num, ' ') = b.passport_key
)"""

TERMINALS_CTE = r"""
term_rows AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address,
         try_strptime(regexp_extract(snapshot_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE AS d
  FROM terminal_snapshots
  WHERE coalesce(length(terminal_id) <= 100, true) AND coalesce(length(terminal_type) <= 100, true)
    AND coalesce(length(terminal_city) <= 100, true) AND coalesce(length(terminal_address) <= 100, true)
),
term_snap AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, d FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal_id, d ORDER BY terminal_type DESC NULLS LAST,
                                 terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST) AS rn
    FROM term_rows) WHERE rn = 1
),
located AS (
  SELECT s.trans_id, s.card_num, s.trans_date, s.terminal, t.terminal_city, t.terminal_address
  FROM (SELECT *, trans_date::DATE AS own_day FROM staged) s
  ASOF JOIN term_snap t ON s.terminal = t.terminal_id AND s.own_day >= t.d
),
prev AS (
  SELECT *, lag(trans_id) OVER w AS prev_trans_id, lag(terminal_city) OVER w AS prev_city,
         lag(trans_date) OVER w AS prev_trans_date
  FROM located WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)"""

REPORT_COLS = r"""trans_id, card_num, trans_date AS event_dt, passport_num AS passport,
  last_name || ' ' || first_name || ' ' || patronymic AS fio, phone"""

LABEL_PASSPORT_SQL = "'Совершение операции при просроченном или заблокированном паспорте'"
LABEL_CONTRACT_SQL = "'Совершение операции при недействующем договоре'"
LABEL_CITY_SQL = "'Совершение операций в разных городах в течение одного часа'"
LABEL_PROBING_SQL = "'Попытка подбора суммы'"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _rule(where_from: str, label: str) -> str:
    return (f"SELECT {REPORT_COLS}, {label} AS event_type, date_trunc('day', trans_date)::TIMESTAMP AS report_dt "
            f"FROM {where_from}")


PROBING_CTE = r"""
seq AS (
  SELECT *, lag(oper_result) OVER w AS p_res, lag(amt) OVER w AS p_amt
  FROM staged WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
),
runs AS (
  SELECT *, coalesce(p_res = 'REJECT' AND p_amt > amt, false) AS cont,
         sum(CASE WHEN coalesce(p_res = 'REJECT' AND p_amt > amt, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS UNBOUNDED PRECEDING) AS run_id
  FROM seq
),
probes AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY card_num, run_id ORDER BY trans_date
                             RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW) - 1 AS recent
    FROM runs)
  WHERE oper_result = 'SUCCESS' AND cont AND recent >= 3
),
day_seq AS (
  SELECT *, lag(oper_result) OVER w AS p_res, lag(amt) OVER w AS p_amt, lag(trans_date) OVER w AS p_dt
  FROM staged WINDOW w AS (PARTITION BY card_num, trans_date::DATE ORDER BY trans_date, trans_id)
),
day_runs AS (
  SELECT *, coalesce(p_res = 'REJECT' AND p_amt > amt, false) AS cont,
         sum(CASE WHEN coalesce(p_res = 'REJECT' AND p_amt > amt, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY card_num, trans_date::DATE ORDER BY trans_date, trans_id ROWS UNBOUNDED PRECEDING) AS run_id
  FROM day_seq
),
day_runs2 AS (
  SELECT *, min(trans_date) OVER (PARTITION BY card_num, trans_date::DATE, run_id) AS run_start,
         row_number() OVER (PARTITION BY card_num, trans_date::DATE, run_id ORDER BY trans_date, trans_id) AS pos
  FROM day_runs
),
long_probes AS (
  SELECT * FROM day_runs2
  WHERE oper_result = 'SUCCESS' AND cont AND pos - 1 >= 2 AND p_dt >= run_start + INTERVAL 20 MINUTE
)"""

HITS_CTE = r"""
hits AS (
  """ + _rule("eb WHERE (passport_valid_to IS NOT NULL AND trans_date > passport_valid_to::TIMESTAMP) "
              "OR (blocked_from IS NOT NULL AND trans_date::DATE >= blocked_from)", LABEL_PASSPORT_SQL) + r"""
  UNION ALL
  """ + _rule("enriched WHERE valid_to IS NOT NULL AND valid_to < trans_date::DATE", LABEL_CONTRACT_SQL) + r"""
  UNION ALL
  """ + _rule("enriched WHERE trans_id IN (SELECT trans_id FROM prev WHERE terminal_city <> prev_city "
              "AND trans_date <= prev_trans_date + INTERVAL 1 HOUR)", LABEL_CITY_SQL) + r"""
  UNION ALL
  """ + _rule("enriched WHERE trans_id IN (SELECT trans_id FROM probes)", LABEL_PROBING_SQL) + r"""
)"""

STAGED_TRANSACTIONS_SQL = _with(LINES_CTE) + """
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, business_date FROM staged"""

TRANSACTION_QUARANTINE_SQL = _with(LINES_CTE) + """
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, feed_file, reason
FROM checked WHERE reason IS NOT NULL"""

PARSE_DECIMAL_COMMA_SQL = _with(LINES_CTE) + """
SELECT trans_id, feed_file, amt AS amt_text, amount, (amt IS NULL OR trim(amt, ' ') = '' OR amount IS NOT NULL) AS amount_ok
FROM checked"""

BUSINESS_DAY_TRANSACTIONS_SQL = _with(LINES_CTE) + """
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, business_date FROM staged
WHERE trans_date::DATE = DATE '2024-03-15'"""

BANK_CARD_HOLDERS_SQL = _with(LINES_CTE, HOLDERS_CTE) + "SELECT * FROM holders"

ENRICH_TRANSACTIONS_SQL = _with(LINES_CTE, HOLDERS_CTE) + "SELECT * FROM enriched"

BLACKLIST_LOOKUP_SQL = _with(LINES_CTE, HOLDERS_CTE) + "SELECT trans_id, passport_num, blocked_from FROM eb"

EXPIRED_PASSPORT_SQL = _with(LINES_CTE, HOLDERS_CTE) + _rule(
    "enriched WHERE passport_valid_to IS NOT NULL AND trans_date > passport_valid_to::TIMESTAMP", LABEL_PASSPORT_SQL)

EXPIRED_PASSPORT_BY_DAY_SQL = _with(LINES_CTE, HOLDERS_CTE) + _rule(
    "enriched WHERE passport_valid_to IS NOT NULL AND trans_date::DATE > passport_valid_to", LABEL_PASSPORT_SQL)

BLACKLISTED_PASSPORT_SQL = _with(LINES_CTE, HOLDERS_CTE) + _rule(
    "eb WHERE blocked_from IS NOT NULL AND trans_date::DATE >= blocked_from", LABEL_PASSPORT_SQL)

PASSPORT_FRAUD_SQL = _with(LINES_CTE, HOLDERS_CTE) + _rule(
    "eb WHERE (passport_valid_to IS NOT NULL AND trans_date > passport_valid_to::TIMESTAMP) "
    "OR (blocked_from IS NOT NULL AND trans_date::DATE >= blocked_from)", LABEL_PASSPORT_SQL)

INVALID_CONTRACT_SQL = _with(LINES_CTE, HOLDERS_CTE) + _rule(
    "enriched WHERE valid_to IS NOT NULL AND valid_to < trans_date::DATE", LABEL_CONTRACT_SQL)

TERMINAL_LOOKUP_SQL = _with(LINES_CTE, TERMINALS_CTE) + "SELECT * FROM located"

PREVIOUS_CITY_SQL = _with(LINES_CTE, TERMINALS_CTE) + """
SELECT trans_id, card_num, trans_date, terminal_city, prev_trans_id, prev_city, prev_trans_date FROM prev"""

CITY_HOP_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE) + _rule(
    "enriched WHERE trans_id IN (SELECT trans_id FROM prev WHERE terminal_city <> prev_city "
    "AND trans_date <= prev_trans_date + INTERVAL 1 HOUR)", LABEL_CITY_SQL)

CITY_CHANGE_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE) + _rule(
    "enriched WHERE trans_id IN (SELECT trans_id FROM prev WHERE terminal_city <> prev_city)", LABEL_CITY_SQL)

AMOUNT_PROBING_SQL = _with(LINES_CTE, HOLDERS_CTE, PROBING_CTE) + _rule(
    "enriched WHERE trans_id IN (SELECT trans_id FROM probes)", LABEL_PROBING_SQL)

AMOUNT_PROBING_LONG_SPAN_SQL = _with(LINES_CTE, HOLDERS_CTE, PROBING_CTE) + _rule(
    "enriched WHERE trans_id IN (SELECT trans_id FROM long_probes)", LABEL_PROBING_SQL)

BACKFILL_FRAUD_REPORT_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE) + """
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM hits"""

FRAUD_REPORT_DAY_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE) + """
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM hits WHERE event_dt::DATE = DATE '2024-03-15'"""

FRAUD_HITS_BY_RULE_DAY_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE) + """
SELECT event_dt::DATE AS report_day, event_type, count(*) AS hits, count(DISTINCT card_num) AS cards,
       count(DISTINCT passport) AS passports
FROM hits GROUP BY 1, 2"""

MULTI_RULE_TRANSACTIONS_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE) + """
SELECT trans_id, count(DISTINCT event_type)::INT AS rule_count, list_sort(list(DISTINCT event_type)) AS labels
FROM hits GROUP BY 1 HAVING count(DISTINCT event_type) >= 2"""

CARD_TIMELINE_SQL = _with(LINES_CTE, HOLDERS_CTE) + """
SELECT trans_id, card_num, trans_date, amt, oper_result,
       row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id)::INT AS row_no
FROM enriched WHERE trans_date::DATE = DATE '2024-03-15'"""

DECLINING_REJECT_RUNS_SQL = _with(LINES_CTE, HOLDERS_CTE) + """,
eseq AS (
  SELECT *, lag(oper_result) OVER w AS p_res, lag(amt) OVER w AS p_amt
  FROM enriched WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
),
eruns AS (
  SELECT *, sum(CASE WHEN coalesce(p_res = 'REJECT' AND p_amt > amt, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS UNBOUNDED PRECEDING) AS run_id
  FROM eseq
),
eruns2 AS (
  SELECT *, first_value(trans_id) OVER (PARTITION BY card_num, run_id ORDER BY trans_date, trans_id) AS run_first_id,
         row_number() OVER (PARTITION BY card_num, run_id ORDER BY trans_date, trans_id)::INT AS run_pos,
         count(*) OVER (PARTITION BY card_num, run_id)::INT AS run_len
  FROM eruns
)
SELECT trans_id, card_num, trans_date, amt, oper_result, run_first_id, run_pos, run_len FROM eruns2 WHERE run_len >= 2"""

DUPLICATE_TRANSACTION_AUDIT_SQL = r"""
SELECT trans_id, count(*) AS lines, count(DISTINCT feed_file) AS files,
       count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal)) AS variants,
       min(try_strptime(regexp_extract(feed_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE) AS first_file,
       max(try_strptime(regexp_extract(feed_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE) AS last_file
FROM card_transactions GROUP BY 1 HAVING count(*) >= 2"""

FEED_MANIFEST_SQL = r"""
WITH parts AS (
  SELECT file_name, landed_ts,
         CASE WHEN strpos(file_name, '_') > 0 THEN regexp_extract(file_name, '^(.*)_([^_]*)$', 1) END AS prefix,
         CASE WHEN strpos(file_name, '_') > 0 THEN regexp_extract(file_name, '^(.*)_([^_]*)$', 2) END AS rest
  FROM feed_files
), split AS (
  SELECT file_name, landed_ts,
         CASE WHEN prefix IN ('transactions', 'terminals', 'passport_blacklist') THEN prefix END AS feed,
         CASE WHEN regexp_full_match(rest, '[0-9]{8}\..+') THEN try_strptime(substr(rest, 1, 8), '%d%m%Y')::DATE END
           AS file_date,
         CASE WHEN regexp_full_match(rest, '.{8}\..+') THEN substr(rest, 10) END AS extension
  FROM parts
)
SELECT *, coalesce(feed IS NOT NULL AND file_date IS NOT NULL
                   AND extension = CASE WHEN feed = 'transactions' THEN 'txt' ELSE 'xlsx' END, false) AS supported
FROM split"""

FEED_BATCHES_SQL = "WITH m AS (" + FEED_MANIFEST_SQL + r"""
), b AS (
  SELECT file_date AS business_date,
         min(CASE WHEN feed = 'transactions' THEN file_name END) AS transactions_file,
         min(CASE WHEN feed = 'terminals' THEN file_name END) AS terminals_file,
         min(CASE WHEN feed = 'passport_blacklist' THEN file_name END) AS blacklist_file
  FROM m WHERE supported GROUP BY 1
)
SELECT business_date, row_number() OVER (ORDER BY business_date)::INT AS batch_no,
       transactions_file, terminals_file, blacklist_file FROM b"""

# History by a keys x load-dates grid: the state of every key on every load date.
TERMINAL_HISTORY_CTE = r"""
loads AS (SELECT DISTINCT try_strptime(regexp_extract(snapshot_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE AS d
          FROM terminal_snapshots),
keys AS (SELECT DISTINCT terminal_id FROM term_snap),
grid AS (
  SELECT k.terminal_id, l.d, s.terminal_type, s.terminal_city, s.terminal_address, s.terminal_id IS NOT NULL AS present
  FROM keys k CROSS JOIN loads l
  LEFT JOIN term_snap s ON s.terminal_id = k.terminal_id AND s.d = l.d
),
grid2 AS (
  SELECT *, lag(present) OVER w AS p_present, lag(terminal_type) OVER w AS p_type,
         lag(terminal_city) OVER w AS p_city, lag(terminal_address) OVER w AS p_addr,
         max(CASE WHEN present THEN 1 ELSE 0 END) OVER (PARTITION BY terminal_id ORDER BY d
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM grid WINDOW w AS (PARTITION BY terminal_id ORDER BY d)
),
events AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, d, false AS is_tombstone FROM grid2
  WHERE present AND (NOT coalesce(p_present, false) OR p_type IS DISTINCT FROM terminal_type
        OR p_city IS DISTINCT FROM terminal_city OR p_addr IS DISTINCT FROM terminal_address)
  UNION ALL
  SELECT terminal_id, p_type, p_city, p_addr, d, true FROM grid2
  WHERE NOT present AND p_present
),
hist AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address,
         d::TIMESTAMP AS effective_from,
         coalesce(lead(d) OVER (PARTITION BY terminal_id ORDER BY d)::TIMESTAMP - INTERVAL 1 SECOND,
                  TIMESTAMP '2999-12-31 23:59:59') AS effective_to,
         is_tombstone
  FROM events
)"""

TERMINAL_HISTORY_BACKFILL_SQL = _with(TERMINALS_CTE.split("located AS")[0].rstrip().rstrip(","),
                                      TERMINAL_HISTORY_CTE) + """
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' AND NOT is_tombstone THEN 'N' ELSE 'Y' END AS deleted_flg,
       effective_from, effective_to, is_tombstone
FROM hist"""

BLACKLIST_HISTORY_CTE = r"""
bl_rows AS (
  SELECT entry_dt, passport_num,
         try_strptime(regexp_extract(list_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE AS d
  FROM passport_blacklist
),
bl_snap AS (
  SELECT passport_num, d, max(entry_dt) AS entry_dt FROM bl_rows GROUP BY 1, 2
),
loads AS (
  SELECT d FROM bl_rows
  UNION
  SELECT try_strptime(regexp_extract(file_name, '^passport_blacklist_([0-9]{8})\.xlsx$', 1), '%d%m%Y')::DATE AS d
  FROM feed_files WHERE d IS NOT NULL
),
keys AS (SELECT DISTINCT passport_num FROM bl_snap),
grid AS (
  SELECT k.passport_num, l.d, s.entry_dt, s.passport_num IS NOT NULL AS present
  FROM keys k CROSS JOIN loads l LEFT JOIN bl_snap s ON s.passport_num = k.passport_num AND s.d = l.d
),
grid2 AS (
  SELECT *, lag(present) OVER w AS p_present, lag(entry_dt) OVER w AS p_entry
  FROM grid WINDOW w AS (PARTITION BY passport_num ORDER BY d)
),
events AS (
  SELECT passport_num, entry_dt, d, false AS is_tombstone FROM grid2
  WHERE present AND (NOT coalesce(p_present, false) OR p_entry IS DISTINCT FROM entry_dt)
  UNION ALL
  SELECT passport_num, p_entry, d, true FROM grid2 WHERE NOT present AND p_present
),
hist AS (
  SELECT entry_dt, passport_num, d::TIMESTAMP AS effective_from,
         coalesce(lead(d) OVER (PARTITION BY passport_num ORDER BY d)::TIMESTAMP - INTERVAL 1 SECOND,
                  TIMESTAMP '2999-12-31 23:59:59') AS effective_to,
         is_tombstone
  FROM events
)"""

BLACKLIST_HISTORY_BACKFILL_SQL = _with(BLACKLIST_HISTORY_CTE) + """
SELECT entry_dt, passport_num,
       CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' AND NOT is_tombstone THEN 'N' ELSE 'Y' END AS deleted_flg,
       effective_from, effective_to, is_tombstone
FROM hist"""

SCD2_AS_OF_SQL = _with(TERMINALS_CTE.split("located AS")[0].rstrip().rstrip(","), TERMINAL_HISTORY_CTE) + """
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM hist
WHERE NOT is_tombstone AND effective_from <= TIMESTAMP '2024-03-15 12:00:00'
  AND TIMESTAMP '2024-03-15 12:00:00' <= effective_to"""

BLACKLIST_AS_OF_SQL = _with(BLACKLIST_HISTORY_CTE) + """
SELECT entry_dt, passport_num FROM hist
WHERE NOT is_tombstone AND effective_from <= TIMESTAMP '2024-04-10 08:00:00'
  AND TIMESTAMP '2024-04-10 08:00:00' <= effective_to"""

LATE_TRANSACTIONS_SQL = _with(LINES_CTE) + """
SELECT c.trans_id, c.trans_date, c.feed_file, (c.file_day - c.trans_date::DATE)::INT AS days_late,
       coalesce(s.business_date < c.file_day, false) AS counted
FROM checked c LEFT JOIN staged s ON s.trans_id = c.trans_id
WHERE c.reason IS NULL AND c.file_day > c.trans_date::DATE"""

LOAD_RECONCILIATION_SQL = _with(LINES_CTE) + """,
rep AS (
  SELECT feed_file, sum(n - 1) AS repeats FROM (
    SELECT feed_file, count(*) AS n FROM checked WHERE reason IS NULL
    GROUP BY feed_file, trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal) GROUP BY 1
),
cnt AS (SELECT feed_file, count(*) AS counted FROM staged GROUP BY 1)
SELECT c.feed_file, min(c.file_day) AS business_date, count(*) AS lines, count(c.reason) AS invalid,
       coalesce(any_value(r.repeats), 0)::BIGINT AS repeats,
       count(CASE WHEN c.reason IS NULL AND c.trans_date::DATE < c.file_day THEN 1 END) AS late,
       coalesce(any_value(k.counted), 0)::BIGINT AS counted
FROM checked c LEFT JOIN rep r ON r.feed_file = c.feed_file LEFT JOIN cnt k ON k.feed_file = c.feed_file
GROUP BY c.feed_file"""

HOP_SEQUENCE_SQL = _with(LINES_CTE, TERMINALS_CTE) + """
SELECT trans_id, card_num, trans_date, terminal_city, prev_city, prev_trans_date,
       dense_rank() OVER (PARTITION BY card_num ORDER BY trans_date)::INT AS hop_no
FROM prev WHERE terminal_city <> prev_city"""

TERM_BASE = TERMINALS_CTE.split("located AS")[0].rstrip().rstrip(",")

RETIRED_TERMINALS_SQL = _with(TERM_BASE, TERMINAL_HISTORY_CTE) + """
SELECT terminal_id, terminal_city AS last_city, terminal_address AS last_address, effective_from AS retired_at
FROM hist WHERE is_tombstone AND effective_to = TIMESTAMP '2999-12-31 23:59:59'"""

TERMINAL_RELOCATIONS_SQL = _with(TERM_BASE, TERMINAL_HISTORY_CTE) + """
SELECT terminal_id, effective_from AS moved_at, from_city, terminal_city AS to_city FROM (
  SELECT *, lag(terminal_city) OVER (PARTITION BY terminal_id ORDER BY effective_from) AS from_city
  FROM hist WHERE NOT is_tombstone)
WHERE terminal_city <> from_city"""

TERMINAL_CHANGE_LOG_SQL = _with(TERM_BASE, TERMINAL_HISTORY_CTE) + """
SELECT effective_from::DATE AS load_date, terminal_id,
       CASE WHEN is_tombstone THEN 'deleted' WHEN p_tomb IS NULL OR p_tomb THEN 'new' ELSE 'changed' END AS change_type,
       p_city AS old_city, terminal_city AS new_city
FROM (SELECT *, lag(is_tombstone) OVER w AS p_tomb, lag(terminal_city) OVER w AS p_city
      FROM hist WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from))"""

# The history as of the loads before 2024-03-15, and that day's snapshot.
_TERM_BEFORE = TERMINAL_HISTORY_CTE.replace("loads AS (", "all_loads AS (", 1).replace(
    "FROM terminal_snapshots),",
    "FROM terminal_snapshots),\nloads AS (SELECT d FROM all_loads WHERE d < DATE '2024-03-15'),", 1
).replace("keys AS (SELECT DISTINCT terminal_id FROM term_snap)",
          "keys AS (SELECT DISTINCT terminal_id FROM term_snap WHERE d < DATE '2024-03-15')")
_TERM_DAY = r""",
cur AS (SELECT * FROM hist WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND NOT is_tombstone),
today AS (SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM term_snap WHERE d = DATE '2024-03-15')
"""

SCD2_NEW_ROWS_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """
SELECT * FROM today WHERE terminal_id NOT IN (SELECT terminal_id FROM cur)"""

SCD2_CHANGED_ROWS_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """
SELECT t.* FROM today t JOIN cur c USING (terminal_id)
WHERE t.terminal_type IS DISTINCT FROM c.terminal_type OR t.terminal_city IS DISTINCT FROM c.terminal_city
   OR t.terminal_address IS DISTINCT FROM c.terminal_address"""

SCD2_DELETED_KEYS_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """
SELECT terminal_id FROM cur WHERE terminal_id NOT IN (SELECT terminal_id FROM today)"""

SCD2_INSERT_NEW_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """
SELECT *, 'N' AS deleted_flg, TIMESTAMP '2024-03-15 00:00:00' AS effective_from,
       TIMESTAMP '2999-12-31 23:59:59' AS effective_to, false AS is_tombstone
FROM today WHERE terminal_id NOT IN (SELECT terminal_id FROM cur)"""

SCD2_APPLY_CHANGES_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """,
changed AS (
  SELECT t.* FROM today t JOIN cur c USING (terminal_id)
  WHERE t.terminal_type IS DISTINCT FROM c.terminal_type OR t.terminal_city IS DISTINCT FROM c.terminal_city
     OR t.terminal_address IS DISTINCT FROM c.terminal_address)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'Y' AS deleted_flg, effective_from,
       TIMESTAMP '2024-03-14 23:59:59' AS effective_to, false AS is_tombstone
FROM cur WHERE terminal_id IN (SELECT terminal_id FROM changed)
UNION ALL
SELECT *, 'N', TIMESTAMP '2024-03-15 00:00:00', TIMESTAMP '2999-12-31 23:59:59', false FROM changed"""

SCD2_APPLY_DELETES_SQL = _with(TERM_BASE, _TERM_BEFORE) + _TERM_DAY + """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'Y' AS deleted_flg, effective_from,
       TIMESTAMP '2024-03-14 23:59:59' AS effective_to, false AS is_tombstone
FROM cur WHERE terminal_id NOT IN (SELECT terminal_id FROM today)
UNION ALL
SELECT terminal_id, terminal_type, terminal_city, terminal_address, 'Y', TIMESTAMP '2024-03-15 00:00:00',
       TIMESTAMP '2999-12-31 23:59:59', true
FROM cur WHERE terminal_id NOT IN (SELECT terminal_id FROM today)"""

ORPHAN_TRANSACTIONS_SQL = _with(LINES_CTE, TERMINALS_CTE) + """
SELECT s.trans_id, s.card_num, s.terminal,
       CASE WHEN c.account IS NULL THEN 'unknown_card' WHEN a.account IS NULL THEN 'unknown_account'
            ELSE 'unknown_client' END AS reason
FROM staged s LEFT JOIN cards c ON trim(c.card_num, ' ') = s.card_num
LEFT JOIN accounts a ON a.account = c.account LEFT JOIN bank_clients b ON b.client_id = a.client
WHERE c.account IS NULL OR a.account IS NULL OR b.client_id IS NULL
UNION ALL
SELECT trans_id, card_num, terminal, 'unknown_terminal' FROM staged
WHERE trans_id NOT IN (SELECT trans_id FROM located)"""

CITY_HOP_PAIRS_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE) + """
SELECT trans_id, prev_trans_id, card_num, prev_city AS from_city, terminal_city AS to_city,
       lag_terminal AS from_terminal, terminal AS to_terminal,
       date_diff('second', prev_trans_date, trans_date) AS gap_seconds
FROM (SELECT *, lag(terminal) OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS lag_terminal FROM prev)
WHERE terminal_city <> prev_city AND trans_date <= prev_trans_date + INTERVAL 1 HOUR
  AND card_num IN (SELECT card_num FROM holders)"""

PASSPORT_FRAUD_REASONS_SQL = _with(LINES_CTE, HOLDERS_CTE) + """
SELECT trans_id, trans_date, passport_num AS passport,
       CASE WHEN e AND b THEN 'both' WHEN e THEN 'expired' ELSE 'blacklisted' END AS reason,
       passport_valid_to, blocked_from
FROM (SELECT *, coalesce(trans_date > passport_valid_to::TIMESTAMP, false) AS e,
             coalesce(trans_date::DATE >= blocked_from, false) AS b FROM eb)
WHERE e OR b"""

CLIENT_FRAUD_SUMMARY_SQL = _with(LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE) + """
SELECT passport, max(fio) AS fio, count(*) AS hits, count(DISTINCT event_type)::INT AS rules,
       min(event_dt) AS first_event, max(event_dt) AS last_event
FROM hits GROUP BY passport"""

REPORT_PROJECTION_SQL = _with(LINES_CTE, HOLDERS_CTE) + """
SELECT trans_id, trans_date AS event_dt, passport_num AS passport,
       last_name || ' ' || first_name || ' ' || patronymic AS fio, phone, """ + LABEL_CONTRACT_SQL + """ AS event_type,
       date_trunc('day', trans_date)::TIMESTAMP AS report_dt
FROM enriched"""

WATERMARK_ADVANCE_SQL = _with(LINES_CTE) + r""",
loads AS (
  SELECT 'transactions' AS table_name, file_day AS load_date, max(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS ok
  FROM checked GROUP BY 2
  UNION ALL
  SELECT 'terminals', try_strptime(regexp_extract(snapshot_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE,
         max(CASE WHEN coalesce(length(terminal_id) <= 100, true) AND coalesce(length(terminal_type) <= 100, true)
                   AND coalesce(length(terminal_city) <= 100, true) AND coalesce(length(terminal_address) <= 100, true)
                  THEN 1 ELSE 0 END)
  FROM terminal_snapshots GROUP BY 2
  UNION ALL
  SELECT 'passport_blacklist', try_strptime(regexp_extract(list_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE, 1
  FROM passport_blacklist GROUP BY 2
)
SELECT table_name, load_date,
       coalesce(max(CASE WHEN ok = 1 THEN load_date::TIMESTAMP END) OVER (PARTITION BY table_name ORDER BY load_date
                ROWS UNBOUNDED PRECEDING), TIMESTAMP '1900-01-01 00:00:00') AS max_update_dt
FROM loads"""

BLACKLIST_MONTH_RESET_AUDIT_SQL = r"""
WITH rows AS (
  SELECT trim(passport_num, ' ') AS passport,
         try_strptime(regexp_extract(list_file, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y')::DATE AS d
  FROM passport_blacklist
), months AS (
  SELECT date_trunc('month', d)::DATE AS m, max(d) AS last_d, min(d) AS first_d FROM rows GROUP BY 1
), pairs AS (
  SELECT a.m, a.last_d, b.first_d AS next_first FROM months a JOIN months b ON b.m = a.m + INTERVAL 1 MONTH
)
SELECT DISTINCT p.m AS month_start, r.passport,
       EXISTS (SELECT 1 FROM rows x WHERE x.passport = r.passport AND x.d > p.next_first) AS relisted
FROM pairs p JOIN rows r ON r.d = p.last_d
WHERE r.passport NOT IN (SELECT passport FROM rows y WHERE y.d = p.next_first)"""

PROBING_CHAINS_SQL = _with(LINES_CTE, HOLDERS_CTE, PROBING_CTE) + """,
hit AS (SELECT * FROM probes WHERE card_num IN (SELECT card_num FROM holders)),
members AS (
  SELECT h.trans_id AS success_id, h.card_num, h.trans_date AS success_dt, h.amt AS success_amt,
         r.trans_id, r.trans_date, r.amt
  FROM hit h JOIN runs r ON r.card_num = h.card_num AND r.run_id = h.run_id
  WHERE (r.trans_date, r.trans_id) < (h.trans_date, h.trans_id)
)
SELECT success_id, card_num, count(*)::INT AS run_rejects,
       count(*) FILTER (WHERE trans_date >= success_dt - INTERVAL 20 MINUTE)::INT AS window_rejects,
       min(trans_date) FILTER (WHERE trans_date >= success_dt - INTERVAL 20 MINUTE) AS first_reject_dt,
       success_dt,
       arg_min(amt, (trans_date, trans_id)) FILTER (WHERE trans_date >= success_dt - INTERVAL 20 MINUTE) AS first_amt,
       success_amt,
       date_diff('second', min(trans_date) FILTER (WHERE trans_date >= success_dt - INTERVAL 20 MINUTE), success_dt)
         AS span_seconds
FROM members GROUP BY success_id, card_num, success_dt, success_amt"""
