"""Reference SQL for the jobs in ``investigations``, written for DuckDB like that in ``jobs_sql``."""

from __future__ import annotations

from fraudmart.plans.jobs_sql import (
    HITS_CTE, HOLDERS_CTE, LABEL_CITY_SQL, LABEL_PROBING_SQL, LINES_CTE, PROBING_CTE, TERMINALS_CTE,
)

REPORT_CTES = ",".join((LINES_CTE, HOLDERS_CTE, TERMINALS_CTE, PROBING_CTE, HITS_CTE))

BUSIEST_CARDS_BY_DAY_SQL = f"""WITH {LINES_CTE},
n AS (SELECT trans_date::DATE AS day, card_num, count(*) AS operations FROM staged GROUP BY 1, 2)
SELECT day, card_num, place::INT AS place, operations, share FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY operations DESC) AS place, operations / sum(operations) OVER (PARTITION BY day) AS share FROM n)
WHERE place <= 10"""

COMPROMISE_POINTS_SQL = f"""WITH {LINES_CTE},{HOLDERS_CTE},{PROBING_CTE},
attacks AS (SELECT card_num, min(trans_date::DATE) AS day FROM enriched WHERE trans_id IN (SELECT trans_id FROM probes) GROUP BY 1)
SELECT terminal, count(DISTINCT s.card_num) AS cards,
       count(DISTINCT CASE WHEN s.trans_date::DATE < a.day THEN s.card_num END) AS later_attacked,
       count(DISTINCT CASE WHEN s.trans_date::DATE < a.day THEN s.card_num END) / count(DISTINCT s.card_num) AS share
FROM staged s LEFT JOIN attacks a ON s.card_num = a.card_num WHERE terminal IS NOT NULL GROUP BY 1"""

RULE_THRESHOLD_BACKTEST_SQL = f"""WITH {LINES_CTE},{HOLDERS_CTE},{TERMINALS_CTE},{PROBING_CTE},
settings AS (
  SELECT {LABEL_CITY_SQL} AS event_type, m AS minutes, 0 AS min_rejects FROM (SELECT unnest([15, 30, 60, 120]) AS m)
  UNION ALL
  SELECT {LABEL_PROBING_SQL}, m, k FROM (SELECT unnest([10, 20, 30]) AS m), (SELECT unnest([2, 3, 4]) AS k)
),
tails AS (
  SELECT r.trans_id, r.card_num, s.minutes, s.min_rejects, count(*) AS rejects
  FROM runs r JOIN runs b ON b.card_num = r.card_num AND b.run_id = r.run_id AND b.trans_id <> r.trans_id
  JOIN settings s ON s.min_rejects > 0 AND b.trans_date >= r.trans_date - to_minutes(s.minutes)
  WHERE r.oper_result = 'SUCCESS' AND r.cont GROUP BY ALL
),
found AS (
  SELECT s.*, p.card_num FROM settings s JOIN prev p ON s.min_rejects = 0 AND p.terminal_city <> p.prev_city
    AND p.trans_date <= p.prev_trans_date + to_minutes(s.minutes)
  UNION ALL
  SELECT s.*, t.card_num FROM settings s JOIN tails t ON s.minutes = t.minutes AND s.min_rejects = t.min_rejects AND t.rejects >= s.min_rejects
)
SELECT s.event_type, s.minutes::INT AS minutes, s.min_rejects::INT AS min_rejects, count(h.card_num) AS hits, count(DISTINCT h.card_num) AS cards
FROM settings s LEFT JOIN (SELECT f.* FROM found f JOIN holders USING (card_num)) h
  ON s.event_type = h.event_type AND s.minutes = h.minutes AND s.min_rejects = h.min_rejects
GROUP BY 1, 2, 3"""

FRAUD_CASES_SQL = f"""WITH {REPORT_CTES},
marked AS (
  SELECT *, CASE WHEN event_dt <= lag(event_dt) OVER w + INTERVAL 168 HOUR THEN 0 ELSE 1 END AS opens
  FROM hits WINDOW w AS (PARTITION BY passport ORDER BY event_dt, trans_id, event_type)
),
cases AS (SELECT *, sum(opens) OVER (PARTITION BY passport ORDER BY event_dt, trans_id, event_type ROWS UNBOUNDED PRECEDING) AS case_no FROM marked),
money AS (
  SELECT passport, case_no, sum(amt) AS amount
  FROM (SELECT DISTINCT passport, case_no, trans_id FROM cases) JOIN staged USING (trans_id) WHERE oper_result = 'SUCCESS' GROUP BY 1, 2
)
SELECT c.passport, c.case_no::INT AS case_no, min(event_dt) AS opened, max(event_dt) AS last_event, count(DISTINCT trans_id) AS transactions,
       count(DISTINCT card_num) AS cards, count(DISTINCT event_type)::INT AS rules, coalesce(any_value(amount), 0)::DECIMAL(18,3) AS amount
FROM cases c LEFT JOIN money m ON c.passport = m.passport AND c.case_no = m.case_no GROUP BY 1, 2"""

FRAUD_REPORT_RANGE_SQL = f"""WITH {REPORT_CTES}
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM hits WHERE event_dt::DATE BETWEEN DATE '2024-02-27' AND DATE '2024-03-17'"""


def _every_line_counts(sql: str) -> str:
    """The same steps with late lines in."""
    assert " AND file_day <= trans_date::DATE" in sql
    return sql.replace(" AND file_day <= trans_date::DATE", "")


LATE_ARRIVAL_RESTATEMENT_SQL = f"""WITH
a AS (WITH {REPORT_CTES} SELECT trans_id, event_type, card_num, event_dt FROM hits),
b AS (WITH {_every_line_counts(REPORT_CTES)} SELECT trans_id, event_type, card_num, event_dt FROM hits)
SELECT DISTINCT trans_id, event_type, 'added' AS change, card_num, event_dt FROM b ANTI JOIN a USING (trans_id, event_type)
UNION ALL
SELECT DISTINCT trans_id, event_type, 'withdrawn', card_num, event_dt FROM a ANTI JOIN b USING (trans_id, event_type)"""

ATTACK_GROUPS_SQL = f"""WITH RECURSIVE {REPORT_CTES},
attacked AS (
  SELECT DISTINCT h.event_dt::DATE AS day, h.card_num, s.terminal FROM hits h JOIN staged s USING (trans_id)
  WHERE h.event_type IN ({LABEL_CITY_SQL}, {LABEL_PROBING_SQL})
),
reached AS (
  SELECT DISTINCT day, card_num, card_num AS other FROM attacked
  UNION
  SELECT r.day, r.card_num, b.card_num FROM reached r JOIN attacked a ON a.day = r.day AND a.card_num = r.other
  JOIN attacked b ON b.day = a.day AND b.terminal = a.terminal
),
named AS (SELECT day, card_num, min(other) AS group_card FROM reached GROUP BY 1, 2)
SELECT n.day, n.card_num, n.group_card, g.cards AS group_cards, g.terminals AS group_terminals
FROM named n JOIN (SELECT day, group_card, count(DISTINCT card_num) AS cards, count(DISTINCT terminal) AS terminals
                   FROM named JOIN attacked USING (day, card_num) GROUP BY 1, 2) g ON g.day = n.day AND g.group_card = n.group_card"""

CARD_ACTIVITY_FEATURES_SQL = f"""WITH {LINES_CTE}
SELECT s.trans_id, s.card_num, s.trans_date, floor(epoch(s.trans_date - max(e.trans_date)))::BIGINT AS seconds_since_last,
       count(e.trans_id) FILTER (e.trans_date >= s.trans_date - INTERVAL 1 HOUR) AS operations_1h,
       count(e.trans_id) FILTER (e.trans_date >= s.trans_date - INTERVAL 24 HOUR AND e.oper_result = 'REJECT') AS rejects_24h,
       count(DISTINCT e.terminal) FILTER (e.trans_date >= s.trans_date - INTERVAL 24 HOUR) AS terminals_24h,
       CASE WHEN s.terminal IS NOT NULL THEN NOT coalesce(bool_or(e.terminal = s.terminal), false) END AS new_terminal,
       s.amt::DOUBLE / nullif(avg(e.amt) FILTER (e.trans_date >= s.trans_date - INTERVAL 720 HOUR), 0) AS amount_ratio
FROM staged s LEFT JOIN staged e ON e.card_num = s.card_num
  AND (e.trans_date < s.trans_date OR e.trans_date = s.trans_date AND e.trans_id < s.trans_id)
GROUP BY s.trans_id, s.card_num, s.trans_date, s.terminal, s.amt"""
