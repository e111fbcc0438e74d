"""DuckDB reference queries used to test the final results of the streaming jobs."""

from tenuremart.feed.sql import PARSED_LINES_CTES
from tenuremart.models.sql import MODEL_CTES, AS_OF_SQL

EVENT_TIMELINE = (
    f"{MODEL_CTES} SELECT account_id_hashed, event_ts, account_status FROM history"
)

ACCOUNT_PERIODS = f"""{MODEL_CTES}
SELECT DISTINCT account_id_hashed, valid_from_at, valid_to_at, is_current
FROM dim WHERE valid_from_at IS NOT NULL"""

OPEN_USER_COUNTS = f"""{MODEL_CTES}
SELECT date_day, count(*) AS users_with_open_account
FROM open_users WHERE date_day <= {AS_OF_SQL} GROUP BY ALL"""

QUICK_REOPENS = f"""{MODEL_CTES}
SELECT c.*, min(reopened_ts) AS reopened_ts, count(reopened_ts) > 0 AS undone
FROM closed c LEFT JOIN reopened r ON r.account_id_hashed = c.account_id_hashed
    AND reopened_ts BETWEEN closed_ts AND closed_ts + INTERVAL 168 HOUR
WHERE c.account_id_hashed IS NOT NULL AND closed_ts IS NOT NULL GROUP BY ALL"""

REPORTED_COUNTS = """
SELECT date, account_id_hashed, max(transactions_num) AS transactions_num, count(*) AS reports
FROM account_transactions GROUP BY ALL"""

ACTIVE_USER_COUNTS = f"""{MODEL_CTES}
SELECT date + later::INTEGER AS date_day, count(*) FILTER (later = 0) AS daily_active_users,
    count(DISTINCT user_id_hashed) AS seven_day_active_users
FROM activity, range(7) v(later) GROUP BY ALL"""

ACTIVITY_SPELLS = f"""{MODEL_CTES},
uses AS (
    SELECT account_id_hashed, date,
        date - lag(date) OVER (PARTITION BY account_id_hashed ORDER BY date) > 7 AS breaks
    FROM counts WHERE transactions_num > 0 AND account_id_hashed IS NOT NULL AND date IS NOT NULL)
SELECT account_id_hashed, min(date) AS first_date, max(date) AS last_date, count(*) AS used_days
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY account_id_hashed ORDER BY date) AS spell
    FROM uses)
GROUP BY account_id_hashed, spell"""

ROUTE_COUNTS = f"""{PARSED_LINES_CTES}
SELECT load_date, source_table,
    CASE WHEN status <> 'ok' THEN status
        WHEN account_id_hashed IS NULL OR event_date IS NULL THEN 'null_key'
        WHEN load_date - event_date > 14 THEN 'too_late' ELSE 'accepted' END AS route,
    count(*) AS line_count
FROM (SELECT *, coalesce(created_ts, closed_ts, reopened_ts, date)::DATE AS event_date FROM lines)
GROUP BY ALL"""
