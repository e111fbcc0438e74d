"""DuckDB SQL reference implementations of the checks and diagnostics, used by the tests."""

from tenuremart.columns import ACCEPTED_TYPES
from tenuremart.models.sql import MODEL_CTES, AS_OF_SQL

QUALITY_CTES = f"""{MODEL_CTES},
raw(source_table, account_id_hashed, event_ts, content, load_date) AS (
    SELECT 'account_created', account_id_hashed, created_ts,
        [user_id_hashed, account_type], load_date FROM account_created
    UNION ALL SELECT 'account_closed', account_id_hashed, closed_ts, [], load_date
        FROM account_closed
    UNION ALL SELECT 'account_reopened', account_id_hashed, reopened_ts, [], load_date
        FROM account_reopened
    UNION ALL SELECT 'account_transactions', account_id_hashed, date::TIMESTAMP,
        [transactions_num::VARCHAR], load_date FROM account_transactions),
ordered AS (
    SELECT account_id_hashed, event_ts, account_status,
        lag(account_status) OVER w AS previous_status, lag(event_ts) OVER w AS previous_ts
    FROM history
    WINDOW w AS (PARTITION BY account_id_hashed ORDER BY event_ts NULLS FIRST,
        list_position(['created', 'closed', 'reopened'], account_status))),
bad_beginnings(account_id_hashed, violation_type) AS (
    SELECT account_id_hashed, count_if(account_status = 'created')::VARCHAR AS creations
    FROM history GROUP BY ALL HAVING creations <> '1'
    UNION ALL SELECT account_id_hashed, 'first_event_not_created'
    FROM ordered WHERE previous_status IS NULL AND account_status <> 'created'),
currents AS (
    SELECT account_id_hashed, count(*) FILTER (is_current) AS current_count FROM dim GROUP BY ALL),
overlapping AS (
    SELECT x.account_sk, account_id_hashed, x.valid_from_at, x.valid_to_at
    FROM dim x JOIN dim y USING (account_id_hashed)
    WHERE x.account_sk < y.account_sk AND greatest(x.valid_from_at, y.valid_from_at)
        < least(x.valid_to_at, y.valid_to_at, TIMESTAMP 'infinity')),
odd_types AS (
    SELECT account_type, count(*) AS row_count
    FROM dim WHERE account_type NOT IN {ACCEPTED_TYPES} GROUP BY ALL)"""

MISSING_VALUES = f"""{QUALITY_CTES}
SELECT source_table, unnest(list_filter([
        if(account_id_hashed IS NULL, 'account_id_hashed', NULL),
        if(source_table = 'account_created' AND content[1] IS NULL, 'user_id_hashed', NULL),
        if(event_ts IS NULL, source_table[9:] || '_ts', NULL)], lambda name: name IS NOT NULL)
    ) AS column_name,
    account_id_hashed, content[1] AS user_id_hashed, event_ts, load_date
FROM raw WHERE source_table <> 'account_transactions'"""

DUPLICATE_KEYS = f"""{QUALITY_CTES}
SELECT source_table, account_id_hashed, event_ts AS key_ts,
    count(*) AS row_count, count(DISTINCT content) AS variants
FROM raw GROUP BY ALL HAVING row_count > 1"""

REPEATED_ACCOUNT_KEYS = f"""{MODEL_CTES}
SELECT account_sk, count(account_sk) AS row_count FROM dim GROUP BY ALL HAVING row_count > 1"""

UNACCEPTED_TYPES = f"{QUALITY_CTES} SELECT * FROM odd_types"

ORPHANS = f"""{QUALITY_CTES}
SELECT source_table AS child_relation, 'account_id_hashed' AS column_name,
    account_id_hashed AS missing_value, count(*) AS row_count
FROM raw ANTI JOIN account_created USING (account_id_hashed)
WHERE account_id_hashed IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'dim_account', 'account_id_hashed', account_id_hashed, count(*)
FROM dim ANTI JOIN history USING (account_id_hashed) GROUP BY ALL
UNION ALL SELECT 'dim_account', 'valid_from_date', valid_from_date::VARCHAR, count(*)
FROM dim WHERE valid_from_date NOT IN (SELECT date_day FROM calendar) GROUP BY ALL"""

INVALID_FIRST_EVENTS = f"{QUALITY_CTES} SELECT * FROM bad_beginnings"

EVENTS_OUT_OF_ORDER = f"""{QUALITY_CTES}
SELECT * FROM ordered WHERE ifnull(previous_status, '') || '>' || account_status
    NOT IN ('>created', 'created>closed', 'reopened>closed', 'closed>reopened')"""

MULTIPLE_CURRENT_ROWS = f"{QUALITY_CTES} SELECT * FROM currents WHERE current_count > 1"

OVERLAPPING_PERIODS = f"{QUALITY_CTES} SELECT * FROM overlapping"

METRIC_VIOLATIONS = f"""{MODEL_CTES}
SELECT date_day, violation, seven_day_active_users, users_with_open_account, seven_day_active_rate
FROM fact, LATERAL (VALUES
    ('rate_out_of_bounds', seven_day_active_rate NOT BETWEEN 0 AND 1),
    ('rate_missing', seven_day_active_rate IS NULL AND users_with_open_account > 0),
    ('active_exceeds_open', seven_day_active_users > users_with_open_account)) v(violation, holds)
WHERE holds"""

UNCOVERED_ACCOUNTS = f"""{MODEL_CTES}
SELECT account_id_hashed, count(*) AS start_events, min(valid_from_at) AS first_start_at
FROM expected ANTI JOIN dim USING (account_id_hashed) GROUP BY ALL"""

PERIOD_COUNTS = f"""{MODEL_CTES}
SELECT if(grouping(account_id_hashed) = 1, 'total', 'account') AS grain, account_id_hashed,
    count(*) FILTER (built) AS dimension_rows, count(*) FILTER (NOT built) AS expected_rows,
    dimension_rows - expected_rows AS difference
FROM (SELECT account_id_hashed, true AS built FROM dim
    UNION ALL SELECT account_id_hashed, false FROM expected)
GROUP BY ROLLUP (account_id_hashed) HAVING grain = 'total' OR difference <> 0"""

SOURCE_FRESHNESS = f"""{QUALITY_CTES}
SELECT source_table, max(event_ts) AS max_loaded_at,
    floor(date_diff('microsecond', max(event_ts), ({AS_OF_SQL} + 1)::TIMESTAMP) / 1e6)::BIGINT
        AS age_seconds,
    max(event_ts) FILTER (event_ts <= {AS_OF_SQL} + 1) AS latest_past_at,
    count(*) FILTER (event_ts > {AS_OF_SQL} + 1) AS future_rows
FROM (VALUES ('account_created'), ('account_closed'), ('account_reopened'),
    ('account_transactions')) v(source_table) LEFT JOIN raw USING (source_table)
GROUP BY ALL"""

LATE_ARRIVALS = f"""{QUALITY_CTES},
lags AS (
    SELECT source_table, min(load_date) - event_ts::DATE AS lag
    FROM raw GROUP BY source_table, account_id_hashed, event_ts)
SELECT source_table,
    CASE WHEN lag > 30 THEN 'over_30' WHEN lag > 14 THEN '15_to_30' WHEN lag > 6 THEN '7_to_14'
        WHEN lag > 0 THEN '1_to_6' WHEN lag = 0 THEN 'same_day' WHEN lag < 0 THEN 'ahead'
        ELSE 'unknown' END AS lag_band,
    count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share,
    max(lag)::INTEGER AS max_lag_days
FROM lags GROUP BY source_table, lag_band"""

LOAD_VOLUMES = f"""{QUALITY_CTES},
load_days AS (
    SELECT source_table,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM raw GROUP BY source_table),
loads AS (
    SELECT source_table, load_date, count(content) AS row_count
    FROM load_days LEFT JOIN raw USING (source_table, load_date) GROUP BY ALL)
SELECT *, if(count(*) OVER w = 7, median(row_count) OVER w, NULL)::BIGINT AS baseline,
    CASE WHEN ifnull(baseline, 0) = 0 THEN 'no_baseline' WHEN row_count = 0 THEN 'missing'
        WHEN 2 * row_count < baseline THEN 'low' WHEN 2 * row_count > 3 * baseline THEN 'high'
        ELSE 'ok' END AS verdict
FROM loads
WINDOW w AS (
    PARTITION BY source_table ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

METRIC_RESTATEMENTS = f"""{MODEL_CTES},
seen AS (
    SELECT DISTINCT delay, date, account_id_hashed, date + delay AS known
    FROM account_transactions, (VALUES (0), (14), (1000000)) v(delay)
    WHERE transactions_num > 0 AND load_date <= date + delay),
starts AS (
    SELECT account_id_hashed, created_ts AS started, load_date FROM account_created
    UNION SELECT account_id_hashed, reopened_ts, load_date FROM account_reopened),
seen_open AS (
    SELECT DISTINCT seen.* FROM seen JOIN starts USING (account_id_hashed)
    WHERE starts.load_date <= known AND started::DATE <= date AND NOT EXISTS (
        SELECT 1 FROM account_closed c
        WHERE c.account_id_hashed = seen.account_id_hashed AND c.load_date <= known
            AND closed_ts > started AND closed_ts::DATE < date)),
seen_users AS (
    SELECT delay, date AS date_day, ifnull(min(user_id_hashed), 'not_informed') AS holder
    FROM seen_open JOIN account_created USING (account_id_hashed)
    WHERE load_date <= known GROUP BY delay, date, account_id_hashed, created_ts)
SELECT date_day, count(DISTINCT holder) FILTER (delay = 0) AS first_reported,
    count(DISTINCT holder) FILTER (delay = 14) AS after_repair,
    count(DISTINCT holder) FILTER (delay > 14) AS latest
FROM days LEFT JOIN seen_users USING (date_day) GROUP BY ALL"""

CURRENT_COUNT_BREAKDOWN = f"""{QUALITY_CTES}
SELECT current_count, count(*) AS number_of_accounts
FROM currents WHERE current_count <> 1 GROUP BY ALL ORDER BY ALL"""

TYPE_FREQUENCIES = f"""{MODEL_CTES}
SELECT account_type, count(*) AS n FROM dim GROUP BY ALL ORDER BY n DESC"""

SUSPECT_TRACES = f"""{QUALITY_CTES},
entries(account_id_hashed, entry, entry_ts, valid_to_at, is_current) AS (
    SELECT account_id_hashed, 'period', valid_from_at, valid_to_at, is_current FROM dim
    UNION ALL SELECT account_id_hashed, account_status, event_ts, NULL, NULL FROM history)
SELECT account_id_hashed, row_number() OVER (
        PARTITION BY account_id_hashed ORDER BY entry_ts NULLS FIRST,
        list_position(['created', 'closed', 'reopened', 'period'], entry)) AS step,
    entry, entry_ts, valid_to_at, is_current
FROM entries JOIN currents USING (account_id_hashed) WHERE current_count > 1"""

DROPPED_TRANSACTIONS = f"""{MODEL_CTES}
SELECT date, account_id_hashed, transactions_num,
    CASE WHEN date IS NULL OR account_id_hashed IS NULL THEN 'null_key'
        WHEN transactions_num IS NULL THEN 'null_count'
        WHEN transactions_num <= 0 THEN 'not_positive'
        WHEN count(is_current) = 0 THEN 'unknown_account'
        WHEN count(*) FILTER (valid_from_date <= date) = 0 THEN 'before_opening'
        WHEN count(*) FILTER (date BETWEEN valid_from_date AND ifnull(valid_to_date, date)) = 0
            THEN 'closed' END AS reason
FROM counts LEFT JOIN dim USING (account_id_hashed)
GROUP BY date, account_id_hashed, transactions_num HAVING reason IS NOT NULL"""
