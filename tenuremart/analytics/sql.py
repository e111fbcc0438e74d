"""DuckDB SQL reference implementations of the analytics queries, used as test oracles."""

from tenuremart.defaults import CALENDAR_START
from tenuremart.models.sql import MODEL_CTES, AS_OF_SQL

_ACTIVE_RATE_EXPR = "seven_day_active_users / nullif(users_with_open_account, 0) AS seven_day_active_rate"
_NEXT_SEVEN_DAYS = "date + unnest(range(7))::INTEGER AS date_day"


def build_lookup_sql(dim_table: str) -> str:
    """Build the SQL for a point-in-time join of the lookup requests to `dim_table`."""
    return f"""
SELECT lookup_id, l.account_id_hashed, lookup_ts,
    count(is_current) OVER (PARTITION BY lookup_id) AS matching_rows,
    account_sk, user_id_hashed, account_type, valid_from_at, valid_to_at
FROM (SELECT DISTINCT * FROM account_lookups) l LEFT JOIN {dim_table} d
    ON l.account_id_hashed = d.account_id_hashed AND valid_from_at <= lookup_ts
    AND lookup_ts < ifnull(valid_to_at, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY lookup_id ORDER BY valid_from_at DESC, user_id_hashed, account_type) = 1"""


ACCOUNTS_AS_OF = MODEL_CTES + build_lookup_sql("dim")

CURRENT_ACCOUNTS = f"""{MODEL_CTES}
SELECT account_sk, account_id_hashed, user_id_hashed, account_type, valid_from_at
FROM dim WHERE is_current"""

PERIODS_WITH_CALENDAR = f"""{MODEL_CTES},
attributes AS (
    SELECT date_day, dayname(date_day), date_trunc('week', date_day)::DATE,
        date_trunc('month', date_day)::DATE, quarter(date_day)::INTEGER, year(date_day)::INTEGER
    FROM calendar)
SELECT account_id_hashed, valid_from_at, valid_to_at, COLUMNS('^(from|to)_') FROM dim
LEFT JOIN attributes f(
    valid_from_date, from_day_name, from_week_start, from_month_start, from_quarter, from_year
) USING (valid_from_date)
LEFT JOIN attributes t(
    valid_to_date, to_day_name, to_week_start, to_month_start, to_quarter, to_year
) USING (valid_to_date)"""

USER_DIMENSION = f"""{MODEL_CTES}
SELECT * REPLACE (ifnull(active_days, 0) AS active_days) FROM (
    SELECT user_id_hashed, sha256(user_id_hashed) AS user_sk,
        count(DISTINCT account_id_hashed) AS accounts,
        count(DISTINCT account_id_hashed) FILTER (is_current) AS current_accounts,
        min(valid_from_at) AS first_opened_at, max(valid_to_at) AS last_closed_at
    FROM dim GROUP BY ALL
) LEFT JOIN (
    SELECT user_id_hashed, min(date) AS first_active_date, max(date) AS last_active_date,
        count(*) AS active_days
    FROM activity GROUP BY ALL
) USING (user_id_hashed)"""

KEYED_TRANSACTIONS = f"""{MODEL_CTES}
SELECT c.*, max_by(account_sk, valid_from_at) AS account_sk, max(valid_from_at) AS valid_from_at
FROM counts c LEFT JOIN dim d ON c.account_id_hashed = d.account_id_hashed
    AND date BETWEEN valid_from_date AND ifnull(valid_to_date, 'infinity')
GROUP BY ALL"""

USER_OPEN_SPANS = f"""{MODEL_CTES}
SELECT user_id_hashed, min(date_day) AS first_day, max(date_day) AS last_day,
    count(*)::INTEGER AS open_days,
    (first_day - lag(last_day) OVER (PARTITION BY user_id_hashed ORDER BY run) - 1)::INTEGER
        AS gap_days
FROM (
    SELECT *, date_day - rank() OVER (PARTITION BY user_id_hashed ORDER BY date_day)::INTEGER AS run
    FROM open_users)
GROUP BY user_id_hashed, run"""

ACCOUNT_FLOWS = f"""{MODEL_CTES},
presence AS (
    SELECT account_type, date_day + later AS date_day, account_id_hashed,
        bool_or(later = 0) AS today, bool_or(later = 1) AS yesterday
    FROM open_accounts, (VALUES (0), (1)) v(later) GROUP BY ALL),
type_days AS (
    SELECT account_type,
        unnest(generate_series(min(date_day), {AS_OF_SQL}, INTERVAL 1 DAY))::DATE AS date_day
    FROM open_accounts GROUP BY account_type)
SELECT account_type, date_day, count(*) FILTER (today) AS open_accounts,
    count(*) FILTER (today AND NOT yesterday) AS gained,
    count(*) FILTER (yesterday AND NOT today) AS lost
FROM type_days LEFT JOIN presence USING (account_type, date_day) GROUP BY ALL"""

SURVIVAL_CURVE = f"""{MODEL_CTES},
subjects AS (
    SELECT DISTINCT account_id_hashed, valid_from_at, account_type,
        ifnull(valid_to_date <= {AS_OF_SQL}, false) AS ended,
        (if(ended, valid_to_date, {AS_OF_SQL}) - valid_from_date)::INTEGER AS duration_days
    FROM dim WHERE valid_from_date <= {AS_OF_SQL}),
exits AS (
    SELECT account_type, duration_days,
        (SELECT count(*) FROM subjects
            WHERE account_type = s.account_type AND duration_days >= s.duration_days) AS at_risk,
        count(*) FILTER (ended) AS closed, count(*) FILTER (NOT ended) AS censored
    FROM subjects s GROUP BY account_type, duration_days)
SELECT *, product(1 - closed / at_risk) OVER (
    PARTITION BY account_type ORDER BY duration_days) AS survival
FROM exits"""

DORMANT_ACCOUNTS = f"""{MODEL_CTES},
uses AS (SELECT * FROM counts WHERE transactions_num > 0 AND date <= {AS_OF_SQL})
SELECT account_id_hashed, min(valid_from_date) AS open_since, max(date) AS last_used_date
FROM dim LEFT JOIN uses USING (account_id_hashed)
WHERE valid_from_date <= {AS_OF_SQL} - 89 AND ifnull(valid_to_date >= {AS_OF_SQL}, true)
GROUP BY ALL HAVING count(*) FILTER (date >= {AS_OF_SQL} - 89) = 0"""

ELIGIBLE_ONLY_METRICS = f"""{MODEL_CTES},
eligible AS (
    SELECT * FROM open_users
    SEMI JOIN (SELECT user_id_hashed, {_NEXT_SEVEN_DAYS} FROM activity)
        USING (date_day, user_id_hashed))
SELECT *, {_ACTIVE_RATE_EXPR} FROM (
    SELECT date_day, daily_active_users, count(user_id_hashed) AS seven_day_active_users,
        users_with_open_account
    FROM fact LEFT JOIN eligible USING (date_day) GROUP BY ALL)"""

ROLLING_ACTIVE_USERS = f"""{MODEL_CTES}
SELECT date_day, count(DISTINCT user_id_hashed) FILTER (date = date_day) AS active_1d,
    count(DISTINCT user_id_hashed) FILTER (date > date_day - 7) AS active_7d,
    count(DISTINCT user_id_hashed) FILTER (date > date_day - 28) AS active_28d,
    count(DISTINCT user_id_hashed) AS active_90d, active_1d / nullif(active_28d, 0) AS stickiness
FROM days LEFT JOIN activity ON date BETWEEN date_day - 89 AND date_day GROUP BY date_day"""

METRICS_BY_TYPE = f"""{MODEL_CTES}
SELECT *, {_ACTIVE_RATE_EXPR} FROM (
    SELECT account_type, date_day,
        (SELECT count(*) FROM typed_activity
            WHERE account_type = t.account_type AND date = d.date_day) AS daily_active_users,
        (SELECT count(DISTINCT user_id_hashed) FROM typed_activity
            WHERE account_type = t.account_type AND date BETWEEN d.date_day - 6 AND d.date_day
        ) AS seven_day_active_users,
        (SELECT count(DISTINCT user_id_hashed) FROM open_accounts
            WHERE account_type = t.account_type AND date_day = d.date_day
        ) AS users_with_open_account
    FROM (SELECT DISTINCT account_type FROM dim) t, days d)"""

METRICS_BY_COHORT = f"""{MODEL_CTES},
cohorts AS (
    SELECT user_id_hashed, date_trunc('month', min(date_day))::DATE AS cohort_month
    FROM open_users GROUP BY ALL)
SELECT cohort_month, date_day,
    count(DISTINCT user_id_hashed) FILTER (active) AS seven_day_active_users,
    count(*) FILTER (NOT active) AS users_with_open_account, {_ACTIVE_RATE_EXPR}
FROM (SELECT {_NEXT_SEVEN_DAYS}, user_id_hashed, true AS active FROM activity
    UNION ALL SELECT *, false FROM open_users) JOIN cohorts USING (user_id_hashed)
WHERE date_day <= {AS_OF_SQL} GROUP BY cohort_month, date_day"""

_USER_DAYS = f"""{MODEL_CTES},
user_days AS (
    SELECT * FROM (SELECT *, false AS active FROM open_users UNION ALL SELECT *, true FROM activity)
    WHERE date_day <= {AS_OF_SQL})"""

CALENDAR_ROLLUP = f"""{_USER_DAYS}
SELECT grain, date_trunc(grain, date_day)::DATE AS unit_start,
    count(DISTINCT user_id_hashed) FILTER (active) AS active_users,
    count(DISTINCT user_id_hashed) FILTER (NOT active) AS open_users,
    count(*) FILTER (active) AS active_user_days, active_users / open_users AS active_rate
FROM user_days, (VALUES ('week'), ('month'), ('quarter'), ('year')) v(grain)
WHERE date_day >= '{CALENDAR_START}' GROUP BY grain, unit_start"""

PRIOR_YEAR = f"""{MODEL_CTES}
SELECT f.date_day, f.seven_day_active_users, f.seven_day_active_rate,
    f.date_day - 364 AS prior_date, p.seven_day_active_users AS prior_active_users,
    p.seven_day_active_rate AS prior_rate,
    f.seven_day_active_users / nullif(prior_active_users, 0) AS active_ratio,
    f.seven_day_active_rate / nullif(prior_rate, 0) AS rate_ratio
FROM fact f LEFT JOIN fact p ON p.date_day = f.date_day - 364"""

MONTHLY_RETENTION = f"""{MODEL_CTES},
cohorts AS (
    SELECT user_id_hashed, date_trunc('month', min(valid_from_date))::DATE AS cohort_month
    FROM dim WHERE valid_from_date <= {AS_OF_SQL} GROUP BY ALL),
user_months AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, {AS_OF_SQL})))::INTEGER
        AS months_since
    FROM cohorts)
SELECT cohort_month, months_since, count(DISTINCT m.user_id_hashed) AS cohort_users,
    count(DISTINCT a.user_id_hashed) AS active_users, active_users / cohort_users AS retention
FROM user_months m LEFT JOIN activity a ON a.user_id_hashed = m.user_id_hashed
    AND date <= {AS_OF_SQL} AND date_trunc('month', date) = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since"""

WEEKLY_GROWTH = f"""{MODEL_CTES},
active_weeks AS (
    SELECT user_id_hashed, list(DISTINCT date_trunc('week', date)::DATE) AS weeks
    FROM activity WHERE date <= {AS_OF_SQL} GROUP BY ALL),
user_weeks AS (
    SELECT weeks, unnest(generate_series(list_min(weeks), {AS_OF_SQL}, INTERVAL 7 DAY))::DATE
        AS week_start
    FROM active_weeks),
flags AS (
    SELECT week_start, week_start IN weeks AS now, week_start - 7 IN weeks AS before,
        week_start = list_min(weeks) AS is_new
    FROM user_weeks)
SELECT week_start, count(*) FILTER (now) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (now AND before) AS retained_users,
    count(*) FILTER (now AND NOT before AND NOT is_new) AS returning_users,
    count(*) FILTER (before AND NOT now) AS lapsed_users
FROM flags GROUP BY ALL"""

STATE_PROJECTION = f"""{_USER_DAYS},
open_weeks AS (
    SELECT user_id_hashed, date_trunc('week', date_day)::DATE AS week,
        if(bool_or(active), 'active', 'idle') AS open_state
    FROM user_days GROUP BY ALL),
steps AS (
    SELECT ifnull(open_state, 'closed') AS user_state,
        lead(user_state) OVER (PARTITION BY user_id_hashed ORDER BY week) AS next_state
    FROM (
        SELECT user_id_hashed,
            unnest(generate_series(min(week), {AS_OF_SQL}, INTERVAL 7 DAY))::DATE AS week
        FROM open_weeks GROUP BY user_id_hashed
    ) LEFT JOIN open_weeks USING (user_id_hashed, week)),
states(user_state) AS (VALUES ('active'), ('idle'), ('closed')),
chances AS (
    SELECT a.user_state, b.user_state AS target, if(count(next_state) = 0,
        (a.user_state = b.user_state)::DOUBLE,
        count(*) FILTER (next_state = b.user_state) / count(next_state)) AS chance
    FROM states a LEFT JOIN steps USING (user_state), states b GROUP BY a.user_state, b.user_state),
projection(weeks_ahead, user_state, expected_users) AS (
    SELECT 0, user_state,
        (SELECT count(*) FROM steps WHERE user_state = s.user_state AND next_state IS NULL)::DOUBLE
    FROM states s
    UNION ALL SELECT weeks_ahead + 1, target, sum(expected_users * chance)
    FROM projection JOIN chances USING (user_state) WHERE weeks_ahead < 26 GROUP BY ALL)
SELECT * FROM projection"""

LINKED_USER_GROUPS = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT account_id_hashed, user_id_hashed FROM account_created
    WHERE account_id_hashed IS NOT NULL AND user_id_hashed IS NOT NULL),
reach(user_id_hashed, reached) AS (
    SELECT user_id_hashed, user_id_hashed FROM holders
    UNION SELECT r.user_id_hashed, b.user_id_hashed
    FROM reach r JOIN holders a ON a.user_id_hashed = r.reached
    JOIN holders b USING (account_id_hashed))
SELECT r.user_id_hashed, min(reached) AS group_id, count(DISTINCT reached) AS group_users,
    count(DISTINCT account_id_hashed) AS group_accounts
FROM reach r JOIN holders h ON h.user_id_hashed = r.reached GROUP BY ALL"""
