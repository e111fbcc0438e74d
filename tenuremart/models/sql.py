"""Unoptimized reference implementations of the core models in DuckDB SQL.

The tests compare the Spark jobs against these queries. `MODEL_CTES` starts a `WITH` clause over
the raw logs, which the queries in other packages extend.
"""

from datetime import date

from tenuremart.defaults import AS_OF, CALENDAR_END, CALENDAR_START

AS_OF_SQL = f"DATE '{AS_OF}'"

CALENDAR_CTE = f"""
calendar AS (
    SELECT unnest(generate_series(
        DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY))::DATE AS date_day)"""


def build_model_ctes(
    suffix: str = "",
    as_of: date = AS_OF,
    predicate: str = "true",
    logs: str = "account_",
):
    """Return the CTEs for every model, with `suffix` appended to their names.

    The CTEs read the tables `<logs>created`, `<logs>closed` and so on, filtered by `predicate`.
    """
    return f"""
created{suffix} AS (
    SELECT DISTINCT ON (account_id_hashed, created_ts)
        account_id_hashed, user_id_hashed, account_type, created_ts
    FROM {logs}created WHERE {predicate}
    ORDER BY user_id_hashed NULLS LAST, account_type NULLS LAST),
closed{suffix} AS (SELECT DISTINCT account_id_hashed, closed_ts FROM {logs}closed WHERE {predicate}),
reopened{suffix} AS (SELECT DISTINCT account_id_hashed, reopened_ts FROM {logs}reopened WHERE {predicate}),
counts{suffix} AS (
    SELECT date, account_id_hashed, max(transactions_num) AS transactions_num
    FROM {logs}transactions WHERE {predicate} GROUP BY ALL),
history{suffix}(account_id_hashed, event_ts, account_status, user_id_hashed, account_type) AS (
    SELECT account_id_hashed, created_ts, 'created',
        ifnull(user_id_hashed, 'not_informed'), ifnull(account_type, 'not_informed')
    FROM created{suffix}
    UNION ALL SELECT *, 'closed', 'not_applied', 'not_applied' FROM closed{suffix}
    UNION ALL SELECT *, 'reopened', 'not_applied', 'not_applied' FROM reopened{suffix}),
expected{suffix} AS (
    SELECT account_id_hashed, event_ts AS valid_from_at
    FROM history{suffix} WHERE account_status <> 'closed'),
periods{suffix} AS (
    SELECT DISTINCT e.*, (
        SELECT min(closed_ts) FROM closed{suffix} c
        WHERE c.account_id_hashed = e.account_id_hashed AND closed_ts > e.valid_from_at
    ) AS valid_to_at
    FROM expected{suffix} e),
dim{suffix} AS (
    SELECT md5(account_id_hashed || strftime(valid_from_at, '%Y-%m-%d %H:%M:%S.%f')) AS account_sk,
        account_id_hashed, user_id_hashed, account_type, valid_to_at IS NULL AS is_current,
        valid_from_at::DATE AS valid_from_date, valid_to_at::DATE AS valid_to_date,
        valid_from_at, valid_to_at
    FROM periods{suffix} JOIN history{suffix} USING (account_id_hashed)
    WHERE account_status = 'created'),
typed_activity{suffix} AS (
    SELECT DISTINCT date, user_id_hashed, account_type
    FROM counts{suffix} JOIN dim{suffix} USING (account_id_hashed)
    WHERE transactions_num > 0 AND date BETWEEN valid_from_date AND ifnull(valid_to_date, date)),
activity{suffix} AS (SELECT DISTINCT date, user_id_hashed FROM typed_activity{suffix}),
open_accounts{suffix} AS (
    SELECT account_id_hashed, user_id_hashed, account_type, unnest(generate_series(
        valid_from_date, ifnull(valid_to_date, DATE '{as_of}'), INTERVAL 1 DAY))::DATE AS date_day
    FROM dim{suffix}),
open_users{suffix} AS (SELECT DISTINCT date_day, user_id_hashed FROM open_accounts{suffix}),
days{suffix} AS (
    SELECT date_day FROM calendar
    WHERE date_day >= (SELECT min(date) - 6 FROM activity{suffix}) AND date_day <= DATE '{as_of}'),
fact{suffix} AS ({build_fact_query(f"days{suffix}", f"activity{suffix}", f"open_users{suffix}")})"""


def build_fact_query(
    spine_table: str, activity_table: str, open_users_table: str
) -> str:
    """Return the SQL that computes the daily fact table from the three given tables."""
    return f"""
    SELECT *, seven_day_active_users / nullif(users_with_open_account, 0) AS seven_day_active_rate
    FROM (
        SELECT date_day,
            (SELECT count(*) FROM {activity_table} WHERE date = d.date_day) AS daily_active_users,
            (SELECT count(DISTINCT user_id_hashed) FROM {activity_table}
                WHERE date BETWEEN d.date_day - 6 AND d.date_day) AS seven_day_active_users,
            (SELECT count(*) FROM {open_users_table} o
                WHERE o.date_day = d.date_day) AS users_with_open_account
        FROM {spine_table} d)"""


MODEL_CTES = f"WITH RECURSIVE {CALENDAR_CTE}, {build_model_ctes()}"

STAGED_CREATIONS = f"{MODEL_CTES} SELECT * FROM created"
STAGED_CLOSURES = f"{MODEL_CTES} SELECT * FROM closed"
STAGED_REOPENINGS = f"{MODEL_CTES} SELECT * FROM reopened"
STAGED_TRANSACTIONS = f"{MODEL_CTES} SELECT * FROM counts"
STATUS_HISTORY = f"{MODEL_CTES} SELECT * FROM history"
EXPECTED_PERIODS = f"{MODEL_CTES} SELECT * FROM expected"
ACCOUNT_DIMENSION = f"{MODEL_CTES} SELECT * FROM dim"
USER_ACTIVITY = f"{MODEL_CTES} SELECT * FROM activity"
OPEN_USERS = f"{MODEL_CTES} SELECT * FROM open_users"
USER_METRICS = f"{MODEL_CTES} SELECT * FROM fact"
