"""DuckDB reference SQL for the expected results of the maintenance jobs, used by the tests."""

from collections.abc import Sequence
from datetime import date

from tenuremart.columns import ACCEPTED_TYPES
from tenuremart.defaults import AS_OF, WEEK
from tenuremart.models.relations import RELATIONS
from tenuremart.models.sql import (
    MODEL_CTES,
    AS_OF_SQL,
    build_fact_query,
    build_model_ctes,
)
from tenuremart.plans.queries import MONTH_ENDS, PAUSED_SCHEDULE
from tenuremart.quality.sql import QUALITY_CTES

# Maps each built relation to the name of its CTE.
RELATION_TO_CTE = {
    "stg_accounts_created": "created",
    "stg_accounts_closed": "closed",
    "stg_accounts_reopened": "reopened",
    "stg_accounts_transactions": "counts",
    "int_account_status_history": "history",
    "expected_dim_account_periods": "expected",
    "int_user_activity_daily": "activity",
    "int_open_users_daily": "open_users",
    "dim_account": "dim",
    "dim_date": "calendar",
    "fct_user_metrics_daily": "fact",
}


def build_run_series_ctes(schedule: Sequence[date], last_logs: str = "account_") -> str:
    """Return CTEs for an initial build and its refreshes, with the final fact table in `stored`."""
    ctes = []
    for run_index, day in enumerate(schedule):
        log_prefix = last_logs if day == schedule[-1] else "account_"
        ctes.append(
            build_model_ctes(
                f"_{run_index}", day, f"load_date <= DATE '{day}'", log_prefix
            )
        )
        ctes.append(
            _refresh_ctes(run_index, day) if run_index else _initial_build_ctes(day)
        )
    return (
        f"{', '.join(ctes)}, stored AS (SELECT * FROM stored_fact_{len(schedule) - 1})"
    )


def build_refreshed_fact_query(as_of: date) -> str:
    """Return a query over `stored` that flags the rows written by the `as_of` run."""
    return f"SELECT * EXCLUDE (written_on), written_on = DATE '{as_of}' AS refreshed FROM stored"


def _initial_build_ctes(day: date) -> str:
    return f"""
stored_open_0 AS (SELECT * FROM open_users_0),
stored_fact_0 AS (SELECT *, DATE '{day}' AS written_on FROM fact_0)"""


def _refresh_ctes(run_index: int, day: date) -> str:
    return f"""
stored_open_{run_index} AS (
    SELECT * FROM (SELECT * FROM stored_open_{run_index - 1}
    UNION SELECT * FROM open_users_{run_index} WHERE date_day >= DATE '{day}' - 30)),
window_{run_index} AS (
    SELECT * FROM days_{run_index} WHERE date_day >= (SELECT max(date) - 14 FROM activity_{run_index})),
stored_fact_{run_index} AS (
    SELECT * FROM stored_fact_{run_index - 1} ANTI JOIN window_{run_index} USING (date_day)
    UNION ALL SELECT *, DATE '{day}'
    FROM ({build_fact_query(f"window_{run_index}", f"activity_{run_index}", f"stored_open_{run_index}")}))"""


def _failure_counts_query() -> str:
    def build_count_query(relation: str, check_name: str, failures_sql: str) -> str:
        failures_sql = failures_sql.format(
            table=RELATION_TO_CTE.get(relation, relation)
        )
        return f"SELECT '{relation}', '{check_name}', count(*) FROM ({failures_sql})"

    def build_duplicates_query(columns: str, count_expr: str = "*") -> str:
        return (
            f"SELECT 1 FROM {{table}} GROUP BY {columns} HAVING count({count_expr}) > 1"
        )

    account_col = "account_id_hashed"
    user_col = "user_id_hashed"
    rate_col = "seven_day_active_rate"
    dim = "dim_account"
    fact = "fct_user_metrics_daily"
    not_null_columns = {
        "account_created": [account_col, user_col, "created_ts"],
        "account_closed": [account_col, "closed_ts"],
        "account_reopened": [account_col, "reopened_ts"],
        "stg_accounts_reopened": [account_col, "reopened_ts"],
        "int_user_activity_daily": ["date", user_col],
        "int_open_users_daily": ["date_day", user_col],
        dim: [
            "account_sk",
            account_col,
            "is_current",
            "valid_from_at",
            "valid_from_date",
        ],
        "dim_date": ["date_day"],
        fact: ["date_day"],
    }
    queries = [
        build_count_query(
            relation, f"not_null:{column}", f"FROM {{table}} WHERE {column} IS NULL"
        )
        for relation, columns in not_null_columns.items()
        for column in columns
    ]
    for relation, column in {
        dim: "account_sk",
        "dim_date": "date_day",
        fact: "date_day",
    }.items():
        queries.append(
            build_count_query(
                relation,
                f"unique:{column}",
                build_duplicates_query(column, count_expr=column),
            )
        )
    for name, relation in RELATIONS.items():
        if relation.layer == "stg" or (relation.layer == "int" and relation.is_daily):
            queries.append(
                build_count_query(
                    name,
                    "no_duplicates",
                    build_duplicates_query(", ".join(relation.key)),
                )
            )
    queries += [
        build_count_query(
            "int_account_status_history", "one_created_first", "FROM bad_beginnings"
        ),
        build_count_query(dim, "one_current", "FROM currents WHERE current_count > 1"),
        build_count_query(dim, "no_overlap", "FROM overlapping"),
        build_count_query(dim, "accepted_values", "FROM odd_types"),
        build_count_query(
            dim,
            f"relationships:{account_col}",
            f"FROM dim ANTI JOIN history USING ({account_col})",
        ),
        build_count_query(
            dim,
            "relationships:valid_from_date",
            "FROM dim WHERE valid_from_date NOT IN (FROM calendar)",
        ),
        build_count_query(
            dim,
            "row_count",
            "SELECT count(*) FROM dim EXCEPT SELECT count(*) FROM expected",
        ),
        build_count_query(
            fact,
            f"between:{rate_col}",
            f"FROM fact WHERE {rate_col} NOT BETWEEN 0 AND 1",
        ),
        build_count_query(
            fact,
            f"not_null:{rate_col}",
            f"FROM fact WHERE {rate_col} IS NULL AND users_with_open_account > 0",
        ),
    ]
    return " UNION ALL ".join(queries)


LAST_WEEK = AS_OF - WEEK
TWO_RUN_CTES = f"{MODEL_CTES}, {build_run_series_ctes([LAST_WEEK, AS_OF])}"

RELATION_INVENTORY = MODEL_CTES + " UNION ALL ".join(
    f" SELECT '{name}' AS relation_name, '{relation.layer}' AS layer,"
    f" '{relation.stored_as}' AS stored_as, count(*) AS row_count FROM {RELATION_TO_CTE[name]}"
    for name, relation in RELATIONS.items()
)

CHECK_FAILURES = f"""{QUALITY_CTES}
SELECT *, failures = 0 AS passed
FROM ({_failure_counts_query()}) report(relation_name, check_name, failures)"""

REFRESHED_FACT = f"{TWO_RUN_CTES} {build_refreshed_fact_query(AS_OF)}"

WINDOWED_FACT = f"""{TWO_RUN_CTES},
kept_activity AS (
    SELECT * FROM activity_0 WHERE date < DATE '{LAST_WEEK}' - 30
    UNION ALL SELECT * FROM activity WHERE date >= DATE '{LAST_WEEK}' - 30),
kept_open AS (
    SELECT * FROM open_users_0 WHERE date_day < {AS_OF_SQL} - 30
    UNION ALL SELECT * FROM open_users WHERE date_day >= {AS_OF_SQL} - 30),
repaired AS (
    SELECT * FROM calendar WHERE date_day BETWEEN
        (SELECT greatest(min(date) - 6, max(date) - 14) FROM kept_activity) AND {AS_OF_SQL})
SELECT *, true AS refreshed FROM ({build_fact_query("repaired", "kept_activity", "kept_open")})
UNION ALL SELECT *, false FROM fact_0 ANTI JOIN repaired USING (date_day)"""

RESTARTED_FACT = f"""{MODEL_CTES}, {build_run_series_ctes([date(2024, 3, 26), date(2024, 3, 27)])}
{build_refreshed_fact_query(date(2024, 3, 27))}"""

FACT_AFTER_SERIES = (
    f"{MODEL_CTES}, {build_run_series_ctes(PAUSED_SCHEDULE)} SELECT * FROM stored"
)

FACT_DRIFT = f"""{TWO_RUN_CTES}
SELECT * FROM (
    SELECT date_day,
        unnest(['daily_active_users', 'seven_day_active_users', 'users_with_open_account'])
            AS metric,
        unnest([s.daily_active_users, s.seven_day_active_users, s.users_with_open_account])
            AS stored_value,
        unnest([f.daily_active_users, f.seven_day_active_users, f.users_with_open_account])
            AS rebuilt_value,
        written_on IS NOT DISTINCT FROM {AS_OF_SQL} AS refreshed
    FROM stored s FULL JOIN fact f USING (date_day))
WHERE stored_value IS DISTINCT FROM rebuilt_value"""

BACKFILLED_FACT = f"""{TWO_RUN_CTES}
SELECT *, true AS backfilled FROM fact WHERE date_day BETWEEN '2024-02-01' AND '2024-02-29'
UNION ALL SELECT *, false FROM fact_0 WHERE date_day NOT BETWEEN '2024-02-01' AND '2024-02-29'"""

GAP_FILLED_FACT = f"""{MODEL_CTES}, {build_run_series_ctes([AS_OF - 7 * WEEK, AS_OF])}
SELECT * EXCLUDE (written_on), false AS backfilled FROM stored
UNION ALL SELECT *, true FROM fact ANTI JOIN stored USING (date_day)"""

MARTS_AFTER_EACH_RUN = f"""{MODEL_CTES}, {build_run_series_ctes([date(2024, 2, 14), AS_OF])},
refreshed AS (SELECT * EXCLUDE (written_on) FROM stored),
backfilled AS (
    SELECT * FROM fact WHERE date_day BETWEEN '2024-02-01' AND '2024-02-29'
    UNION ALL SELECT * FROM refreshed WHERE date_day NOT BETWEEN '2024-02-01' AND '2024-02-29')
""" + " UNION ALL ".join(
    f"SELECT '{run_name}' AS run_name, *, (SELECT count(*) FROM {dim}) AS dimension_rows,"
    f" (SELECT count(*) FROM {dim} WHERE is_current) AS current_rows FROM {fact}"
    for run_name, fact, dim in [
        ("build", "fact_0", "dim_0"),
        ("failed", "fact_0", "dim_0"),
        ("refresh", "refreshed", "dim"),
        ("backfill", "backfilled", "dim"),
    ]
)


def _daily_differences_query(name: str) -> str:
    dev_cte = RELATION_TO_CTE[name]
    prod_cte = dev_cte if dev_cte == "calendar" else f"{dev_cte}_0"
    sources = {
        "prod_rows": prod_cte,
        "dev_rows": dev_cte,
        "added_rows": f"(FROM {dev_cte} EXCEPT ALL FROM {prod_cte})",
        "removed_rows": f"(FROM {prod_cte} EXCEPT ALL FROM {dev_cte})",
    }
    date_col = RELATIONS[name].partitioning.column or "date_day"
    union_sql = " UNION ALL ".join(
        f"SELECT {date_col}::DATE AS row_day, '{side}' AS side FROM {sources[side]}"
        for side in sources
    )
    count_exprs = ", ".join(
        f"count(*) FILTER (side = '{side}') AS {side}" for side in sources
    )
    return f" SELECT '{name}' AS relation_name, row_day, {count_exprs} FROM ({union_sql}) GROUP BY ALL"


STORE_DIFFERENCES = TWO_RUN_CTES + " UNION ALL ".join(
    _daily_differences_query(name)
    for name, relation in RELATIONS.items()
    if relation.stored_as != "view"
)

UPSERTED_OPEN_USERS = f"""{TWO_RUN_CTES}
SELECT date_day, user_id_hashed, bool_or(refreshed) AS refreshed
FROM (SELECT *, false AS refreshed FROM open_users_0
    UNION ALL SELECT *, true FROM open_users WHERE date_day >= {AS_OF_SQL} - 30)
GROUP BY ALL"""

REPLACED_OPEN_USERS = f"""{TWO_RUN_CTES}
SELECT * FROM open_users_0 WHERE date_day < {AS_OF_SQL} - 30
UNION ALL SELECT * FROM open_users WHERE date_day >= {AS_OF_SQL} - 30"""

MERGED_TRANSACTIONS = f"""{TWO_RUN_CTES}
SELECT n.*, CASE WHEN o.stored IS NULL THEN 'inserted'
    WHEN n.transactions_num IS DISTINCT FROM o.transactions_num THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM counts n LEFT JOIN (SELECT *, true AS stored FROM counts_0) o
    ON n.date IS NOT DISTINCT FROM o.date
    AND n.account_id_hashed IS NOT DISTINCT FROM o.account_id_hashed"""

_VERSION_KEY_STRUCT = (
    "struct_pack(account_id_hashed, valid_from_at, user_id_hashed, account_type)"
)

DIMENSION_CHANGES = f"""{TWO_RUN_CTES},
old AS (SELECT DISTINCT {_VERSION_KEY_STRUCT} AS v, valid_to_at FROM dim_0),
new AS (SELECT DISTINCT {_VERSION_KEY_STRUCT} AS v, valid_to_at FROM dim)
SELECT unnest(ifnull(old.v, new.v)),
    CASE WHEN old.v IS NULL THEN 'inserted' WHEN new.v IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    old.valid_to_at AS old_valid_to_at, new.valid_to_at AS new_valid_to_at
FROM old FULL JOIN new ON old.v IS NOT DISTINCT FROM new.v
WHERE old.v IS NULL OR new.v IS NULL OR old.valid_to_at IS DISTINCT FROM new.valid_to_at"""

ACCOUNT_AUDIT_RESULTS = f"""{QUALITY_CTES}
SELECT account_id_hashed, reason IS NULL AS published, reason, dimension_rows FROM (
    SELECT account_id_hashed,
        CASE WHEN count(event_ts) < count(*) THEN 'null_time'
            WHEN count_if(account_status = 'created') <> 1 THEN 'created_count'
            WHEN min(event_ts) < min(event_ts) FILTER (account_status = 'created')
                THEN 'first_event'
            WHEN account_id_hashed IN (SELECT account_id_hashed FROM overlapping) THEN 'overlap'
            WHEN bool_or(account_type NOT IN {ACCEPTED_TYPES}) THEN 'account_type' END AS reason,
        (SELECT count(*) FROM dim WHERE account_id_hashed = h.account_id_hashed) AS dimension_rows
    FROM history h WHERE account_id_hashed IS NOT NULL GROUP BY account_id_hashed)"""

REPAIRED_DIMENSION = f"""{MODEL_CTES},
first_creations AS (
    SELECT DISTINCT ON (account_id_hashed) * FROM history WHERE account_status = 'created'
    ORDER BY event_ts NULLS LAST)
SELECT min_by(account_sk, valid_from_at) AS account_sk, account_id_hashed, f.user_id_hashed,
    f.account_type, is_current, min(valid_from_date) AS valid_from_date, valid_to_date,
    min(valid_from_at) AS valid_from_at, valid_to_at, count(DISTINCT valid_from_at) AS merged_starts
FROM dim JOIN first_creations f USING (account_id_hashed)
WHERE valid_from_at IS NOT NULL GROUP BY ALL"""

ACCOUNT_SNAPSHOTS = f"""{QUALITY_CTES},
states AS (
    SELECT account_id_hashed, taken::DATE AS valid_from_date,
        if(last(source_table ORDER BY event_ts, list_position(
            ['account_created', 'account_closed', 'account_reopened'], source_table))
            = 'account_closed', 'closed', 'open') AS account_state
    FROM raw, unnest({[str(day) for day in MONTH_ENDS]}) snapshots(taken)
    WHERE source_table <> 'account_transactions' AND account_id_hashed IS NOT NULL
        AND load_date <= taken::DATE AND event_ts::DATE <= taken::DATE
    GROUP BY ALL),
changes AS (
    SELECT * FROM states QUALIFY account_state IS DISTINCT FROM
        lag(account_state) OVER (PARTITION BY account_id_hashed ORDER BY valid_from_date))
SELECT account_id_hashed, valid_from_date,
    lead(valid_from_date) OVER (PARTITION BY account_id_hashed ORDER BY valid_from_date)
        AS valid_to_date,
    account_state, valid_to_date IS NULL AS is_current
FROM changes"""
