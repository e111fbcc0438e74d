"""DuckDB reference SQL for the feed ingestion jobs, used to compute expected results in tests."""

from tenuremart.analytics.sql import build_lookup_sql
from tenuremart.defaults import AS_OF, WEEK
from tenuremart.models.sql import MODEL_CTES, build_model_ctes
from tenuremart.plans.sql import build_refreshed_fact_query, build_run_series_ctes
from tenuremart.sources.logs import ALL_LOGS

_FIELD_TYPES = {
    name: data_type for log in ALL_LOGS for name, data_type in log.fields.items()
}
_DECLARED_FIELDS = ", ".join(
    str((log.name, name, data_type))
    for log in ALL_LOGS
    for name, data_type in log.fields.items()
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?"
_CASTS = {
    "string": "",
    "date": "::DATE",
    "timestamp": "::TIMESTAMP",
    "bigint": "::BIGINT",
}
_TYPED_COLUMNS = ", ".join(
    f"if(status = 'ok', max(typed) FILTER (field_name = '{name}'), NULL){_CASTS[data_type]} AS {name}"
    for name, data_type in _FIELD_TYPES.items()
)

PARSED_LINES_CTES = rf"""{MODEL_CTES},
declared(source_table, field_name, data_type) AS (VALUES {_DECLARED_FIELDS}),
objects AS (
    SELECT * FROM source_feed WHERE if(json_valid(payload), json_type(payload), '') = 'OBJECT'),
fields AS (
    SELECT line_id, source_table, load_date, e.key AS field_name, e.type AS json_type,
        e.value ->> '$' AS text
    FROM objects, json_each(try_cast(payload AS JSON)) e),
readings AS (
    SELECT line_id, field_name, CASE
        WHEN data_type = 'string' AND json_type = 'VARCHAR' THEN text
        WHEN data_type = 'bigint' AND regexp_full_match(text, '-?\d+')
            THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN data_type = 'date' AND regexp_full_match(text, '{_DATE_PATTERN}')
            THEN try_cast(text AS DATE)::VARCHAR
        WHEN data_type = 'timestamp' AND regexp_full_match(text, '{_TIMESTAMP_PATTERN}')
            THEN timezone('UTC', try_cast(
                if(regexp_matches(text, '(Z|[+-]..:..)$'), text, text || 'Z') AS TIMESTAMPTZ
            ))::VARCHAR END AS typed
    FROM fields JOIN declared USING (source_table, field_name) WHERE json_type <> 'NULL'),
statuses AS (
    SELECT line_id, source_table, load_date, CASE
        WHEN ifnull(source_table, '') NOT IN (SELECT source_table FROM declared) THEN 'undeclared'
        WHEN line_id NOT IN (SELECT line_id FROM objects) THEN 'malformed'
        WHEN line_id IN (SELECT line_id FROM readings WHERE typed IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM source_feed),
lines AS (
    SELECT line_id, source_table, load_date, status, {_TYPED_COLUMNS}
    FROM statuses LEFT JOIN readings USING (line_id)
    GROUP BY line_id, source_table, load_date, status)"""

INGESTED_LINES = f"""{PARSED_LINES_CTES}
SELECT line_id, source_table, status, account_id_hashed, user_id_hashed, account_type,
    coalesce(created_ts, closed_ts, reopened_ts) AS event_ts, date, transactions_num
FROM lines"""

SCHEMA_DRIFT = f"""{PARSED_LINES_CTES},
kinds AS (
    SELECT *, CASE WHEN json_type = 'VARCHAR' THEN 'string'
        WHEN json_type IN ('ARRAY', 'BOOLEAN', 'NULL', 'OBJECT') THEN lower(json_type)
        ELSE 'number' END AS kind
    FROM fields)
SELECT source_table, field_name, count(data_type) > 0 AS declared, count(*) AS lines_with,
    (SELECT count(*) FROM objects o WHERE o.source_table IS NOT DISTINCT FROM k.source_table)
        - count(*) AS lines_without,
    string_agg(DISTINCT kind, ',' ORDER BY kind) AS value_kinds, min(load_date) AS first_load_date
FROM kinds k LEFT JOIN declared USING (source_table, field_name)
GROUP BY source_table, field_name"""

_EXTENDED_LOGS = ", ".join(f"""fed_{log.name} AS (
    SELECT * FROM (SELECT {", ".join(log.types)} FROM {log.name} UNION ALL
    SELECT {", ".join(log.types)} FROM lines
    WHERE status = 'ok' AND source_table = '{log.name}'))""" for log in ALL_LOGS)

FACT_AFTER_DELIVERIES = f"""{PARSED_LINES_CTES}, {_EXTENDED_LOGS},
{build_run_series_ctes([AS_OF, AS_OF + WEEK], last_logs="fed_account_")} {build_refreshed_fact_query(AS_OF + WEEK)}"""

LOOKUP_RESULT_DIFF = f"""{PARSED_LINES_CTES}, {_EXTENDED_LOGS}, {build_model_ctes("_fed", logs="fed_account_")}
SELECT lookup_id, CASE WHEN earlier.matching_rows = 0 AND later.matching_rows > 0 THEN 'found'
        WHEN earlier.matching_rows > 0 AND later.matching_rows = 0 THEN 'lost'
        WHEN earlier IS DISTINCT FROM later THEN 'revised' ELSE 'same' END AS outcome,
    later.* EXCLUDE (lookup_id, account_id_hashed, lookup_ts),
    earlier.account_sk AS previous_account_sk, earlier.valid_to_at AS previous_valid_to_at
FROM ({build_lookup_sql("dim")}) earlier JOIN ({build_lookup_sql("dim_fed")}) later USING (lookup_id)"""
