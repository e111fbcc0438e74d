"""DuckDB reference queries for testing the outputs that don't depend on a trained model."""

from tenuremart.models.sql import MODEL_CTES

CLOSURE_LABELS = f"""{MODEL_CTES}
SELECT DISTINCT account_id_hashed, EXISTS (
    FROM closed WHERE account_id_hashed = dim.account_id_hashed
        AND closed_ts >= '2024-02-01' AND closed_ts < '2024-03-02') AS closed_soon
FROM dim WHERE valid_from_at < '2024-02-01' AND ifnull(valid_to_at >= '2024-02-01', true)"""

LAPSE_LABELS = f"""{MODEL_CTES}
SELECT user_id_hashed, max(date) < '2024-02-01' AS lapsed FROM activity
WHERE date BETWEEN '2024-01-04' AND '2024-02-14' GROUP BY ALL HAVING min(date) < '2024-02-01'"""

HABIT_RATES = f"""{MODEL_CTES}
SELECT user_id_hashed, count(*) FILTER (isodow(date) <= 5) / 65 AS weekday_rate,
    count(*) FILTER (isodow(date) > 5) / 26 AS weekend_rate
FROM activity WHERE date BETWEEN '2024-01-01' AND '2024-03-31' GROUP BY ALL"""

ACCOUNTS_TO_CLASSIFY = """
SELECT account_id_hashed, min(account_type)
    FILTER (account_type IN ('uk_retail', 'uk_retail_joint', 'uk_retail_pot')) AS known_type
FROM account_created WHERE account_id_hashed IS NOT NULL
GROUP BY ALL HAVING known_type IS NULL OR day(min(created_ts)) % 5 = 0"""
