"""DuckDB SQL for the exact results that the sketches approximate, used by the tests."""

UNKNOWN_ACCOUNTS = """
SELECT account_id_hashed, count(*) AS row_count, min(load_date) AS first_load_date
FROM account_transactions ANTI JOIN account_created USING (account_id_hashed)
WHERE account_id_hashed IS NOT NULL GROUP BY ALL"""
