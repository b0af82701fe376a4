"""Independent DuckDB statements for the final results of the streaming jobs
and the incremental vault-day table, when every row arrives within the
lateness allowance."""

from platterstat.plans.reports_duckdb import FLAT_READINGS

# Failed rows per vault-day for rows that can be placed in time.
DATED_VAULT_DAILY_FAILURES = "WITH" + FLAT_READINGS + """
SELECT date, vault_id, 1 AS failure, count(*) AS count
FROM flat WHERE failure = 1 AND date IS NOT NULL
GROUP BY date, vault_id HAVING count(*) IN (2, 3, 4)
"""

# Failed rows per vault-day with both keys known (the incremental table).
FAILED_ROWS_PER_VAULT_DAY = "WITH" + FLAT_READINGS + """
SELECT date, vault_id, count(*) AS count
FROM flat WHERE failure = 1 AND date IS NOT NULL AND vault_id IS NOT NULL
GROUP BY date, vault_id
"""

VAULT_FAILURE_ALERTS = "WITH" + FLAT_READINGS + """
SELECT date, vault_id, count(*) AS failures
FROM flat WHERE failure = 1 AND date IS NOT NULL AND vault_id IS NOT NULL
GROUP BY date, vault_id HAVING count(*) >= 2
"""

FAILURE_EVENTS = "WITH" + FLAT_READINGS + """
SELECT serial_number, date, min(model) AS model, min(vault_id) AS vault_id,
       max(s9_power_on_hours) AS hours
FROM flat WHERE failure = 1 AND date IS NOT NULL AND serial_number IS NOT NULL
GROUP BY serial_number, date
"""
