"""Independent DuckDB statements for the fleet, history and survival jobs.

They run over the stored tables registered as DuckDB views under their own
names and are used by the tests to check the Spark jobs.
"""

from platterstat.plans.reports_duckdb import FLAT_READINGS

DAILY_FLEET_FAILURES = "WITH" + FLAT_READINGS + """
SELECT date, count(DISTINCT serial_number) AS drives, count(*) AS readings,
       count(DISTINCT serial_number) FILTER (WHERE failure = 1) AS failures,
       CASE WHEN count(DISTINCT serial_number) > 0
            THEN (count(DISTINCT serial_number) FILTER (WHERE failure = 1))
                 / count(DISTINCT serial_number) END AS failure_rate
FROM flat WHERE date IS NOT NULL GROUP BY date
"""

MODEL_FAILURE_RATES = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND model IS NOT NULL
      AND date IS NOT NULL)
SELECT model, count(DISTINCT (serial_number, date)) AS drive_days,
       count(DISTINCT serial_number) FILTER (WHERE failure = 1) AS failures,
       100.0 * (count(DISTINCT serial_number) FILTER (WHERE failure = 1))
         / (count(DISTINCT (serial_number, date)) / 365.0) AS afr_percent
FROM u GROUP BY model
"""

VAULT_FAILURE_RATES = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND vault_id IS NOT NULL
      AND date IS NOT NULL)
SELECT vault_id, count(DISTINCT serial_number) AS drives,
       count(DISTINCT (serial_number, date)) AS drive_days,
       count(DISTINCT serial_number) FILTER (WHERE failure = 1) AS failures,
       100.0 * (count(DISTINCT serial_number) FILTER (WHERE failure = 1))
         / (count(DISTINCT (serial_number, date)) / 365.0) AS afr_percent
FROM u GROUP BY vault_id
"""

FAILURE_HAZARD_BY_AGE = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND model IS NOT NULL
      AND date IS NOT NULL AND s9_power_on_hours >= 0),
days AS (
  SELECT serial_number, date, arg_max(model, (s9_power_on_hours, model)) AS model,
         max(s9_power_on_hours) AS hours, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
  FROM u GROUP BY serial_number, date
)
SELECT model, floor(hours / 8760)::INTEGER AS age_years, count(*) AS drive_days,
       sum(failed)::BIGINT AS failures, 100.0 * sum(failed) / (count(*) / 365.0) AS afr_percent
FROM days GROUP BY ALL
"""

FLEET_CAPACITY_BY_DAY = "WITH" + FLAT_READINGS + """,
per AS (
  SELECT date, vault_id, serial_number,
         max(capacity_bytes) FILTER (WHERE capacity_bytes > 0) AS cap
  FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL AND vault_id IS NOT NULL
  GROUP BY ALL
)
SELECT date, vault_id, count(*) AS drives,
       coalesce(sum(cap::DECIMAL(38,0)), 0)::DECIMAL(38,0) AS capacity_bytes,
       count(*) FILTER (WHERE cap IS NULL) AS unknown_capacity
FROM per GROUP BY ALL
"""

VAULT_MODEL_DIVERSITY = "WITH" + FLAT_READINGS + """,
u AS (SELECT DISTINCT vault_id, model, serial_number FROM flat
      WHERE serial_number IS NOT NULL AND model IS NOT NULL AND vault_id IS NOT NULL),
per_model AS (SELECT vault_id, model, count(*) AS n FROM u GROUP BY ALL),
best AS (SELECT vault_id, count(*) AS models, arg_min(model, (-n, model)) AS top_model,
                max(n) AS top_n FROM per_model GROUP BY vault_id),
drives AS (SELECT vault_id, count(DISTINCT serial_number) AS drives FROM u GROUP BY vault_id)
SELECT vault_id, drives, models, top_model, top_n / drives AS top_share
FROM best JOIN drives USING (vault_id)
"""

NEW_DRIVES_BY_DAY = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND model IS NOT NULL
      AND date IS NOT NULL),
firsts AS (SELECT serial_number, min(date) AS date, arg_min(model, (date, model)) AS model
           FROM u GROUP BY serial_number)
SELECT date, model, count(*) AS new_drives FROM firsts
WHERE date > (SELECT min(date) FROM flat) GROUP BY ALL
"""

VAULT_ROLLING_FAILURES_7D = "WITH" + FLAT_READINGS + """,
per_day AS (SELECT vault_id, date, count(*) FILTER (WHERE failure = 1) AS failures_day
            FROM flat WHERE date IS NOT NULL AND vault_id IS NOT NULL GROUP BY ALL)
SELECT vault_id, date, failures_day,
       sum(failures_day) OVER (PARTITION BY vault_id ORDER BY date
                               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT
         AS failures_7d
FROM per_day
"""

DRIVE_REPORTING_GAPS = "WITH" + FLAT_READINGS + """,
days AS (SELECT DISTINCT serial_number, date FROM flat
         WHERE serial_number IS NOT NULL AND date IS NOT NULL),
nx AS (SELECT *, lead(date) OVER (PARTITION BY serial_number ORDER BY date) AS nxt FROM days)
SELECT serial_number, (date + 1)::DATE AS gap_start, (nxt - 1)::DATE AS gap_end,
       (nxt - date - 1)::INTEGER AS missing_days
FROM nx WHERE nxt - date > 1
"""

DRIVES_GONE_SILENT = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL),
last AS (SELECT serial_number, max(date) AS last_date FROM u GROUP BY serial_number),
last_rows AS (SELECT l.serial_number, l.last_date,
                     max(CASE WHEN u.failure = 1 THEN 1 ELSE 0 END) AS failed,
                     min(u.vault_id) AS last_vault_id
              FROM last l JOIN u ON u.serial_number = l.serial_number AND u.date = l.last_date
              GROUP BY ALL)
SELECT serial_number, last_date,
       ((SELECT max(date) FROM flat) - last_date)::INTEGER AS days_silent, last_vault_id
FROM last_rows WHERE failed = 0 AND last_date < (SELECT max(date) FROM flat)
"""

DRIVES_RECOVERED_AFTER_FAILURE = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL),
ff AS (SELECT serial_number, min(date) AS first_failure_date FROM u WHERE failure = 1
       GROUP BY serial_number)
SELECT serial_number, first_failure_date, max(date) AS last_ok_date,
       count(DISTINCT date) AS ok_days_after
FROM u JOIN ff USING (serial_number)
WHERE failure = 0 AND date > first_failure_date GROUP BY ALL
"""

DUPLICATE_DRIVE_DAYS = "WITH" + FLAT_READINGS + """,
u AS (SELECT * FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL)
SELECT serial_number, date, count(*) AS rows,
       count(DISTINCT (date_text, model, capacity_bytes, failure, vault_id,
                       s9_power_on_hours)) AS distinct_versions,
       count(DISTINCT (date_text, model, capacity_bytes, failure, vault_id,
                       s9_power_on_hours)) = 1 AS identical
FROM u GROUP BY ALL HAVING count(*) > 1
"""

POWER_ON_HOURS_REGRESSIONS = "WITH" + FLAT_READINGS + """,
d AS (SELECT serial_number, date, max(s9_power_on_hours) AS hours FROM flat
      WHERE serial_number IS NOT NULL AND date IS NOT NULL AND s9_power_on_hours IS NOT NULL
      GROUP BY ALL),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(hours) OVER w AS prev_hours
      FROM d WINDOW w AS (PARTITION BY serial_number ORDER BY date))
SELECT serial_number, date, hours, prev_date, prev_hours, prev_hours - hours AS "drop"
FROM p WHERE hours < prev_hours
"""

FAILED_DRIVE_HISTORIES = "WITH" + FLAT_READINGS + """,
ff AS (SELECT serial_number, min(date) AS failure_date FROM flat
       WHERE failure = 1 AND serial_number IS NOT NULL AND date IS NOT NULL
       GROUP BY serial_number)
SELECT serial_number, date, model, vault_id, failure, s9_power_on_hours, failure_date,
       (failure_date - date)::INTEGER AS days_to_failure
FROM flat JOIN ff USING (serial_number)
"""

WRAPPED_UNION_ANOMALIES = """
SELECT 'capacity_bytes' AS column_name,
       count(*) FILTER (WHERE capacity_bytes IS NULL) AS null_struct,
       count(*) FILTER (WHERE capacity_bytes IS NOT NULL AND capacity_bytes.member0 IS NULL
                        AND capacity_bytes.member1 IS NOT NULL) AS other_branch,
       count(*) FILTER (WHERE capacity_bytes IS NOT NULL AND capacity_bytes.member0 IS NULL
                        AND capacity_bytes.member1 IS NULL) AS null_value,
       0::BIGINT AS nan_value FROM drive_readings
UNION ALL
SELECT 'failure', count(*) FILTER (WHERE failure IS NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NULL
                        AND failure.member1 IS NOT NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NULL
                        AND failure.member1 IS NULL), 0 FROM drive_readings
UNION ALL
SELECT 'vault_id', count(*) FILTER (WHERE vault_id IS NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NULL
                        AND vault_id.member1 IS NOT NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NULL
                        AND vault_id.member1 IS NULL), 0 FROM drive_readings
UNION ALL
SELECT 's9_power_on_hours', count(*) FILTER (WHERE s9_power_on_hours IS NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL
                        AND s9_power_on_hours.member0 IS NULL
                        AND s9_power_on_hours.member1 IS NOT NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL
                        AND s9_power_on_hours.member0 IS NULL
                        AND s9_power_on_hours.member1 IS NULL),
       count(*) FILTER (WHERE isnan(s9_power_on_hours.member0)) FROM drive_readings
"""

# Kaplan-Meier per model, written with an exact running product.
SURVIVAL_BY_MODEL = "WITH" + FLAT_READINGS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY date DESC,
         s9_power_on_hours DESC NULLS LAST, CASE WHEN failure = 1 THEN 0 ELSE 1 END,
         model) AS rn
  FROM flat WHERE serial_number IS NOT NULL AND model IS NOT NULL AND date IS NOT NULL
),
obs AS (SELECT model, s9_power_on_hours AS t, (failure = 1)::INTEGER AS event FROM ranked
        WHERE rn = 1 AND s9_power_on_hours >= 0),
times AS (SELECT model, t, count(*) AS n, sum(event) AS events FROM obs GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY model ORDER BY t DESC) AS at_risk FROM times)
SELECT model, t AS hours, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
       product(1 - events / at_risk) OVER (PARTITION BY model ORDER BY t) AS survival
FROM risk WHERE events > 0
"""
