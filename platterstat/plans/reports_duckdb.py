"""Independent DuckDB statements stating what the report jobs return.

They run over the stored tables registered as DuckDB views under their own
names (``drive_readings``, ``raw_readings``, ``kv_entries``) and are used by
the tests to check the Spark jobs. Percentiles are written out as exact
nearest-rank picks: the value at ascending position ceil(p * n).
"""

# Flat readings in DuckDB: day from the first ten characters, member0 values,
# NaN hours as NULL.
FLAT_READINGS = """
flat AS (
  SELECT try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS date,
         serial_number, model,
         capacity_bytes.member0 AS capacity_bytes,
         failure.member0 AS failure,
         vault_id.member0 AS vault_id,
         CASE WHEN isnan(s9_power_on_hours.member0) THEN NULL
              ELSE s9_power_on_hours.member0 END AS s9_power_on_hours,
         date AS date_text
  FROM drive_readings
)"""

LATEST_ROWS = FLAT_READINGS + """,
latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY serial_number ORDER BY date DESC) AS rk
    FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL)
  WHERE rk = 1
)"""

NORMALIZED_READINGS = "WITH" + FLAT_READINGS + """
SELECT date, serial_number, model, capacity_bytes, failure, vault_id, s9_power_on_hours FROM flat
"""

FAILURE_READINGS = "WITH" + FLAT_READINGS + """
SELECT date, serial_number, model, capacity_bytes, failure, vault_id, s9_power_on_hours
FROM flat WHERE failure = 1
"""

COUNT_BY_DAY_VAULT_FLAG = "WITH" + FLAT_READINGS + """
SELECT date, vault_id, failure, count(*) AS count FROM flat GROUP BY ALL
"""

VAULT_DAILY_FAILURES = "WITH" + FLAT_READINGS + """
SELECT date, vault_id, 1 AS failure, count(*) AS count
FROM flat WHERE failure = 1 GROUP BY date, vault_id HAVING count(*) IN (2, 3, 4)
"""

FAILURES_BY_MODEL = "WITH" + FLAT_READINGS + """
SELECT model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY model
"""

FAILURES_BY_VAULT = "WITH" + FLAT_READINGS + """
SELECT vault_id, count(*) AS count FROM flat WHERE failure = 1 GROUP BY vault_id
"""

VAULT_MODEL_FAILURES = "WITH" + FLAT_READINGS + """
SELECT vault_id, model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY ALL
"""

MODEL_DAILY_FAILURES = "WITH" + FLAT_READINGS + """
SELECT date, model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY ALL
"""

FAILED_MODELS_BY_VAULT = "WITH" + FLAT_READINGS + """
SELECT vault_id,
       list_sort(coalesce(list(DISTINCT model) FILTER (WHERE model IS NOT NULL), [])) AS models
FROM flat WHERE failure = 1 GROUP BY vault_id
"""

TOP_FAILING_MODELS = "WITH" + FLAT_READINGS + """
SELECT model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY model
ORDER BY count DESC, model ASC NULLS LAST LIMIT 10
"""

TOP_FAILING_VAULTS = "WITH" + FLAT_READINGS + """
SELECT vault_id, count(*) AS count FROM flat WHERE failure = 1 GROUP BY vault_id
ORDER BY count DESC, vault_id ASC NULLS LAST LIMIT 10
"""

TOP_VAULTS_WITH_MODELS = "WITH" + FLAT_READINGS + """,
ranked AS (
  SELECT vault_id, count(*) AS count,
         list_sort(coalesce(list(DISTINCT model) FILTER (WHERE model IS NOT NULL), [])) AS models
  FROM flat WHERE failure = 1 GROUP BY vault_id
  ORDER BY count DESC, vault_id ASC NULLS LAST LIMIT 10
)
SELECT * FROM ranked WHERE vault_id IS NOT NULL
"""

TOP_MODELS_PER_VAULT = "WITH" + FLAT_READINGS + """,
counts AS (
  SELECT vault_id, model, count(*) AS count FROM flat
  WHERE failure = 1 AND vault_id IS NOT NULL AND model IS NOT NULL GROUP BY ALL
)
SELECT vault_id, position::INTEGER AS position, model, count FROM (
  SELECT *, row_number() OVER (PARTITION BY vault_id ORDER BY count DESC, model) AS position
  FROM counts) WHERE position <= 3
"""

FAILURE_COUNT_ROLLUP = "WITH" + FLAT_READINGS + """,
failed AS (SELECT * FROM flat WHERE failure = 1)
SELECT 'vault_day' AS level, date, vault_id, count(*) AS count FROM failed GROUP BY date, vault_id
UNION ALL
SELECT 'day', date, NULL, count(*) FROM failed GROUP BY date
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM failed
"""

VAULT_DAY_FAILURE_HISTOGRAM = "WITH" + FLAT_READINGS + """,
per_day AS (SELECT date, vault_id, count(*) AS c FROM flat WHERE failure = 1 GROUP BY ALL)
SELECT c AS failures, count(*) AS vault_days FROM per_day GROUP BY c
"""

MODEL_FAILURE_SHARE = "WITH" + FLAT_READINGS + """,
counts AS (SELECT model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY model),
ranked AS (
  SELECT row_number() OVER (ORDER BY count DESC, model ASC NULLS LAST) AS position,
         model, count, count / sum(count) OVER () AS share
  FROM counts
)
SELECT position::INTEGER AS position, model, count, share,
       sum(count) OVER (ORDER BY position) / sum(count) OVER () AS cumulative_share
FROM ranked
"""

LATEST_READINGS = "WITH" + LATEST_ROWS + """
SELECT date, serial_number, model, capacity_bytes, failure, vault_id, s9_power_on_hours
FROM latest
"""

LATEST_DATE_BY_DRIVE = "WITH" + FLAT_READINGS + """
SELECT serial_number, max(date) AS latest_detection_date
FROM flat WHERE serial_number IS NOT NULL GROUP BY serial_number
"""

LATEST_READING_COHORTS = "WITH" + LATEST_ROWS + """
SELECT serial_number, date,
       CASE WHEN failure = 1 THEN 'failed' ELSE 'non_failed' END AS cohort,
       s9_power_on_hours AS operating_hours
FROM latest WHERE failure IN (0, 1)
"""

# Nearest-rank quartiles of the two latest-reading cohorts, both always present.
COHORT_HOURS = "WITH" + LATEST_ROWS + """,
flags AS (SELECT * FROM (VALUES (1), (0)) t(failure)),
stats AS (
  SELECT failure, min(s9_power_on_hours) AS min_hours,
         list_sort(list(s9_power_on_hours) FILTER (WHERE s9_power_on_hours IS NOT NULL)) AS v,
         max(s9_power_on_hours) AS max_hours, count(*) AS total_events
  FROM latest WHERE failure IN (0, 1) GROUP BY failure
)
SELECT f.failure::INTEGER AS failure, min_hours,
       v[greatest(1, ceil(0.25 * len(v)))::BIGINT] AS percentile_25,
       v[greatest(1, ceil(0.5 * len(v)))::BIGINT] AS median_hours,
       v[greatest(1, ceil(0.75 * len(v)))::BIGINT] AS percentile_75,
       max_hours, coalesce(total_events, 0) AS total_events
FROM flags f LEFT JOIN stats s ON f.failure = s.failure
"""

FAILED_DRIVE_HOURS = ("SELECT * EXCLUDE (failure) FROM (" + COHORT_HOURS + ") WHERE failure = 1")
NON_FAILED_DRIVE_HOURS = ("SELECT * EXCLUDE (failure) FROM (" + COHORT_HOURS
                          + ") WHERE failure = 0")

VAULT_HOURS_SUMMARY = "WITH" + LATEST_ROWS + """
SELECT vault_id, count(*) AS rows, count(*) FILTER (WHERE failure = 1) AS failed,
       min(s9_power_on_hours) AS min_hours,
       list_sort(list(s9_power_on_hours) FILTER (WHERE s9_power_on_hours IS NOT NULL))[
         greatest(1, ceil(0.5 * count(s9_power_on_hours)))::BIGINT] AS median_hours,
       max(s9_power_on_hours) AS max_hours
FROM latest WHERE vault_id IS NOT NULL GROUP BY vault_id
"""

HOURS_AT_FAILURE_BY_MODEL = "WITH" + FLAT_READINGS + """,
failed AS (SELECT * FROM flat
           WHERE failure = 1 AND model IS NOT NULL AND serial_number IS NOT NULL),
firsts AS (
  SELECT model, serial_number, max(s9_power_on_hours) AS hours FROM (
    SELECT *, rank() OVER (PARTITION BY serial_number ORDER BY date ASC NULLS LAST) AS rk
    FROM failed) WHERE rk = 1 GROUP BY ALL
)
SELECT model, count(*) AS failed_drives, min(hours) AS min_hours,
       list_sort(list(hours) FILTER (WHERE hours IS NOT NULL))[
         greatest(1, ceil(0.5 * count(hours)))::BIGINT] AS median_hours,
       max(hours) AS max_hours
FROM firsts GROUP BY model
"""
