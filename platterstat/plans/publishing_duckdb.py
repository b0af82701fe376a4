"""Independent DuckDB statements for the publishing jobs: hash fields, store
upserts and CSV lines."""

from platterstat.plans.reports_duckdb import COHORT_HOURS, FLAT_READINGS

# The shared shapes: vault-days, top models and top vaults as DuckDB CTEs.
REPORT_ROWS = FLAT_READINGS + """,
vault_days AS (
  SELECT date, vault_id, count(*) AS count FROM flat WHERE failure = 1
  GROUP BY date, vault_id HAVING count(*) IN (2, 3, 4)
),
top_models AS (
  SELECT model, count(*) AS count FROM flat WHERE failure = 1 GROUP BY model
  ORDER BY count DESC, model ASC NULLS LAST LIMIT 10
),
top_vaults AS (
  SELECT * FROM (
    SELECT vault_id, count(*) AS count,
           list_sort(coalesce(list(DISTINCT model) FILTER (WHERE model IS NOT NULL), []))
             AS models
    FROM flat WHERE failure = 1 GROUP BY vault_id
    ORDER BY count DESC, vault_id ASC NULLS LAST LIMIT 10)
  WHERE vault_id IS NOT NULL
),
q1 AS (
  SELECT 'query1' AS hash,
         coalesce(CAST(date AS VARCHAR), 'None') || '_' || coalesce(CAST(vault_id AS VARCHAR),
                                                                   'None') || '_1' AS field,
         CAST(count AS VARCHAR) AS value
  FROM vault_days
),
q2a AS (
  SELECT 'query2a' AS hash, coalesce(model, 'None') AS field, CAST(count AS VARCHAR) AS value
  FROM top_models
),
q2b AS (
  SELECT 'query2b' AS hash, CAST(vault_id AS VARCHAR) || '_' || array_to_string(models, '_')
           AS field,
         CAST(count AS VARCHAR) AS value
  FROM top_vaults
)"""

VAULT_DAILY_FAILURE_KEYS = "WITH" + REPORT_ROWS + "\nSELECT field, value FROM q1"

TOP_VAULT_MODEL_KEYS = "WITH" + REPORT_ROWS + "\nSELECT field, value FROM q2b"

READ_DASHBOARD_PANELS = """
SELECT hash, field, value FROM kv_entries
WHERE hash IN ('query1', 'query2a', 'query2b', 'failed_stats', 'non_failed_stats')
"""

KV_STALE_FIELDS = "WITH" + REPORT_ROWS + """,
current_fields AS (SELECT hash, field FROM q1 UNION ALL SELECT hash, field FROM q2a
                   UNION ALL SELECT hash, field FROM q2b)
SELECT k.hash, k.field, k.value FROM kv_entries k
WHERE k.hash IN ('query1', 'query2a', 'query2b')
  AND NOT EXISTS (SELECT 1 FROM current_fields c WHERE c.hash = k.hash AND c.field = k.field)
"""


def _upserted(new_entries: str) -> str:
    """The store after upserting the entries of CTE ``new_entries``."""
    return f"""
merged AS (
  SELECT hash, field, value FROM {new_entries}
  UNION ALL
  SELECT k.hash, k.field, k.value FROM kv_entries k
  WHERE NOT EXISTS (SELECT 1 FROM {new_entries} n WHERE n.hash = k.hash AND n.field = k.field)
)"""


KV_UPSERT_MODEL_COUNTS = "WITH" + FLAT_READINGS + """,
counts AS (
  SELECT 'query2a' AS hash, coalesce(model, 'None') AS field,
         CAST(count(*) AS VARCHAR) AS value
  FROM flat WHERE failure = 1 GROUP BY model
),""" + _upserted("counts") + "\nSELECT * FROM merged"

PUBLISH_VAULT_DAILY_FAILURES = ("WITH" + REPORT_ROWS + "," + _upserted("q1")
                                + "\nSELECT field, value FROM merged WHERE hash = 'query1'")
PUBLISH_TOP_FAILING_MODELS = ("WITH" + REPORT_ROWS + "," + _upserted("q2a")
                              + "\nSELECT field, value FROM merged WHERE hash = 'query2a'")
PUBLISH_TOP_VAULTS_WITH_MODELS = ("WITH" + REPORT_ROWS + "," + _upserted("q2b")
                                  + "\nSELECT field, value FROM merged WHERE hash = 'query2b'")

# Statistic text: doubles with at least one decimal, the count as an integer,
# and NULL as an empty string.
KV_STATS_RECORD = """
WITH cohorts AS (""" + COHORT_HOURS + """),
entries AS (
  SELECT CASE WHEN failure = 1 THEN 'failed_stats' ELSE 'non_failed_stats' END AS hash,
         unnest(['min_hours', 'percentile_25', 'median_hours', 'percentile_75', 'max_hours',
                 'total_events']) AS field,
         unnest([min_hours, percentile_25, median_hours, percentile_75, max_hours,
                 NULL]) AS v,
         total_events
  FROM cohorts
)
SELECT hash, field,
       CASE WHEN field = 'total_events' THEN CAST(total_events AS VARCHAR)
            WHEN v IS NULL THEN ''
            WHEN v = floor(v) THEN printf('%.1f', v)
            ELSE CAST(v AS VARCHAR) END AS value
FROM entries
"""

PUBLISH_DRIVE_HOURS = KV_STATS_RECORD


def _csv_field(expr: str) -> str:
    """A CSV field: quoted with doubled quotes when it holds a comma, quote or
    line break; NULL is empty."""
    return (f"CASE WHEN {expr} IS NULL THEN '' "
            f"WHEN regexp_matches({expr}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END")


VAULT_DAILY_FAILURES_CSV_LINES = "WITH" + REPORT_ROWS + """
SELECT coalesce(CAST(date AS VARCHAR) || 'T00:00:00.000000', '') || ','
       || coalesce(CAST(vault_id AS VARCHAR), '') || ',1,' || CAST(count AS VARCHAR) AS line
FROM vault_days
"""

TOP_MODELS_CSV_LINES = "WITH" + REPORT_ROWS + f"""
SELECT {_csv_field('model')} || ',' || CAST(count AS VARCHAR) AS line FROM top_models
"""

TOP_VAULTS_CSV_LINES = "WITH" + REPORT_ROWS + f"""
SELECT CAST(vault_id AS VARCHAR) || ',' || CAST(count AS VARCHAR) || ','
       || {_csv_field("nullif(array_to_string(models, ','), '')")} AS line
FROM top_vaults
"""
