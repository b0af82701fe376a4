"""Independent DuckDB statements for the raw-drop jobs."""

from platterstat.plans.reports_duckdb import FLAT_READINGS

# Distinct raw lines with their typed values, in DuckDB.
TYPED_LINES = """
lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_readings),
typed AS (
  SELECT file_name, line_no,
         try_strptime(split_part(date, 'T', 1), '%Y-%m-%d')::DATE AS date,
         serial_number, model,
         CASE WHEN regexp_full_match(capacity_bytes, '[+-]?[0-9]+')
              THEN try_cast(capacity_bytes AS BIGINT) END AS capacity_bytes,
         CASE WHEN regexp_full_match(failure, '[+-]?[0-9]+')
              THEN try_cast(failure AS INTEGER) END AS failure,
         datacenter,
         CASE WHEN regexp_full_match(vault_id, '[+-]?[0-9]+')
              THEN try_cast(vault_id AS BIGINT) END AS vault_id,
         CASE WHEN regexp_full_match(pod_id, '[+-]?[0-9]+')
              THEN try_cast(pod_id AS INTEGER) END AS pod_id,
         CASE WHEN regexp_full_match(pod_slot_num, '[+-]?[0-9]+')
              THEN try_cast(pod_slot_num AS INTEGER) END AS pod_slot_num,
         CASE WHEN regexp_full_match(s5_reallocated_sector_count, '[+-]?[0-9]+')
              THEN try_cast(s5_reallocated_sector_count AS BIGINT) END
           AS s5_reallocated_sector_count,
         CASE WHEN regexp_full_match(s9_power_on_hours,
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s9_power_on_hours AS DOUBLE) END AS s9_power_on_hours,
         CASE WHEN regexp_full_match(s194_temperature_celsius, '[+-]?[0-9]+')
              THEN try_cast(s194_temperature_celsius AS INTEGER) END
           AS s194_temperature_celsius
  FROM lines
)"""

INGEST_RAW_READINGS = "WITH" + TYPED_LINES + "\nSELECT * FROM typed"

LATE_RAW_READINGS = "WITH" + TYPED_LINES + """
SELECT file_name, line_no, serial_number, date AS reading_date,
       (try_strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1),
                     '%Y-%m-%d')::DATE - date)::INTEGER AS days_late
FROM typed
WHERE date < try_strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1),
                          '%Y-%m-%d')::DATE
"""

REDELIVERED_RAW_FILES = """
WITH per_line AS (SELECT file_name, line_no, count(*) AS n FROM raw_readings GROUP BY ALL)
SELECT file_name, count(line_no) AS lines, sum(n)::BIGINT AS rows, max(n) AS copies
FROM per_line GROUP BY file_name HAVING sum(n) > count(line_no)
"""

POD_SLOT_CONFLICTS = "WITH" + TYPED_LINES + """
SELECT date, datacenter, vault_id, pod_id, pod_slot_num,
       list_sort(list(DISTINCT serial_number)) AS serials
FROM typed
WHERE date IS NOT NULL AND serial_number IS NOT NULL AND datacenter IS NOT NULL
  AND vault_id IS NOT NULL AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT serial_number) >= 2
"""

RECONCILE_RAW_WITH_TYPED = "WITH" + TYPED_LINES + "," + FLAT_READINGS + """,
r AS (SELECT t.serial_number, t.date,
             max(CASE WHEN l.failure IN ('0', '1') THEN l.failure::INTEGER END) AS raw_failure,
             max(t.s9_power_on_hours) AS raw_hours
      FROM typed t JOIN lines l USING (file_name, line_no)
      WHERE t.serial_number IS NOT NULL AND t.date IS NOT NULL GROUP BY ALL),
f AS (SELECT serial_number, date, max(failure) AS typed_failure,
             max(s9_power_on_hours) AS typed_hours
      FROM flat WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT serial_number, date, raw_failure, typed_failure, raw_hours, typed_hours
FROM r JOIN f USING (serial_number, date)
WHERE raw_failure IS DISTINCT FROM typed_failure OR raw_hours IS DISTINCT FROM typed_hours
"""
