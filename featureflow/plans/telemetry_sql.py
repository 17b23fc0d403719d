"""Reference SQL for the telemetry jobs, over the ``host_samples`` view."""

from featureflow.plans.sql_common import hour_start_sql

_CPU = "cpu_load * 100"
_MEM = "(CASE WHEN total_bytes <> 0 THEN (CAST(total_bytes AS DOUBLE) - free_bytes) / total_bytes * 100 END)"

CPU_USAGE_SQL = f"SELECT client_id, ts, {_CPU} AS cpu_pct FROM host_samples"

MEMORY_USAGE_SQL = f"SELECT client_id, ts, {_MEM} AS mem_pct FROM host_samples"

HOST_SAMPLE_VALIDATION_SQL = """
SELECT * FROM (
  SELECT client_id, ts, cpu_load, free_bytes, total_bytes,
         (cpu_load IS NULL OR isnan(cpu_load)) AS cpu_missing,
         coalesce(NOT (cpu_load IS NULL OR isnan(cpu_load)) AND (cpu_load < 0 OR cpu_load > 1), false)
           AS cpu_out_of_range,
         (free_bytes IS NULL OR total_bytes IS NULL OR total_bytes = 0) AS mem_missing,
         coalesce(NOT (free_bytes IS NULL OR total_bytes IS NULL OR total_bytes = 0)
                  AND (free_bytes < 0 OR free_bytes > total_bytes), false) AS mem_out_of_range
  FROM host_samples)
WHERE cpu_missing OR cpu_out_of_range OR mem_missing OR mem_out_of_range
"""

HOST_HOURLY_USAGE_SQL = f"""
SELECT {hour_start_sql("ts")} AS window_start,
       {hour_start_sql("ts")} + INTERVAL 1 HOUR AS window_end,
       client_id,
       count(*) AS samples,
       avg(CASE WHEN isfinite({_CPU}) THEN {_CPU} END) AS cpu_avg,
       avg(CASE WHEN isfinite({_MEM}) THEN {_MEM} END) AS mem_avg,
       max(CASE WHEN isfinite({_MEM}) THEN {_MEM} END) AS mem_max
FROM host_samples
GROUP BY 1, 2, 3
"""

DELIVERY_REPORT_SQL = f"""
SELECT topic, client_id AS key, count(*) AS messages
FROM (
  SELECT 'cpu-monitor' AS topic, client_id, {_CPU} AS v FROM host_samples
  UNION ALL
  SELECT 'mem-monitor' AS topic, client_id, {_MEM} AS v FROM host_samples)
WHERE isfinite(v)
GROUP BY 1, 2
"""
