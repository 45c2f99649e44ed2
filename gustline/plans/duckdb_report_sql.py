"""Independent DuckDB statements for the report jobs.

Built from the shared common table expressions of ``duckdb_sql``; see that
module for the conventions.  Approximate jobs (quantile and distinct-count
sketches) and jobs with side effects have no statement here; their tests
compare them with exact results within the stated error instead.
"""

from __future__ import annotations

from .duckdb_sql import DEDUP_CTE, GOLD_CTE, IMPUTED_CTE, MISSING_CTE, TAGGED_CTE, TYPED_CTE, _with

SILVER = (TYPED_CTE, DEDUP_CTE, TAGGED_CTE)
GAPS = (*SILVER, MISSING_CTE, IMPUTED_CTE)
GOLD = (*GAPS, GOLD_CTE)

REGISTRY_CURRENT_CTE = """
registry_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY updated_at DESC) AS rn
        FROM turbine_registry) WHERE rn = 1
)"""

FLAGGED_CTE = """
flagged AS (
    SELECT i.*, s.avg_power, s.std_power,
           CASE WHEN s.std_power IS NULL THEN false
                ELSE abs(i.power_output - s.avg_power) > 2 * s.std_power END AS is_anomaly
    FROM imputed i JOIN day_stats s USING (data_group, turbine_id, "date")
)"""

QUALITY_CTE = """
quality AS (
    SELECT data_group, "date",
           count(*) FILTER (WHERE k = 'v') AS valid_record_count,
           count(*) FILTER (WHERE k = 'q') AS quarantine_record_count,
           count(*) FILTER (WHERE k = 'm') AS missing_interval_count
    FROM (SELECT data_group, "date", 'v' AS k FROM valid
          UNION ALL SELECT data_group, "date", 'q' FROM quarantine
          UNION ALL SELECT data_group, "date", 'm' FROM missing)
    GROUP BY data_group, "date"
)"""

CURVE_CTE = """
curve AS (
    SELECT turbine_id, CAST(floor(wind_speed / 1.0) AS INTEGER) AS speed_bin,
           count(*) AS reading_count, avg(power_output) AS avg_power,
           stddev_samp(power_output) AS std_power, min(power_output) AS min_power,
           max(power_output) AS max_power
    FROM valid GROUP BY ALL
)"""

SERIES_COMPLETENESS_SQL = _with(*GAPS) + """
SELECT b.data_group, b.turbine_id, b."date",
       (epoch_us(b.max_ts) - epoch_us(b.min_ts)) // 3600000000 + 1 AS expected_count,
       b.reading_count AS observed_count,
       coalesce(m.missing_count, 0) AS missing_count,
       coalesce(m.filled_count, 0) AS filled_count,
       ((epoch_us(b.max_ts) - epoch_us(b.min_ts)) // 3600000000 + 1 - coalesce(m.missing_count, 0))
           / ((epoch_us(b.max_ts) - epoch_us(b.min_ts)) // 3600000000 + 1) AS completeness
FROM bounds b LEFT JOIN (
    SELECT data_group, turbine_id, "date", count(*) FILTER (WHERE is_missing_row) AS missing_count,
           count(*) FILTER (WHERE is_imputed) AS filled_count
    FROM imputed GROUP BY ALL) m USING (data_group, turbine_id, "date")"""

SERIES_GAPS_ACROSS_DAYS_SQL = _with(*SILVER) + """
SELECT data_group, turbine_id, prev AS gap_after, "timestamp" AS gap_before,
       (epoch_us("timestamp") - epoch_us(prev)) // 1000000 AS gap_seconds,
       CAST(prev AS DATE) <> CAST("timestamp" AS DATE) AS crosses_midnight,
       CAST(ceil(((epoch_us("timestamp") - epoch_us(prev)) // 1000000) / 3600.0) AS BIGINT) - 1 AS missing_hours
FROM (SELECT *, lag("timestamp") OVER (PARTITION BY data_group, turbine_id ORDER BY "timestamp") AS prev
      FROM valid)
WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > 3600000000"""

DUPLICATE_REPORT_SQL = _with(TYPED_CTE) + """
SELECT turbine_id, "timestamp", count(*) AS copies,
       count(DISTINCT {'s': wind_speed, 'd': wind_direction, 'p': power_output}) AS distinct_values,
       count(DISTINCT {'s': wind_speed, 'd': wind_direction, 'p': power_output}) > 1 AS conflicting,
       count(DISTINCT data_group) AS group_count,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM typed WHERE "timestamp" IS NOT NULL AND turbine_id IS NOT NULL
GROUP BY turbine_id, "timestamp" HAVING count(*) >= 2"""

HOURLY_RESAMPLE_SQL = _with(*SILVER) + """
SELECT data_group, turbine_id, hour_start, avg_wind_speed,
       CASE WHEN abs(s) < 1e-9 AND abs(c) < 1e-9 THEN NULL
            ELSE (degrees(atan2(s, c)) + 360) % 360 END AS avg_wind_direction,
       avg_power_output, reading_count
FROM (SELECT data_group, turbine_id, date_trunc('hour', "timestamp") AS hour_start,
             avg(wind_speed) AS avg_wind_speed, sum(sin(radians(wind_direction))) AS s,
             sum(cos(radians(wind_direction))) AS c, avg(power_output) AS avg_power_output,
             count(*) AS reading_count
      FROM valid GROUP BY ALL)"""

QUARANTINE_REASON_COUNTS_SQL = _with(*SILVER) + """
SELECT data_group, "date", quarantine_reason, count(*) AS record_count
FROM quarantine GROUP BY ALL"""

QUALITY_ALERTS_SQL = _with(*SILVER, MISSING_CTE, QUALITY_CTE) + """,
shares AS (
    SELECT data_group, "date",
           quarantine_record_count / (valid_record_count + quarantine_record_count + missing_interval_count) AS qs,
           missing_interval_count / (valid_record_count + quarantine_record_count + missing_interval_count) AS ms
    FROM quality WHERE "date" IS NOT NULL
)
SELECT data_group, "date", 'quarantine' AS alert, qs AS share, 0.05 AS threshold FROM shares WHERE qs > 0.05
UNION ALL
SELECT data_group, "date", 'missing', ms, 0.10 FROM shares WHERE ms > 0.10"""

FILE_LINEAGE_SUMMARY_SQL = _with(TYPED_CTE) + """
SELECT source_file, any_value(data_group) AS data_group, count(*) AS line_count,
       count(*) FILTER (WHERE raw_ts IS NOT NULL AND "timestamp" IS NULL) AS bad_timestamp_count,
       count(*) FILTER (WHERE (raw_ws IS NOT NULL AND wind_speed IS NULL)
                           OR (raw_wd IS NOT NULL AND wind_direction IS NULL)
                           OR (raw_po IS NOT NULL AND power_output IS NULL)) AS bad_measure_count,
       count(*) FILTER (WHERE turbine_id IS NULL) AS null_turbine_id_count,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM typed GROUP BY source_file"""

LATE_ARRIVALS_SQL = _with(TYPED_CTE) + """
SELECT data_group, "date", count(*) AS line_count,
       count(*) FILTER (WHERE epoch_us(appended_at) - epoch_us("timestamp") > 48 * 3600000000) AS late_count,
       CAST(floor(max(epoch_us(appended_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS max_delay_seconds
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

DAILY_SUMMARY_VALID_SQL = _with(*SILVER) + """
SELECT data_group, turbine_id, "date", min(power_output) AS min_power, max(power_output) AS max_power,
       avg(power_output) AS avg_power, stddev_samp(power_output) AS std_power, count(*) AS reading_count
FROM valid GROUP BY ALL"""

DAILY_MEASURE_STATS_SQL = _with(*SILVER) + """
SELECT data_group, turbine_id, "date", 'wind_speed' AS measure, min(wind_speed) AS min_value,
       max(wind_speed) AS max_value, avg(wind_speed) AS avg_value, stddev_samp(wind_speed) AS std_value,
       count(wind_speed) AS value_count FROM valid GROUP BY ALL
UNION ALL
SELECT data_group, turbine_id, "date", 'wind_direction', min(wind_direction), max(wind_direction),
       avg(wind_direction), stddev_samp(wind_direction), count(wind_direction) FROM valid GROUP BY ALL
UNION ALL
SELECT data_group, turbine_id, "date", 'power_output', min(power_output), max(power_output),
       avg(power_output), stddev_samp(power_output), count(power_output) FROM valid GROUP BY ALL"""

ANOMALY_FLAGS_SQL = _with(*GOLD, FLAGGED_CTE) + """
SELECT data_group, turbine_id, "timestamp", "date", power_output, is_imputed, avg_power, std_power,
       CASE WHEN std_power IS NULL THEN false ELSE abs(power_output - avg_power) > 2 * std_power END AS is_anomaly
FROM flagged"""

ANOMALY_COUNTS_SQL = _with(*GOLD) + """
SELECT data_group, turbine_id, "date", anomaly_count FROM summary"""

MONTHLY_DEVICE_SUMMARY_SQL = _with(*GOLD) + """
SELECT i.data_group, i.turbine_id, i.month, i.day_count, i.reading_count, i.filled_count,
       coalesce(a.anomaly_count, 0) AS anomaly_count, i.avg_power, i.max_power
FROM (SELECT data_group, turbine_id, date_trunc('month', "date")::DATE AS month,
             count(DISTINCT "date") AS day_count, count(*) AS reading_count,
             count(*) FILTER (WHERE is_imputed) AS filled_count,
             avg(power_output) AS avg_power, max(power_output) AS max_power
      FROM imputed GROUP BY ALL) i
LEFT JOIN (SELECT data_group, turbine_id, date_trunc('month', "date")::DATE AS month,
                  sum(anomaly_count) AS anomaly_count
           FROM summary GROUP BY ALL) a USING (data_group, turbine_id, month)"""

ANOMALY_RATE_BY_DEVICE_SQL = _with(*GOLD) + """,
anomalies AS (
    SELECT i.* FROM imputed i JOIN summary s USING (data_group, turbine_id, "date")
    WHERE abs(i.power_output - s.avg_power) > 2 * s.std_power
)
SELECT p.data_group, p.turbine_id, p.power_count, coalesce(a.n, 0) AS anomaly_count,
       coalesce(a.nf, 0) AS filled_anomaly_count,
       CASE WHEN p.power_count > 0 THEN coalesce(a.n, 0) / p.power_count END AS anomaly_rate
FROM (SELECT data_group, turbine_id, count(power_output) AS power_count FROM imputed GROUP BY ALL) p
LEFT JOIN (SELECT data_group, turbine_id, count(*) AS n, count(*) FILTER (WHERE is_imputed) AS nf
           FROM anomalies GROUP BY ALL) a USING (data_group, turbine_id)"""

DAILY_SUMMARY_LOCAL_DAYS_SQL = _with(*SILVER) + """
SELECT v.data_group, v.turbine_id,
       CAST(timezone(coalesce(f.time_zone, 'UTC'), timezone('UTC', v."timestamp")) AS DATE) AS local_date,
       min(v.power_output) AS min_power, max(v.power_output) AS max_power,
       avg(v.power_output) AS avg_power, stddev_samp(v.power_output) AS std_power, count(*) AS reading_count
FROM valid v LEFT JOIN wind_farms f USING (data_group)
GROUP BY ALL"""

POWER_CURVE_BASELINE_SQL = _with(*SILVER, CURVE_CTE) + "\nSELECT * FROM curve"

POWER_CURVE_ANOMALIES_SQL = _with(*SILVER, CURVE_CTE) + """
SELECT v.data_group, v.turbine_id, v."timestamp", v.wind_speed, v.power_output, c.speed_bin,
       c.avg_power AS expected_power, c.std_power, v.power_output - c.avg_power AS deviation
FROM valid v JOIN curve c
  ON c.turbine_id = v.turbine_id AND c.speed_bin = CAST(floor(v.wind_speed / 1.0) AS INTEGER)
WHERE c.std_power IS NOT NULL AND abs(v.power_output - c.avg_power) > 2 * c.std_power"""

UNDERPERFORMANCE_DAILY_SQL = _with(*SILVER, CURVE_CTE) + """
SELECT v.data_group, v.turbine_id, v."date", count(*) AS reading_count,
       avg(c.avg_power) AS mean_expected, avg(v.power_output) AS mean_actual,
       CASE WHEN avg(c.avg_power) <> 0 THEN avg(v.power_output) / avg(c.avg_power) END AS performance_ratio
FROM valid v JOIN curve c
  ON c.turbine_id = v.turbine_id AND c.speed_bin = CAST(floor(v.wind_speed / 1.0) AS INTEGER)
GROUP BY ALL"""

DEVICE_POWER_REGRESSION_SQL = _with(*SILVER) + """
SELECT turbine_id, count(*) AS reading_count,
       CASE WHEN var_pop(wind_speed) > 0 THEN covar_pop(wind_speed, power_output) / var_pop(wind_speed) END AS slope,
       CASE WHEN var_pop(wind_speed) > 0 THEN avg(power_output)
            - covar_pop(wind_speed, power_output) / var_pop(wind_speed) * avg(wind_speed) END AS intercept,
       CASE WHEN var_pop(wind_speed) > 0 AND var_pop(power_output) > 0
            THEN covar_pop(wind_speed, power_output) ^ 2 / (var_pop(wind_speed) * var_pop(power_output)) END AS r2
FROM valid WHERE wind_speed BETWEEN 3 AND 12 GROUP BY turbine_id"""

DEVICE_TIMELINE_SQL = _with(*GAPS) + """,
busiest AS (
    SELECT turbine_id FROM valid GROUP BY turbine_id ORDER BY count(*) DESC, turbine_id LIMIT 1
)
SELECT data_group, turbine_id, "timestamp",
       CASE WHEN NOT is_missing_row THEN 'valid' WHEN is_imputed THEN 'filled' ELSE 'missing' END AS status,
       wind_speed, wind_direction, power_output, CAST(NULL AS VARCHAR) AS quarantine_reason
FROM imputed WHERE turbine_id = (SELECT turbine_id FROM busiest)
  AND "timestamp" IS NOT NULL
UNION ALL
SELECT data_group, turbine_id, "timestamp", 'quarantined', wind_speed, wind_direction, power_output,
       quarantine_reason
FROM quarantine WHERE turbine_id = (SELECT turbine_id FROM busiest)
  AND "timestamp" IS NOT NULL"""

DEVICE_LAST_SEEN_SQL = _with(*SILVER) + """
SELECT v.data_group, v.turbine_id, v.last_reading_ts, t.last_appended_at,
       (epoch_us((SELECT max("timestamp") FROM valid)) - epoch_us(v.last_reading_ts)) // 3600000000 AS hours_behind
FROM (SELECT data_group, turbine_id, max("timestamp") AS last_reading_ts FROM valid GROUP BY ALL) v
LEFT JOIN (SELECT data_group, turbine_id, max(appended_at) AS last_appended_at FROM typed GROUP BY ALL) t
  ON t.data_group = v.data_group AND t.turbine_id = v.turbine_id"""

FARM_INVENTORY_SQL = _with(TYPED_CTE, REGISTRY_CURRENT_CTE) + """
SELECT t.data_group, count(DISTINCT t.source_file) AS file_count, count(DISTINCT t.turbine_id) AS device_count,
       count(*) AS line_count, min(t."timestamp") AS first_reading_ts, max(t."timestamp") AS last_reading_ts,
       coalesce(any_value(r.n), 0) AS registered_count,
       bool_or(f.data_group IS NOT NULL) AS known_farm
FROM typed t
LEFT JOIN (SELECT data_group, count(*) AS n FROM registry_current GROUP BY ALL) r USING (data_group)
LEFT JOIN wind_farms f USING (data_group)
GROUP BY t.data_group"""

FARM_ID_VARIANTS_SQL = r"""
WITH b AS (
    SELECT source_file, regexp_extract(source_file, 'data_group_(\d+)', 1) AS data_group
    FROM turbine_csv_rows
),
per_text AS (
    SELECT CAST(data_group AS BIGINT) AS farm_number, data_group, count(*) AS line_count,
           count(DISTINCT source_file) AS file_count
    FROM b WHERE length(data_group) BETWEEN 1 AND 18 GROUP BY data_group
)
SELECT farm_number, data_group, line_count, file_count FROM per_text
WHERE farm_number IN (SELECT farm_number FROM per_text GROUP BY farm_number HAVING count(*) >= 2)"""

FLEET_DAILY_KPIS_SQL = _with(*GOLD, QUALITY_CTE) + """
SELECT q."date",
       coalesce(s.devices, 0) AS devices, q.valid_count, q.quarantine_count, q.missing_count,
       coalesce(f.filled_count, 0) AS filled_count, coalesce(s.anomaly_count, 0) AS anomaly_count
FROM (SELECT "date", sum(valid_record_count)::BIGINT AS valid_count,
             sum(quarantine_record_count)::BIGINT AS quarantine_count,
             sum(missing_interval_count)::BIGINT AS missing_count
      FROM quality WHERE "date" IS NOT NULL GROUP BY ALL) q
LEFT JOIN (SELECT "date", count(*) AS devices, sum(anomaly_count)::BIGINT AS anomaly_count
           FROM summary GROUP BY ALL) s USING ("date")
LEFT JOIN (SELECT "date", count(*) AS filled_count FROM imputed WHERE is_imputed GROUP BY ALL) f
  USING ("date")"""

WORST_DEVICES_TOP20_SQL = _with(*GAPS) + """,
health AS (
    SELECT s.data_group, s.turbine_id,
           coalesce(m.n, 0) AS missing_count, s.n AS valid_count, coalesce(q.n, 0) AS quarantine_count,
           coalesce(f.n, 0) AS filled_count
    FROM (SELECT data_group, turbine_id, count(*) AS n FROM valid GROUP BY ALL) s
    LEFT JOIN (SELECT data_group, turbine_id, count(*) AS n FROM missing GROUP BY ALL) m
      USING (data_group, turbine_id)
    LEFT JOIN (SELECT data_group, turbine_id, count(*) AS n FROM quarantine GROUP BY ALL) q
      ON q.data_group = s.data_group AND q.turbine_id = s.turbine_id
    LEFT JOIN (SELECT data_group, turbine_id, count(*) AS n FROM imputed WHERE is_imputed GROUP BY ALL) f
      USING (data_group, turbine_id)
)
SELECT CAST(row_number() OVER (ORDER BY missing_count DESC, data_group, turbine_id) AS INTEGER) AS rank,
       data_group, turbine_id, missing_count, valid_count, quarantine_count, filled_count
FROM health ORDER BY missing_count DESC, data_group, turbine_id LIMIT 20"""

UNREGISTERED_DEVICES_SQL = _with(*SILVER, REGISTRY_CURRENT_CTE) + """
SELECT v.data_group, v.turbine_id,
       CASE WHEN r.turbine_id IS NULL THEN 'unregistered' ELSE 'farm_mismatch' END AS issue,
       r.data_group AS registered_group, v.reading_count
FROM (SELECT data_group, turbine_id, count(*) AS reading_count FROM valid GROUP BY ALL) v
LEFT JOIN registry_current r ON r.turbine_id = v.turbine_id
WHERE r.turbine_id IS NULL OR r.data_group <> v.data_group"""

REGISTRY_CURRENT_SQL = _with(REGISTRY_CURRENT_CTE) + """
SELECT turbine_id, data_group, model, rated_power_mw, hub_height_m, commissioned_on, latitude,
       longitude, status, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM registry_current"""

FARM_DAILY_POWER_SQL = _with(*SILVER) + """
SELECT v.data_group, v."date", f.farm_name, count(DISTINCT v.turbine_id) AS device_count,
       count(*) AS reading_count, avg(v.power_output) AS avg_power, sum(v.power_output) AS sum_power
FROM valid v LEFT JOIN wind_farms f USING (data_group)
GROUP BY v.data_group, v."date", f.farm_name"""

CAPACITY_FACTOR_DAILY_SQL = _with(*SILVER, REGISTRY_CURRENT_CTE) + """
SELECT d.data_group, d.turbine_id, d."date", d.avg_power, r.rated_power_mw,
       CASE WHEN r.rated_power_mw IS NOT NULL AND r.rated_power_mw <> 0 THEN d.avg_power / r.rated_power_mw END
           AS capacity_factor
FROM (SELECT data_group, turbine_id, "date", avg(power_output) AS avg_power FROM valid GROUP BY ALL) d
LEFT JOIN registry_current r ON r.turbine_id = d.turbine_id"""

EXPECTATION_METRICS_BY_DAY_SQL = _with(TYPED_CTE, DEDUP_CTE) + """,
checks AS (
    SELECT data_group, "date",
           "timestamp" IS NOT NULL AS valid_timestamp,
           coalesce(wind_speed BETWEEN 0 AND 60, false) AS valid_wind_speed_range,
           coalesce(wind_direction BETWEEN 0 AND 360, false) AS valid_wind_direction_range,
           coalesce(power_output BETWEEN 0 AND 10, false) AS valid_power_output_range
    FROM dedup
)
SELECT data_group, "date", 'valid_timestamp' AS expectation,
       count(*) FILTER (WHERE NOT valid_timestamp) AS failed, count(*) AS total FROM checks GROUP BY ALL
UNION ALL
SELECT data_group, "date", 'valid_wind_speed_range', count(*) FILTER (WHERE NOT valid_wind_speed_range),
       count(*) FROM checks GROUP BY ALL
UNION ALL
SELECT data_group, "date", 'valid_wind_direction_range', count(*) FILTER (WHERE NOT valid_wind_direction_range),
       count(*) FROM checks GROUP BY ALL
UNION ALL
SELECT data_group, "date", 'valid_power_output_range', count(*) FILTER (WHERE NOT valid_power_output_range),
       count(*) FROM checks GROUP BY ALL"""


FARM_DAILY_ENERGY_SQL = _with(*SILVER) + """
SELECT data_group, CAST(hour_start AS DATE) AS "date", count(DISTINCT turbine_id) AS device_count,
       count(*) AS device_hours, sum(mw) AS energy_mwh
FROM (SELECT data_group, turbine_id, date_trunc('hour', "timestamp") AS hour_start, avg(power_output) AS mw
      FROM valid GROUP BY ALL)
GROUP BY ALL"""


def reports() -> dict[str, str]:
    return {
        "series_completeness": SERIES_COMPLETENESS_SQL,
        "series_gaps_across_days": SERIES_GAPS_ACROSS_DAYS_SQL,
        "duplicate_report": DUPLICATE_REPORT_SQL,
        "hourly_resample": HOURLY_RESAMPLE_SQL,
        "quarantine_reason_counts": QUARANTINE_REASON_COUNTS_SQL,
        "quality_alerts": QUALITY_ALERTS_SQL,
        "file_lineage_summary": FILE_LINEAGE_SUMMARY_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "daily_summary_valid": DAILY_SUMMARY_VALID_SQL,
        "daily_measure_stats": DAILY_MEASURE_STATS_SQL,
        "anomaly_flags": ANOMALY_FLAGS_SQL,
        "anomaly_counts": ANOMALY_COUNTS_SQL,
        "monthly_device_summary": MONTHLY_DEVICE_SUMMARY_SQL,
        "anomaly_rate_by_device": ANOMALY_RATE_BY_DEVICE_SQL,
        "daily_summary_local_days": DAILY_SUMMARY_LOCAL_DAYS_SQL,
        "power_curve_baseline": POWER_CURVE_BASELINE_SQL,
        "power_curve_anomalies": POWER_CURVE_ANOMALIES_SQL,
        "underperformance_daily": UNDERPERFORMANCE_DAILY_SQL,
        "device_power_regression": DEVICE_POWER_REGRESSION_SQL,
        "device_timeline": DEVICE_TIMELINE_SQL,
        "device_last_seen": DEVICE_LAST_SEEN_SQL,
        "farm_inventory": FARM_INVENTORY_SQL,
        "farm_id_variants": FARM_ID_VARIANTS_SQL,
        "fleet_daily_kpis": FLEET_DAILY_KPIS_SQL,
        "worst_devices_top20": WORST_DEVICES_TOP20_SQL,
        "unregistered_devices": UNREGISTERED_DEVICES_SQL,
        "registry_current": REGISTRY_CURRENT_SQL,
        "farm_daily_power": FARM_DAILY_POWER_SQL,
        "capacity_factor_daily": CAPACITY_FACTOR_DAILY_SQL,
        "expectation_metrics_by_day": EXPECTATION_METRICS_BY_DAY_SQL,
        "farm_daily_energy": FARM_DAILY_ENERGY_SQL,
    }
