"""Independent SQL statements of what each job returns, for DuckDB.

They run over the stored tables registered as views under their own names
(``turbine_csv_rows``, ``turbine_registry``, ``wind_farms``) and serve as a
cross-check of the Spark jobs: they are written in the plain join-based
form (grid anti-join, aggregate and join back, full outer joins) while the
jobs use partial aggregates, bounded windows and unions.  Times are
returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

# Shared building blocks, chained as common table expressions.

TYPED_CTE_TEMPLATE = r"""
raw_lines AS (
    SELECT source_file, "timestamp" AS raw_ts, turbine_id,
           wind_speed AS raw_ws, wind_direction AS raw_wd, power_output AS raw_po,
           appended_at AT TIME ZONE 'UTC' AS appended_at,
           regexp_extract(source_file, 'data_group_(\d+)', 1) AS data_group,
           regexp_extract("timestamp",
               '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?$',
               ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS p
    FROM {source}
),
typed_lines AS (
    SELECT source_file, data_group, turbine_id,
           CASE WHEN regexp_full_match(raw_ts,
                     '(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?')
                     AND CAST(coalesce(nullif(p.s, ''), '0') AS INTEGER) < 60
                THEN try_strptime(p.y || '-' || p.mo || '-' || p.d || ' '
                                  || coalesce(nullif(p.h, ''), '00') || ':'
                                  || coalesce(nullif(p.mi, ''), '00') || ':'
                                  || coalesce(nullif(p.s, ''), '00'), '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(CAST(rpad(substr(coalesce(p.f, ''), 1, 6), 6, '0') AS BIGINT))
           END AS "timestamp",
           CASE WHEN regexp_full_match(raw_ws, '\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*')
                    THEN CAST(trim(raw_ws, E' \t\n\r\f\v') AS DOUBLE)
                WHEN regexp_full_match(raw_ws, '\s*[nN][aA][nN]\s*') THEN CAST('NaN' AS DOUBLE) END AS wind_speed,
           CASE WHEN regexp_full_match(raw_wd, '\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*')
                    THEN CAST(trim(raw_wd, E' \t\n\r\f\v') AS DOUBLE)
                WHEN regexp_full_match(raw_wd, '\s*[nN][aA][nN]\s*') THEN CAST('NaN' AS DOUBLE) END AS wind_direction,
           CASE WHEN regexp_full_match(raw_po, '\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*')
                    THEN CAST(trim(raw_po, E' \t\n\r\f\v') AS DOUBLE)
                WHEN regexp_full_match(raw_po, '\s*[nN][aA][nN]\s*') THEN CAST('NaN' AS DOUBLE) END AS power_output,
           appended_at, raw_ts, raw_ws, raw_wd, raw_po
    FROM raw_lines
),
typed AS (
    SELECT source_file, data_group, turbine_id, "timestamp", wind_speed, wind_direction,
           power_output, CAST("timestamp" AS DATE) AS "date", appended_at,
           raw_ts, raw_ws, raw_wd, raw_po
    FROM typed_lines
)"""

TYPED_CTE = TYPED_CTE_TEMPLATE.replace("{source}", "turbine_csv_rows")

# Lines appended up to a week before the latest appended line.
EARLIER_SNAPSHOT = (
    "(SELECT * FROM turbine_csv_rows WHERE appended_at <= "
    "(SELECT max(appended_at) - INTERVAL 7 DAY FROM turbine_csv_rows))"
)

DEDUP_CTE = r"""
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY turbine_id, "timestamp"
        ORDER BY appended_at DESC NULLS LAST, source_file ASC NULLS LAST, raw_ts ASC NULLS LAST,
                 raw_ws ASC NULLS LAST, raw_wd ASC NULLS LAST, raw_po ASC NULLS LAST) AS rn
    FROM typed
),
dedup AS (
    SELECT source_file, data_group, turbine_id, "timestamp", wind_speed, wind_direction,
           power_output, "date", appended_at
    FROM ranked WHERE rn = 1
)"""

TAGGED_CTE = r"""
tagged AS (
    SELECT *, CASE
        WHEN "timestamp" IS NULL THEN 'missing_timestamp'
        WHEN turbine_id IS NULL THEN 'missing_turbine_id'
        WHEN wind_speed IS NULL THEN 'missing_wind_speed'
        WHEN wind_direction IS NULL THEN 'missing_wind_direction'
        WHEN power_output IS NULL THEN 'missing_power_output'
        WHEN wind_speed < 0 THEN 'negative_wind_speed'
        WHEN wind_speed > 60 THEN 'wind_speed_out_of_range'
        WHEN wind_direction < 0 THEN 'negative_wind_direction'
        WHEN wind_direction > 360 THEN 'wind_direction_out_of_range'
        WHEN power_output < 0 THEN 'negative_power_output'
        WHEN power_output > 10 THEN 'power_output_out_of_range'
    END AS quarantine_reason
    FROM dedup
),
valid AS (
    SELECT source_file, data_group, turbine_id, "timestamp", wind_speed, wind_direction,
           power_output, "date", appended_at
    FROM tagged WHERE quarantine_reason IS NULL
),
quarantine AS (SELECT * FROM tagged WHERE quarantine_reason IS NOT NULL)"""

MISSING_CTE = r"""
bounds AS (
    SELECT data_group, turbine_id, "date", min("timestamp") AS min_ts, max("timestamp") AS max_ts,
           count(*) AS reading_count
    FROM valid GROUP BY ALL
),
grid AS (
    SELECT data_group, turbine_id, "date",
           unnest(generate_series(min_ts, max_ts, INTERVAL 1 HOUR)) AS expected_timestamp
    FROM bounds
),
missing AS (
    SELECT g.data_group, g.turbine_id, g."date", g.expected_timestamp AS missing_timestamp
    FROM grid g
    WHERE NOT EXISTS (
        SELECT 1 FROM valid v
        WHERE v.data_group = g.data_group AND v.turbine_id = g.turbine_id
          AND v."date" = g."date" AND v."timestamp" = g.expected_timestamp)
)"""

IMPUTED_CTE = r"""
densified AS (
    SELECT source_file, data_group, turbine_id, "timestamp", wind_speed, wind_direction,
           power_output, "date", appended_at, false AS is_missing_row FROM valid
    UNION ALL
    SELECT NULL, data_group, turbine_id, missing_timestamp, NULL, NULL, NULL, "date", NULL, true
    FROM missing
),
runs AS (
    SELECT *,
        count(*) FILTER (WHERE NOT is_missing_row) OVER (
            PARTITION BY data_group, turbine_id ORDER BY "timestamp"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id,
        last_value(wind_speed IGNORE NULLS) OVER (
            PARTITION BY data_group, turbine_id ORDER BY "timestamp"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ws,
        last_value(wind_direction IGNORE NULLS) OVER (
            PARTITION BY data_group, turbine_id ORDER BY "timestamp"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_wd,
        last_value(power_output IGNORE NULLS) OVER (
            PARTITION BY data_group, turbine_id ORDER BY "timestamp"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_po
    FROM densified
),
sized AS (
    SELECT *, count(*) FILTER (WHERE is_missing_row) OVER (
        PARTITION BY data_group, turbine_id, run_id) AS gap_size
    FROM runs
),
imputed AS (
    SELECT source_file, data_group, turbine_id, "timestamp",
        CASE WHEN is_missing_row AND gap_size <= 3 AND run_id >= 1 THEN last_ws ELSE wind_speed END AS wind_speed,
        CASE WHEN is_missing_row AND gap_size <= 3 AND run_id >= 1 THEN last_wd ELSE wind_direction END AS wind_direction,
        CASE WHEN is_missing_row AND gap_size <= 3 AND run_id >= 1 THEN last_po ELSE power_output END AS power_output,
        "date", appended_at, is_missing_row,
        (is_missing_row AND gap_size <= 3 AND run_id >= 1) AS is_imputed
    FROM sized
)"""

GOLD_CTE = r"""
day_stats AS (
    SELECT data_group, turbine_id, "date",
           min(power_output) AS min_power, max(power_output) AS max_power,
           avg(power_output) AS avg_power, stddev_samp(power_output) AS std_power,
           count(*) AS reading_count
    FROM imputed GROUP BY ALL
),
flag_counts AS (
    SELECT i.data_group, i.turbine_id, i."date",
           count(*) FILTER (WHERE abs(i.power_output - s.avg_power) > 2 * s.std_power) AS anomaly_count
    FROM imputed i JOIN day_stats s USING (data_group, turbine_id, "date")
    GROUP BY ALL
),
summary AS (
    SELECT s.data_group, s.turbine_id, s."date", s.min_power, s.max_power, s.avg_power,
           s.std_power, s.reading_count, coalesce(c.anomaly_count, 0) AS anomaly_count
    FROM day_stats s LEFT JOIN flag_counts c USING (data_group, turbine_id, "date")
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


TYPED_READINGS_SQL = _with(TYPED_CTE) + """
SELECT source_file, data_group, turbine_id, "timestamp", wind_speed, wind_direction,
       power_output, "date", appended_at FROM typed"""

DEDUPLICATED_READINGS_SQL = _with(TYPED_CTE, DEDUP_CTE) + "\nSELECT * FROM dedup"

SILVER_VALID_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE) + "\nSELECT * FROM valid"

SILVER_QUARANTINE_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE) + "\nSELECT * FROM quarantine"

SILVER_VALID_AS_CODED_SQL = _with(TYPED_CTE, DEDUP_CTE) + """
SELECT * FROM dedup
WHERE "timestamp" IS NOT NULL
  AND coalesce(wind_speed BETWEEN 0 AND 60, false)
  AND coalesce(wind_direction BETWEEN 0 AND 360, false)
  AND coalesce(power_output BETWEEN 0 AND 10, false)"""

EXPECTATION_METRICS_SQL = _with(TYPED_CTE, DEDUP_CTE) + """,
checks AS (
    SELECT "timestamp" IS NOT NULL AS valid_timestamp,
           coalesce(wind_speed BETWEEN 0 AND 60, false) AS valid_wind_speed_range,
           coalesce(wind_direction BETWEEN 0 AND 360, false) AS valid_wind_direction_range,
           coalesce(power_output BETWEEN 0 AND 10, false) AS valid_power_output_range
    FROM dedup
)
SELECT 'valid_timestamp' AS expectation, count(*) FILTER (WHERE valid_timestamp) AS passed,
       count(*) FILTER (WHERE NOT valid_timestamp) AS failed FROM checks
UNION ALL
SELECT 'valid_wind_speed_range', count(*) FILTER (WHERE valid_wind_speed_range),
       count(*) FILTER (WHERE NOT valid_wind_speed_range) FROM checks
UNION ALL
SELECT 'valid_wind_direction_range', count(*) FILTER (WHERE valid_wind_direction_range),
       count(*) FILTER (WHERE NOT valid_wind_direction_range) FROM checks
UNION ALL
SELECT 'valid_power_output_range', count(*) FILTER (WHERE valid_power_output_range),
       count(*) FILTER (WHERE NOT valid_power_output_range) FROM checks"""

SILVER_MISSING_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE) + "\nSELECT * FROM missing"

SILVER_IMPUTED_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE, IMPUTED_CTE) + "\nSELECT * FROM imputed"

GOLD_SUMMARY_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE, IMPUTED_CTE, GOLD_CTE) + "\nSELECT * FROM summary"

GOLD_ANOMALIES_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE, IMPUTED_CTE, GOLD_CTE) + """
SELECT i.source_file, i.data_group, i.turbine_id, i."timestamp", i.wind_speed, i.wind_direction,
       i.power_output, i."date", i.appended_at, i.is_missing_row, i.is_imputed,
       s.min_power, s.max_power, s.avg_power, s.std_power, s.reading_count, s.anomaly_count,
       true AS is_anomaly
FROM imputed i JOIN summary s USING (data_group, turbine_id, "date")
WHERE abs(i.power_output - s.avg_power) > 2 * s.std_power"""

GOLD_QUALITY_BODY = """,
v AS (SELECT data_group, "date", count(*) AS n FROM valid GROUP BY ALL),
q AS (SELECT data_group, "date", count(*) AS n FROM quarantine GROUP BY ALL),
m AS (SELECT data_group, "date", count(*) AS n FROM missing GROUP BY ALL),
vq AS (
    SELECT coalesce(v.data_group, q.data_group) AS data_group, coalesce(v."date", q."date") AS "date",
           coalesce(v.n, 0) AS valid_record_count, coalesce(q.n, 0) AS quarantine_record_count
    FROM v FULL JOIN q ON v.data_group = q.data_group AND v."date" IS NOT DISTINCT FROM q."date"
)
SELECT coalesce(vq.data_group, m.data_group) AS data_group, coalesce(vq."date", m."date") AS "date",
       coalesce(vq.valid_record_count, 0) AS valid_record_count,
       coalesce(vq.quarantine_record_count, 0) AS quarantine_record_count,
       coalesce(m.n, 0) AS missing_interval_count
FROM vq FULL JOIN m ON vq.data_group = m.data_group AND vq."date" IS NOT DISTINCT FROM m."date" """

GOLD_QUALITY_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE) + GOLD_QUALITY_BODY

REFRESH_AS_OF_CUTOFF_SQL = _with(
    TYPED_CTE_TEMPLATE.replace("{source}", EARLIER_SNAPSHOT), DEDUP_CTE, TAGGED_CTE, MISSING_CTE
) + GOLD_QUALITY_BODY

OBSERVED_BOUNDS_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE) + "\nSELECT * FROM bounds"

EXPECTED_TIME_GRID_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE) + """
SELECT g.data_group, g.turbine_id, g."date", g.expected_timestamp,
       EXISTS (SELECT 1 FROM valid v
               WHERE v.data_group = g.data_group AND v.turbine_id = g.turbine_id
                 AND v."date" = g."date" AND v."timestamp" = g.expected_timestamp) AS observed
FROM grid g"""

GAP_RUNS_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE, IMPUTED_CTE) + """
SELECT data_group, turbine_id, CAST(min("timestamp") AS DATE) AS "date",
       min("timestamp") AS gap_start, max("timestamp") AS gap_end, count(*) AS gap_size,
       bool_and(gap_size <= 3 AND run_id >= 1) AS filled
FROM sized WHERE is_missing_row
GROUP BY data_group, turbine_id, run_id"""

LAST_OBSERVATION_UNLIMITED_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, MISSING_CTE, IMPUTED_CTE) + """
SELECT data_group, turbine_id, "timestamp", is_missing_row,
       last_ws AS last_wind_speed, last_wd AS last_wind_direction, last_po AS last_power_output
FROM runs"""

BRONZE_SNAPSHOT_SQL = r"""
SELECT source_file, "timestamp", turbine_id, wind_speed, wind_direction, power_output,
       appended_at AT TIME ZONE 'UTC' AS appended_at,
       regexp_extract(source_file, 'data_group_(\d+)', 1) AS data_group,
       TIMESTAMP '2025-01-01 00:00:00' AS snapshot_ingestion_ts,
       '00000000-0000-4000-8000-000000000000' AS pipeline_run_id
FROM turbine_csv_rows"""


def core() -> dict[str, str]:
    """Statements for the layered tables and the gap analysis jobs."""
    return {
        "bronze_snapshot": BRONZE_SNAPSHOT_SQL,
        "typed_readings": TYPED_READINGS_SQL,
        "deduplicated_readings": DEDUPLICATED_READINGS_SQL,
        "silver_valid": SILVER_VALID_SQL,
        "silver_quarantine": SILVER_QUARANTINE_SQL,
        "silver_valid_as_coded": SILVER_VALID_AS_CODED_SQL,
        "expectation_metrics": EXPECTATION_METRICS_SQL,
        "silver_missing": SILVER_MISSING_SQL,
        "silver_imputed": SILVER_IMPUTED_SQL,
        "gold_summary": GOLD_SUMMARY_SQL,
        "gold_anomalies": GOLD_ANOMALIES_SQL,
        "gold_quality": GOLD_QUALITY_SQL,
        "observed_bounds": OBSERVED_BOUNDS_SQL,
        "expected_time_grid": EXPECTED_TIME_GRID_SQL,
        "gap_runs": GAP_RUNS_SQL,
        "last_observation_unlimited": LAST_OBSERVATION_UNLIMITED_SQL,
        "missing_intervals_by_step": SILVER_MISSING_SQL,
        "refresh_as_of_cutoff": REFRESH_AS_OF_CUTOFF_SQL,
    }


def all_statements() -> dict[str, str]:
    """Every statement, by job name."""
    from .duckdb_comparison_sql import comparisons
    from .duckdb_report_sql import reports

    return {**core(), **reports(), **comparisons()}
