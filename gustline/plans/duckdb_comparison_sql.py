"""DuckDB statements that restate the comparison jobs in their plain form:
every pair of readings or devices is joined, and every refresh is rebuilt."""

from __future__ import annotations

from .duckdb_report_sql import CURVE_CTE, REGISTRY_CURRENT_CTE
from .duckdb_sql import DEDUP_CTE, TAGGED_CTE, TYPED_CTE, _with

FARM_WIDE_OUTAGES_SQL = _with(TYPED_CTE, DEDUP_CTE, REGISTRY_CURRENT_CTE) + """,
readings AS (
    SELECT r.data_group, d.turbine_id, d."timestamp" AS t
    FROM dedup d JOIN registry_current r ON r.turbine_id = d.turbine_id
    WHERE d."timestamp" IS NOT NULL
),
farms AS (SELECT data_group, count(DISTINCT turbine_id) AS device_count FROM readings GROUP BY 1),
silent AS (
    SELECT data_group, t + INTERVAL 1 HOUR AS s, u AS e
    FROM (SELECT *, lead(t) OVER (PARTITION BY turbine_id ORDER BY t) AS u FROM readings)
    WHERE u > t + INTERVAL 1 HOUR AND u <= t + INTERVAL 30 DAY
),
instants AS (SELECT data_group, s AS t FROM silent UNION SELECT data_group, e FROM silent),
depth AS (
    SELECT i.data_group, i.t, count(s.s) AS k
    FROM instants i LEFT JOIN silent s ON s.data_group = i.data_group AND s.s <= i.t AND i.t < s.e
    GROUP BY ALL
),
marked AS (
    SELECT d.*, device_count, 2 * k > device_count AND k >= 2 AS down,
           lead(t) OVER (PARTITION BY d.data_group ORDER BY t) AS until
    FROM depth d JOIN farms f ON f.data_group = d.data_group
),
numbered AS (SELECT *, count(*) FILTER (NOT down) OVER (PARTITION BY data_group ORDER BY t) AS span FROM marked)
SELECT data_group, min(t) AS outage_start, max(until) AS outage_end, device_count, max(k) AS max_silent_count
FROM numbered WHERE down GROUP BY data_group, span, device_count"""

FILL_ERROR_BY_DISTANCE_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE) + """,
pairs AS (
    SELECT h, a.wind_speed - b.wind_speed AS speed, a.power_output - b.power_output AS power,
           abs(a.wind_direction - b.wind_direction) AS turn
    FROM valid a CROSS JOIN range(1, 13) AS hours(h)
    JOIN valid b ON b.data_group = a.data_group AND b.turbine_id = a.turbine_id AND b."date" = a."date"
                AND b."timestamp" = a."timestamp" + to_hours(h)
),
errors AS (
    SELECT h, 'wind_speed' AS measure, abs(speed) AS error FROM pairs
    UNION ALL SELECT h, 'power_output', abs(power) FROM pairs
    UNION ALL SELECT h, 'wind_direction', least(turn, 360 - turn) FROM pairs
)
SELECT CAST(hours.h AS INTEGER) AS hours_ahead, m.measure, count(error) AS pair_count,
       avg(error) AS mean_abs_error, sqrt(avg(error * error)) AS rmse
FROM range(1, 13) AS hours(h)
CROSS JOIN (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) AS m(measure)
LEFT JOIN errors e ON e.h = hours.h AND e.measure = m.measure
GROUP BY ALL"""

PEER_COMPARISON_MONTHLY_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, REGISTRY_CURRENT_CTE) + """,
hourly AS (
    SELECT v.turbine_id, r.data_group, r.model, date_trunc('hour', v."timestamp") AS hour,
           avg(v.power_output) AS power, avg(v.wind_speed) AS speed
    FROM valid v JOIN registry_current r ON r.turbine_id = v.turbine_id
    WHERE r.model IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.*, avg(b.power) AS peer_power, avg(b.speed) AS peer_speed
    FROM hourly a JOIN hourly b ON b.data_group = a.data_group AND b.model = a.model AND b.hour = a.hour
                              AND b.turbine_id <> a.turbine_id
    GROUP BY ALL
)
SELECT turbine_id, CAST(date_trunc('month', hour) AS DATE) AS month, data_group, model, count(*) AS hour_count,
       avg(power) AS mean_power, avg(peer_power) AS peer_power, avg(speed) AS mean_speed, avg(peer_speed) AS peer_speed,
       avg(power) / nullif(avg(peer_power), 0) AS power_ratio
FROM compared GROUP BY ALL"""

EXPECTATION_HISTORY_SQL = _with(TYPED_CTE) + """,
refreshes AS (SELECT DISTINCT CAST(appended_at AS DATE) AS refresh_date FROM typed),
ranked AS (
    SELECT refresh_date, typed.*, row_number() OVER (
        PARTITION BY refresh_date, turbine_id, "timestamp"
        ORDER BY appended_at DESC, source_file ASC NULLS LAST, raw_ts ASC NULLS LAST,
                 raw_ws ASC NULLS LAST, raw_wd ASC NULLS LAST, raw_po ASC NULLS LAST) AS rn
    FROM refreshes JOIN typed ON CAST(appended_at AS DATE) <= refresh_date
),
judged AS (
    SELECT refresh_date, unnest([
        {'expectation': 'valid_timestamp', 'holds': "timestamp" IS NOT NULL},
        {'expectation': 'valid_wind_speed_range', 'holds': wind_speed BETWEEN 0 AND 60},
        {'expectation': 'valid_wind_direction_range', 'holds': wind_direction BETWEEN 0 AND 360},
        {'expectation': 'valid_power_output_range', 'holds': power_output BETWEEN 0 AND 10}], recursive := true)
    FROM ranked WHERE rn = 1
)
SELECT refresh_date, expectation, count(*) FILTER (holds) AS passed, count(*) FILTER (holds IS NOT TRUE) AS failed
FROM judged GROUP BY ALL"""


NEIGHBOUR_WIND_CHECK_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, REGISTRY_CURRENT_CTE) + """,
pairs AS (
    SELECT a.turbine_id, b.turbine_id AS neighbour
    FROM registry_current a JOIN registry_current b ON a.turbine_id <> b.turbine_id
    WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 5
),
hourly AS (
    SELECT turbine_id, date_trunc('hour', "timestamp") AS hour, avg(wind_speed) AS speed FROM valid GROUP BY ALL
),
compared AS (
    SELECT h.turbine_id, h.hour, h.speed, avg(n.speed) AS around
    FROM hourly h JOIN pairs p ON p.turbine_id = h.turbine_id JOIN hourly n ON n.turbine_id = p.neighbour AND n.hour = h.hour
    GROUP BY ALL
),
days AS (
    SELECT turbine_id, CAST(hour AS DATE) AS "date", count(*) AS hour_count, avg(speed) AS mean_speed,
           avg(around) AS neighbour_speed, avg(speed) / nullif(avg(around), 0) AS speed_ratio
    FROM compared GROUP BY ALL
)
SELECT *, coalesce(abs(speed_ratio - avg(speed_ratio) OVER w) > 2 * stddev_samp(speed_ratio) OVER w + 1e-9, false) AS is_anomaly
FROM days WINDOW w AS (PARTITION BY turbine_id)"""

PERFORMANCE_CHANGE_POINTS_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE, CURVE_CTE) + """,
days AS (
    SELECT v.turbine_id, v."date", sum(v.power_output) AS power, sum(c.avg_power) AS expected,
           sum(v.power_output - c.avg_power) AS surplus
    FROM valid v JOIN curve c ON c.turbine_id = v.turbine_id AND c.speed_bin = CAST(floor(v.wind_speed) AS INTEGER)
    GROUP BY ALL
),
summed AS (
    SELECT *, sum(surplus) OVER (PARTITION BY turbine_id ORDER BY "date") AS running,
           max("date") OVER (PARTITION BY turbine_id) AS last_date FROM days
),
tops AS (
    SELECT turbine_id, max(CASE WHEN abs(running) > 1e-9 THEN running ELSE 0 END) AS top
    FROM summed WHERE "date" < last_date GROUP BY 1
),
turning AS (
    SELECT s.turbine_id, t.top, min(s."date") AS turn FROM summed s JOIN tops t ON t.turbine_id = s.turbine_id
    WHERE s."date" < s.last_date AND s.running >= t.top - 1e-9 GROUP BY ALL
),
rated AS (
    SELECT d.turbine_id, count(*) AS day_count, min("date") FILTER ("date" > turn) AS change_date,
           sum(power) FILTER ("date" <= turn) / nullif(sum(expected) FILTER ("date" <= turn), 0) AS ratio_before,
           sum(power) FILTER ("date" > turn) / nullif(sum(expected) FILTER ("date" > turn), 0) AS ratio_after,
           CASE WHEN max(surplus) - min(surplus) <= 1e-9 THEN 0
                ELSE any_value(top) / (stddev_samp(surplus) * sqrt(count(*))) END AS score
    FROM days d JOIN turning t ON t.turbine_id = d.turbine_id GROUP BY 1
)
SELECT *, score > 2 AS dropped FROM rated"""

FARM_PRODUCTION_MONTHLY_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE) + """,
hourly AS (
    SELECT turbine_id, date_trunc('hour', "timestamp") AS hour, avg(power_output) AS metered,
           min("timestamp") AS first_time, max("timestamp") AS last_time
    FROM valid GROUP BY ALL
),
ahead AS (
    SELECT *, lead(hour) OVER w AS next_hour, lead(first_time) OVER w AS next_time
    FROM hourly WINDOW w AS (PARTITION BY turbine_id ORDER BY hour)
),
slots AS (
    SELECT turbine_id, hour, metered FROM hourly
    UNION ALL
    SELECT turbine_id, unnest(generate_series(hour + INTERVAL 1 HOUR, next_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR)), NULL
    FROM ahead WHERE next_time <= last_time + INTERVAL 30 DAY
),
versions AS (SELECT DISTINCT turbine_id, data_group, rated_power_mw, status, updated_at AT TIME ZONE 'UTC' AS since FROM turbine_registry),
registered AS (
    SELECT s.*, v.data_group, v.rated_power_mw AS rated, v.status,
           row_number() OVER (PARTITION BY s.turbine_id, s.hour
                              ORDER BY since <= s.hour DESC, CASE WHEN since <= s.hour THEN since END DESC, since) AS rn
    FROM slots s JOIN versions v ON v.turbine_id = s.turbine_id
),
known AS (SELECT * FROM registered WHERE rn = 1 AND rated > 0 AND rated < 'infinity'::DOUBLE),
loads AS (
    SELECT data_group, hour, sum(metered) / sum(rated) AS load FROM known WHERE metered IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT k.*, CASE WHEN metered IS NULL THEN rated * load END AS estimated
    FROM known k LEFT JOIN loads l ON l.data_group = k.data_group AND l.hour = k.hour
    WHERE metered IS NOT NULL OR status IS DISTINCT FROM 'decommissioned'
)
SELECT data_group, CAST(date_trunc('month', hour) AS DATE) AS month, count(metered) AS metered_hours,
       count(estimated) AS estimated_hours, count(*) - count(metered) - count(estimated) AS open_hours,
       coalesce(sum(metered), 0) AS metered_mwh, coalesce(sum(estimated), 0) AS estimated_mwh,
       (coalesce(sum(metered), 0) + coalesce(sum(estimated), 0))
           / sum(rated) FILTER (coalesce(metered, estimated) IS NOT NULL) AS capacity_factor
FROM filled GROUP BY ALL"""

DEVICE_ID_RECOVERY_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE) + r""",
ids AS (SELECT DISTINCT turbine_id, lower(trim(turbine_id, E' \t\r\n')) AS plain FROM turbine_registry),
alike AS (
    SELECT v.turbine_id, v."timestamp", v.appended_at, v.wind_speed, v.wind_direction, v.power_output,
           CASE WHEN count(*) = 1 THEN min(i.turbine_id) END AS registered_id
    FROM valid v JOIN ids i ON i.plain = lower(trim(v.turbine_id, E' \t\r\n'))
    WHERE v.turbine_id NOT IN (SELECT turbine_id FROM ids) GROUP BY ALL
)
SELECT turbine_id, "timestamp", registered_id,
       CASE WHEN registered_id IS NULL THEN 'ambiguous'
            WHEN EXISTS (SELECT 1 FROM valid v WHERE v.turbine_id = registered_id AND v."timestamp" = a."timestamp") THEN 'taken'
            WHEN row_number() OVER (PARTITION BY registered_id, "timestamp" ORDER BY appended_at DESC, turbine_id) > 1 THEN 'taken'
            ELSE 'recovered' END AS outcome, wind_speed, wind_direction, power_output
FROM alike a"""


# The distribution's spread (1 / shape) by halving an interval 60 times.
WIND_RESOURCE_BY_SECTOR_SQL = _with(TYPED_CTE, DEDUP_CTE, TAGGED_CTE).replace("WITH", "WITH RECURSIVE", 1) + """,
readings AS (
    SELECT turbine_id, CAST(floor((wind_direction - 15) / 30) + 1 AS INTEGER) % 12 AS sector, wind_speed FROM valid
),
logs AS (
    SELECT turbine_id, sector, max(wind_speed) AS top, list(ln(wind_speed)) AS xs
    FROM readings WHERE wind_speed > 0 GROUP BY ALL HAVING count(DISTINCT wind_speed) > 1
),
search AS (
    SELECT turbine_id, sector, top, [x - ln(top) for x in xs] AS ys, CAST(0 AS DOUBLE) AS low, ln(top) - list_avg(xs) AS high, 0 AS step
    FROM logs
    UNION ALL
    SELECT turbine_id, sector, top, ys, CASE WHEN above THEN u ELSE low END, CASE WHEN above THEN high ELSE u END, step + 1
    FROM (SELECT *, (low + high) / 2 AS u,
                 list_sum([y * exp(y * 2 / (low + high)) for y in ys]) / list_sum([exp(y * 2 / (low + high)) for y in ys])
                 - list_avg(ys) > (low + high) / 2 AS above
          FROM search WHERE step < 60)
),
fitted AS (SELECT turbine_id, sector, 1 / high AS shape, top * list_avg([exp(y / high) for y in ys]) ** high AS scale FROM search WHERE step = 60)
SELECT d.turbine_id, CAST(s.sector AS INTEGER) AS sector, count(r.wind_speed) AS reading_count,
       count(r.wind_speed) / any_value(d.total) AS frequency, avg(r.wind_speed) AS mean_speed,
       any_value(f.shape) AS weibull_shape, any_value(f.scale) AS weibull_scale
FROM (SELECT turbine_id, count(*) AS total FROM readings GROUP BY 1) d CROSS JOIN range(12) AS s(sector)
LEFT JOIN readings r ON r.turbine_id = d.turbine_id AND r.sector = s.sector
LEFT JOIN fitted f ON f.turbine_id = d.turbine_id AND f.sector = s.sector
GROUP BY d.turbine_id, s.sector"""

DEVICE_SESSIONS_SQL = _with(TYPED_CTE) + """,
times AS (SELECT DISTINCT turbine_id, "timestamp" AS t FROM typed WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY turbine_id ORDER BY t) > INTERVAL 4 HOUR, true) AS begins FROM times),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY turbine_id ORDER BY t) AS session FROM marked)
SELECT turbine_id, min(t) AS session_start, max(t) AS session_end, count(*) AS reading_count
FROM numbered GROUP BY turbine_id, session"""


def comparisons() -> dict[str, str]:
    return {
        "wind_resource_by_sector": WIND_RESOURCE_BY_SECTOR_SQL,
        "neighbour_wind_check": NEIGHBOUR_WIND_CHECK_SQL,
        "performance_change_points": PERFORMANCE_CHANGE_POINTS_SQL,
        "farm_production_monthly": FARM_PRODUCTION_MONTHLY_SQL,
        "device_id_recovery": DEVICE_ID_RECOVERY_SQL,
        "farm_wide_outages": FARM_WIDE_OUTAGES_SQL,
        "fill_error_by_distance": FILL_ERROR_BY_DISTANCE_SQL,
        "peer_comparison_monthly": PEER_COMPARISON_MONTHLY_SQL,
        "expectation_history": EXPECTATION_HISTORY_SQL,
    }
