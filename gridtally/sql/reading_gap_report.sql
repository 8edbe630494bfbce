-- Inverter days whose largest gap between consecutive distinct reading minutes exceeds 30.
WITH valid AS (
    SELECT site_id, eToday, try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') AS t
    FROM solar_readings
    WHERE regexp_full_match(timeStr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), mins AS (
    SELECT DISTINCT site_id, CAST(t AS DATE) AS date, hour(t) * 60 + minute(t) AS m
    FROM valid WHERE t IS NOT NULL AND eToday IS NOT NULL
), gaps AS (
    SELECT *, m - lag(m) OVER (PARTITION BY site_id, date ORDER BY m) AS gap FROM mins
)
SELECT site_id, date, count(*) AS minutes, CAST(min(m) AS INTEGER) AS first_minute,
       CAST(max(m) AS INTEGER) AS last_minute, CAST(max(gap) AS INTEGER) AS largest_gap_minutes
FROM gaps GROUP BY ALL HAVING max(gap) > 30
