-- Largest counter value and number of valid readings per site-day.
WITH valid AS (
    SELECT site_id, eToday, try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') AS t
    FROM solar_readings
    WHERE regexp_full_match(timeStr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT site_id, CAST(t AS DATE) AS date, max(eToday) AS daily_max, count(*) AS readings
FROM valid WHERE t IS NOT NULL AND eToday IS NOT NULL
GROUP BY ALL
