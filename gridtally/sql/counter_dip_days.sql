-- Days on which the counter fell below the maximum of strictly earlier readings.
WITH valid AS (
    SELECT site_id, eToday, try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') AS t
    FROM solar_readings
    WHERE regexp_full_match(timeStr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), v AS (
    SELECT site_id, CAST(t AS DATE) AS date, t, eToday FROM valid
    WHERE t IS NOT NULL AND eToday IS NOT NULL
), withprior AS (
    SELECT a.*, (SELECT max(b.eToday) FROM v b
                 WHERE b.site_id = a.site_id AND b.date = a.date AND b.t < a.t) AS prior_max
    FROM v a
)
SELECT site_id, date, max(prior_max - eToday) FILTER (WHERE eToday < prior_max) AS drop_kwh,
       min(t) FILTER (WHERE eToday < prior_max) AS first_drop, max(eToday) AS daily_max
FROM withprior GROUP BY ALL
HAVING count(*) FILTER (WHERE eToday < prior_max) > 0
