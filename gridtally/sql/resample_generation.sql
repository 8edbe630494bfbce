-- Half-hourly generation from cumulative counters: the counter at each half-hour
-- boundary comes from the nearest points at or before and at or after it.
WITH valid AS (
    SELECT site_id, eToday, try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') AS t
    FROM solar_readings
    WHERE regexp_full_match(timeStr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), v AS (
    SELECT site_id, CAST(t AS DATE) AS date, hour(t) * 60 + minute(t) AS m, t, eToday
    FROM valid WHERE t IS NOT NULL AND eToday IS NOT NULL
), days AS (
    SELECT site_id, date, max(eToday) AS day_max FROM v GROUP BY ALL
), picked AS (
    SELECT site_id, date, m, eToday AS val FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, date, m
                                     ORDER BY t DESC, eToday DESC) AS rn FROM v)
    WHERE rn = 1 AND m > 0
), pts AS (
    SELECT site_id, date, m, val FROM picked
    UNION ALL SELECT site_id, date, 0, 0.0 FROM days
    UNION ALL SELECT site_id, date, 1440, day_max FROM days
), grid AS (
    SELECT d.site_id, d.date, CAST(r.b AS INTEGER) AS b FROM days d, range(0, 1441, 30) r(b)
), around AS (
    SELECT g.site_id, g.date, g.b,
           max(p.m) FILTER (WHERE p.m <= g.b) AS pm, arg_max(p.val, p.m) FILTER (WHERE p.m <= g.b) AS pv,
           min(p.m) FILTER (WHERE p.m >= g.b) AS nm, arg_min(p.val, p.m) FILTER (WHERE p.m >= g.b) AS nv
    FROM grid g JOIN pts p ON p.site_id = g.site_id AND p.date = g.date
    GROUP BY ALL
), counter AS (
    SELECT site_id, date, b,
           CASE WHEN pm = b THEN pv WHEN nm = b THEN nv
                ELSE pv + (nv - pv) * (b - pm) / (nm - pm) END AS c
    FROM around
)
SELECT site_id, date, CAST(date AS TIMESTAMP) + to_minutes(b) AS start_time,
       lead(c) OVER (PARTITION BY site_id, date ORDER BY b) - c AS electric_generation
FROM counter
QUALIFY b < 1440
