-- Valid inverter rows of known sites, one per site and reading time (latest download wins).
WITH parsed AS (
    SELECT r.*, CASE WHEN regexp_full_match(timeStr,
                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') END AS reading_time
    FROM solar_readings r
), good AS (
    SELECT * FROM parsed
    WHERE reading_time IS NOT NULL AND eToday IS NOT NULL AND eToday >= 0
      AND site_id IN (SELECT site_id FROM sites)
)
SELECT site_id, reading_time, CAST(reading_time AS DATE) AS date, eToday, pac, inverter_sn,
       fetched_at
FROM good
QUALIFY row_number() OVER (PARTITION BY site_id, reading_time
                           ORDER BY fetched_at DESC, eToday DESC, pac DESC NULLS LAST,
                                    inverter_sn DESC) = 1
