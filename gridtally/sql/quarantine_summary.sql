-- Rejected rows per feed, site and first failing reason.
WITH solar AS (
    SELECT 'solar_readings' AS feed, site_id,
           CASE WHEN NOT coalesce(regexp_full_match(timeStr,
                         '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                     OR try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad time'
                WHEN eToday IS NULL THEN 'null counter'
                WHEN eToday < 0 THEN 'negative counter'
                WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown site' END AS reason
    FROM solar_readings
), meter AS (
    SELECT 'meter_readings' AS feed, site_id,
           CASE WHEN value IS NULL THEN 'null value'
                WHEN value < 0 THEN 'negative value'
                WHEN type NOT IN ('electric_import', 'electric_export', 'gas') THEN 'unknown type'
                WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown site'
                WHEN epoch_us(start_time) % 1800000000 <> 0 THEN 'off-slot time' END AS reason
    FROM meter_readings
)
SELECT feed, site_id, reason, count(*) AS rows
FROM (SELECT * FROM solar UNION ALL SELECT * FROM meter)
WHERE reason IS NOT NULL GROUP BY ALL
