-- One value per site, wall-clock slot and channel, with the number of raw rows merged.
SELECT m.site_id, timezone(s.source_tz, m.start_time) AS start_time, m.type,
       min(m.value) AS value, count(*) AS raw_rows
FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
GROUP BY ALL
