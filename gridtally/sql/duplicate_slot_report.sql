-- Slots delivered more than once for one channel.
SELECT m.site_id, timezone(s.source_tz, m.start_time) AS start_time, m.type,
       count(*) AS rows, count(DISTINCT m.value) AS distinct_values,
       min(m.value) AS min_value, max(m.value) AS max_value
FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
GROUP BY ALL
HAVING count(*) > 1
