-- Raw meter totals per site, month and channel; repeats count, NULL counts as 0.
SELECT m.site_id,
       CAST(date_trunc('month', CAST(timezone(s.source_tz, m.start_time) AS DATE)) AS DATE) AS month,
       m.type, coalesce(sum(m.value), 0.0) AS total, count(*) AS rows
FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
GROUP BY ALL
