-- Arrival delay of raw meter rows per site and month of the slot label.
WITH rows AS (
    SELECT m.site_id,
           CAST(date_trunc('month', CAST(timezone(s.source_tz, m.start_time) AS DATE)) AS DATE) AS month,
           (epoch_us(m.fetched_at) - epoch_us(m.start_time)) / 3.6e9 AS delay_hours
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
)
SELECT site_id, month, count(*) AS rows, count(*) FILTER (WHERE delay_hours > 72) AS late_rows,
       max(delay_hours) AS max_delay_hours
FROM rows GROUP BY ALL
