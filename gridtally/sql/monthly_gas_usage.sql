-- Monthly de-duplicated gas per site in cubic metres and kWh.
WITH slots AS (
    SELECT m.site_id, timezone(s.source_tz, m.start_time) AS slot_label, min(m.value) AS value
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
    WHERE m.type = 'gas'
    GROUP BY ALL
)
SELECT site_id, CAST(date_trunc('month', CAST(slot_label AS DATE)) AS DATE) AS month,
       count(value) AS slots, sum(value) AS gas_m3,
       sum(value) * (1.02264e0 * 39.1e0 / 3.6e0) AS gas_kwh
FROM slots GROUP BY ALL
