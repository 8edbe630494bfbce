-- Wide half-hourly meter slots by wall-clock label, smallest value per channel, gas in kWh.
WITH labelled AS (
    SELECT m.site_id, m.type, m.value, timezone(s.source_tz, m.start_time) AS slot_label
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
)
SELECT site_id, slot_label AS start_time, CAST(slot_label AS DATE) AS date,
       min(value) FILTER (WHERE type = 'electric_import') AS electric_import,
       min(value) FILTER (WHERE type = 'electric_export') AS electric_export,
       min(value) FILTER (WHERE type = 'gas') * (1.02264e0 * 39.1e0 / 3.6e0) AS gas
FROM labelled
WHERE type IN ('electric_import', 'electric_export', 'gas')
GROUP BY site_id, slot_label
