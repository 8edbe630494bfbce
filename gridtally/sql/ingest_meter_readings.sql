-- Valid meter rows of known sites, once per distinct row, with wall-clock slot labels.
SELECT DISTINCT m.site_id, m.start_time, m.type, m.value, m.fetched_at,
       timezone(s.source_tz, m.start_time) AS slot_label,
       CAST(timezone(s.source_tz, m.start_time) AS DATE) AS date
FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
WHERE m.value IS NOT NULL AND m.value >= 0
  AND m.type IN ('electric_import', 'electric_export', 'gas')
  AND epoch_us(m.start_time) % 1800000000 = 0
