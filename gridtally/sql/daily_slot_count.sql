-- De-duplicated slot labels per site-day, in total and with a value per channel.
WITH labelled AS (
    SELECT m.site_id, m.type, m.value, timezone(s.source_tz, m.start_time) AS slot_label
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
    WHERE m.type IN ('electric_import', 'electric_export', 'gas')
), slots AS (
    SELECT site_id, slot_label,
           min(value) FILTER (WHERE type = 'electric_import') AS imp,
           min(value) FILTER (WHERE type = 'electric_export') AS exp,
           min(value) FILTER (WHERE type = 'gas') AS gas
    FROM labelled GROUP BY ALL
)
SELECT site_id, CAST(slot_label AS DATE) AS date, CAST(count(*) AS INTEGER) AS slots,
       CAST(count(imp) AS INTEGER) AS import_slots, CAST(count(exp) AS INTEGER) AS export_slots,
       CAST(count(gas) AS INTEGER) AS gas_slots
FROM slots GROUP BY ALL
