-- Zoned site-days where UTC slots and wall-clock labels differ or labels are not 48.
WITH labelled AS (
    SELECT m.site_id, m.start_time, timezone(s.source_tz, m.start_time) AS slot_label
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
    WHERE s.source_tz <> 'UTC'
)
SELECT site_id, CAST(slot_label AS DATE) AS date, count(DISTINCT start_time) AS utc_slots,
       count(DISTINCT slot_label) AS labels
FROM labelled GROUP BY ALL
HAVING count(DISTINCT start_time) <> count(DISTINCT slot_label)
    OR count(DISTINCT slot_label) <> 48
