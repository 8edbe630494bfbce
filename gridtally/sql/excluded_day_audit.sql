-- Excluded-day entries with repeat counts, site validity and meter presence.
WITH meter_days AS (
    SELECT DISTINCT m.site_id, CAST(timezone(s.source_tz, m.start_time) AS DATE) AS date
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
), entries AS (
    SELECT site_id, date, count(*) AS entries FROM excluded_days GROUP BY ALL
)
SELECT e.site_id, e.date, e.entries,
       e.site_id IS NULL OR e.site_id IN (SELECT site_id FROM sites) AS known_site,
       CASE WHEN e.site_id IS NULL
            THEN EXISTS (SELECT 1 FROM meter_days d WHERE d.date = e.date)
            ELSE EXISTS (SELECT 1 FROM meter_days d WHERE d.date = e.date AND d.site_id = e.site_id)
       END AS has_meter_data
FROM entries e
