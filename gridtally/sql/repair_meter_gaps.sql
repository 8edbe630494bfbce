-- Wide meter slots with gaps of up to 150 minutes between known values filled by a straight line.
WITH labelled AS (
    SELECT m.site_id, m.type, m.value, timezone(s.source_tz, m.start_time) AS start_time
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
), known AS (
    SELECT site_id, start_time,
           min(value) FILTER (WHERE type = 'electric_import') AS electric_import,
           min(value) FILTER (WHERE type = 'electric_export') AS electric_export,
           min(value) FILTER (WHERE type = 'gas') * (1.02264e0 * 39.1e0 / 3.6e0) AS gas
    FROM labelled WHERE type IN ('electric_import', 'electric_export', 'gas')
    GROUP BY ALL
), labels AS (
    SELECT d.site_id, d.day + to_minutes(CAST(30 * n AS INTEGER)) AS start_time, s.source_tz
    FROM (SELECT DISTINCT site_id, date_trunc('day', start_time)::TIMESTAMP AS day FROM known) d
    JOIN sites s ON s.site_id = d.site_id, range(48) r(n)
), slots AS (
    SELECT * FROM known
    UNION ALL BY NAME
    SELECT site_id, start_time FROM labels l
    WHERE timezone(source_tz, timezone(source_tz, start_time)) = start_time
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.site_id = l.site_id AND k.start_time = l.start_time)
), channels AS (
    SELECT site_id, start_time, unnest(['electric_import', 'electric_export', 'gas']) AS channel,
           unnest([electric_import, electric_export, gas]) AS value
    FROM slots
), around AS (
    SELECT *,
           last_value(value IGNORE NULLS) OVER before AS v0, last_value(seen IGNORE NULLS) OVER before AS t0,
           first_value(value IGNORE NULLS) OVER after AS v1, first_value(seen IGNORE NULLS) OVER after AS t1
    FROM (SELECT *, CASE WHEN value IS NOT NULL THEN start_time END AS seen FROM channels)
    WINDOW before AS (PARTITION BY site_id, channel ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           after AS (PARTITION BY site_id, channel ORDER BY start_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), repaired AS (
    SELECT site_id, start_time, channel, value,
           CASE WHEN value IS NULL AND epoch(t1) - epoch(t0) <= 9000
                THEN v0 + (v1 - v0) * ((epoch(start_time) - epoch(t0)) / (epoch(t1) - epoch(t0))) END AS estimate
    FROM around
)
SELECT site_id, start_time, CAST(start_time AS DATE) AS date,
       max(coalesce(value, estimate)) FILTER (WHERE channel = 'electric_import') AS electric_import,
       max(coalesce(value, estimate)) FILTER (WHERE channel = 'electric_export') AS electric_export,
       max(coalesce(value, estimate)) FILTER (WHERE channel = 'gas') AS gas,
       bool_or(estimate IS NOT NULL) FILTER (WHERE channel = 'electric_import') AS import_estimated,
       bool_or(estimate IS NOT NULL) FILTER (WHERE channel = 'electric_export') AS export_estimated,
       bool_or(estimate IS NOT NULL) FILTER (WHERE channel = 'gas') AS gas_estimated
FROM repaired
GROUP BY site_id, start_time
