-- Latest stated monthly export against summed raw meter export, per site and month.
WITH stated AS (
    SELECT site_id, month, value FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, month
                                     ORDER BY issued_at DESC, statement_id DESC) AS rn
        FROM export_statements) WHERE rn = 1
), measured AS (
    SELECT m.site_id,
           CAST(date_trunc('month', CAST(timezone(s.source_tz, m.start_time) AS DATE)) AS DATE) AS month,
           coalesce(sum(m.value), 0.0) AS value_api
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
    WHERE m.type = 'electric_export' GROUP BY ALL
)
SELECT coalesce(a.site_id, b.site_id) AS site_id, coalesce(a.month, b.month) AS month,
       a.value, b.value_api, a.value - b.value_api AS value_api_shortfall
FROM stated a FULL OUTER JOIN measured b ON a.site_id = b.site_id AND a.month = b.month
