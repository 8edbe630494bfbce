-- Per site: months compared, total shortfall and the month with the largest absolute shortfall.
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
), review AS (
    SELECT a.site_id, a.month, a.value - b.value_api AS shortfall
    FROM stated a JOIN measured b ON a.site_id = b.site_id AND a.month = b.month
    WHERE a.value IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY abs(shortfall) DESC, month) AS rn
    FROM review
)
SELECT site_id, count(*) AS months, sum(shortfall) AS total_shortfall,
       max(month) FILTER (WHERE rn = 1) AS worst_month,
       max(shortfall) FILTER (WHERE rn = 1) AS worst_shortfall
FROM ranked GROUP BY site_id
