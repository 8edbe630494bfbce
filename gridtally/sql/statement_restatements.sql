-- Statements restated for one site and month, first and last stated values.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, month ORDER BY issued_at, statement_id) AS f,
              row_number() OVER (PARTITION BY site_id, month
                                 ORDER BY issued_at DESC, statement_id DESC) AS l,
              count(*) OVER (PARTITION BY site_id, month) AS n
    FROM export_statements
)
SELECT site_id, month, max(n) AS statements,
       max(value) FILTER (WHERE f = 1) AS first_value,
       max(value) FILTER (WHERE l = 1) AS last_value,
       max(value) FILTER (WHERE l = 1) - max(value) FILTER (WHERE f = 1) AS change
FROM ranked WHERE n > 1 GROUP BY site_id, month
