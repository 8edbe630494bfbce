-- Meter slots (UTC instant) whose non-NULL value changed between downloads.
WITH ranked AS (
    SELECT site_id, start_time, type, value, fetched_at,
           row_number() OVER (PARTITION BY site_id, start_time, type
                              ORDER BY fetched_at, value) AS first_rank,
           row_number() OVER (PARTITION BY site_id, start_time, type
                              ORDER BY fetched_at DESC, value DESC) AS last_rank
    FROM meter_readings WHERE value IS NOT NULL
)
SELECT site_id, start_time, type, count(DISTINCT value) AS "values",
       max(value) FILTER (WHERE first_rank = 1) AS first_value,
       max(value) FILTER (WHERE last_rank = 1) AS last_value,
       max(fetched_at) FILTER (WHERE first_rank = 1) AS first_fetched,
       max(fetched_at) FILTER (WHERE last_rank = 1) AS last_fetched
FROM ranked GROUP BY ALL
HAVING count(DISTINCT value) > 1
