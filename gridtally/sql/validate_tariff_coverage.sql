-- Days from 2020-01-01 to 2026-12-31 on which a region has no entry for a label.
WITH regions AS (SELECT DISTINCT region_code FROM tariff_changes),
labels AS (SELECT unnest(['electricity import', 'electricity export', 'gas']) AS label),
days AS (SELECT CAST(d AS DATE) AS date
         FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT r.region_code, l.label, d.date
FROM regions r, labels l, days d
WHERE NOT EXISTS (SELECT 1 FROM tariff_changes t
                  WHERE t.region_code = r.region_code AND t.label = l.label
                    AND t.effective_date <= d.date)
