-- Kept tariff entries (highest seq, then change_id) with [valid_from, valid_to) ranges.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY region_code, label, effective_date
                                     ORDER BY seq DESC, change_id DESC) AS rn
        FROM tariff_changes) WHERE rn = 1
)
SELECT region_code, label, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY region_code, label ORDER BY effective_date) AS valid_to,
       daily_charge, charge_per_kwh, change_id
FROM kept
