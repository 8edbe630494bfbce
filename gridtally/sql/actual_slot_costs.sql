-- Actual money of every half-hour.
WITH valid AS (
    SELECT site_id, eToday, try_strptime(timeStr, '%Y-%m-%d %H:%M:%S') AS t
    FROM solar_readings
    WHERE regexp_full_match(timeStr, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), v AS (
    SELECT site_id, CAST(t AS DATE) AS date, hour(t) * 60 + minute(t) AS m, t, eToday
    FROM valid WHERE t IS NOT NULL AND eToday IS NOT NULL
), gdays AS (
    SELECT site_id, date, max(eToday) AS day_max FROM v GROUP BY ALL
), picked AS (
    SELECT site_id, date, m, eToday AS val FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, date, m
                                     ORDER BY t DESC, eToday DESC) AS rn FROM v)
    WHERE rn = 1 AND m > 0
), pts AS (
    SELECT site_id, date, m, val FROM picked
    UNION ALL SELECT site_id, date, 0, 0.0 FROM gdays
    UNION ALL SELECT site_id, date, 1440, day_max FROM gdays
), grid AS (
    SELECT d.site_id, d.date, CAST(r.b AS INTEGER) AS b FROM gdays d, range(0, 1441, 30) r(b)
), around AS (
    SELECT g.site_id, g.date, g.b,
           max(p.m) FILTER (WHERE p.m <= g.b) AS pm, arg_max(p.val, p.m) FILTER (WHERE p.m <= g.b) AS pv,
           min(p.m) FILTER (WHERE p.m >= g.b) AS nm, arg_min(p.val, p.m) FILTER (WHERE p.m >= g.b) AS nv
    FROM grid g JOIN pts p ON p.site_id = g.site_id AND p.date = g.date
    GROUP BY ALL
), counter AS (
    SELECT site_id, date, b,
           CASE WHEN pm = b THEN pv WHEN nm = b THEN nv
                ELSE pv + (nv - pv) * (b - pm) / (nm - pm) END AS c
    FROM around
), gen AS (
    SELECT site_id, date, CAST(date AS TIMESTAMP) + to_minutes(b) AS start_time,
           lead(c) OVER (PARTITION BY site_id, date ORDER BY b) - c AS electric_generation
    FROM counter
    QUALIFY b < 1440
), met AS (
    SELECT m.site_id, timezone(s.source_tz, m.start_time) AS start_time,
           CAST(timezone(s.source_tz, m.start_time) AS DATE) AS date,
           min(m.value) FILTER (WHERE m.type = 'electric_import') AS electric_import,
           min(m.value) FILTER (WHERE m.type = 'electric_export') AS electric_export,
           min(m.value) FILTER (WHERE m.type = 'gas') * (1.02264e0 * 39.1e0 / 3.6e0) AS gas
    FROM meter_readings m JOIN sites s ON s.site_id = m.site_id
    WHERE m.type IN ('electric_import', 'electric_export', 'gas')
    GROUP BY ALL
), merged AS (
    SELECT coalesce(g.site_id, x.site_id) AS site_id, coalesce(g.date, x.date) AS date,
           coalesce(g.start_time, x.start_time) AS start_time,
           x.electric_import, x.electric_export, x.gas, g.electric_generation
    FROM gen g FULL OUTER JOIN met x
      ON g.site_id = x.site_id AND g.date = x.date AND g.start_time = x.start_time
), zeroed AS (
    SELECT m.site_id, m.start_time, m.electric_import,
           CASE WHEN m.date < s.commissioned_on THEN 0.0 ELSE m.electric_export END AS electric_export,
           m.gas, m.date,
           CASE WHEN m.date < s.commissioned_on THEN 0.0 ELSE m.electric_generation END AS electric_generation,
           CAST(EXISTS (SELECT 1 FROM gdays d WHERE d.site_id = m.site_id AND d.date = m.date)
                AS INTEGER) AS is_generation_data_available
    FROM merged m LEFT JOIN sites s ON s.site_id = m.site_id
), quantities AS (
    SELECT site_id, start_time, electric_import, electric_export, gas, date, electric_generation,
           is_generation_data_available,
           electric_import + electric_generation - electric_export AS electric_consumption,
           CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(month(date) AS INTEGER) AS month_short, CAST(year(date) AS INTEGER) AS year
    FROM zeroed
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY region_code, label, effective_date
                                     ORDER BY seq DESC, change_id DESC) AS rn
        FROM tariff_changes) WHERE rn = 1
), t_imp AS (SELECT * FROM kept WHERE label = 'electricity import'),
t_exp AS (SELECT * FROM kept WHERE label = 'electricity export'),
t_gas AS (SELECT * FROM kept WHERE label = 'gas'),
qr AS (
    SELECT q.*, s.region_code FROM quantities q LEFT JOIN sites s ON s.site_id = q.site_id
), tariffed AS (
    SELECT qr.site_id, qr.start_time, qr.electric_import, qr.electric_export, qr.gas, qr.date,
           qr.electric_generation, qr.is_generation_data_available, qr.electric_consumption,
           qr.month, qr.month_short, qr.year,
           1.05e0 * g.daily_charge AS gas_daily_charge,
           1.05e0 * g.daily_charge / 48 AS gas_fixed_charge,
           1.05e0 * g.charge_per_kwh AS gas_charge_per_kwh,
           1.05e0 * i.daily_charge AS electric_import_daily_charge,
           1.05e0 * i.daily_charge / 48 AS electric_import_fixed_charge,
           1.05e0 * i.charge_per_kwh AS electric_import_charge_per_kwh,
           x.charge_per_kwh AS electric_export_credit_per_kwh,
           i.effective_date AS import_effective_date
    FROM qr
    ASOF LEFT JOIN t_imp i ON qr.region_code = i.region_code AND qr.date >= i.effective_date
    ASOF LEFT JOIN t_exp x ON qr.region_code = x.region_code AND qr.date >= x.effective_date
    ASOF LEFT JOIN t_gas g ON qr.region_code = g.region_code AND qr.date >= g.effective_date
)
SELECT site_id, start_time, date,
       gas_fixed_charge + gas * gas_charge_per_kwh AS value_gbp_gas,
       electric_import_fixed_charge + electric_import * electric_import_charge_per_kwh
           AS value_gbp_electric_import,
       electric_export * electric_export_credit_per_kwh AS value_gbp_electric_export,
       (electric_import_fixed_charge + electric_import * electric_import_charge_per_kwh)
           - electric_export * electric_export_credit_per_kwh AS value_gbp_electric_import_less_export
FROM tariffed
