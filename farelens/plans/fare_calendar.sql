-- Expected fare per top route and departure date, 2025-12-01 to 2026-02-28 every 3 days, booked 2025-11-15 (reference SQL for fare_calendar).
WITH dates AS (
    SELECT CAST(d AS DATE) AS departure_date
    FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-02-28', INTERVAL 3 DAY) t(d)
), grid AS (
    SELECT r.route_origin, r.route_dest, d.departure_date,
           CAST(quarter(d.departure_date) AS BIGINT) AS departure_quarter,
           CAST(d.departure_date - DATE '2025-11-15' AS BIGINT) AS lead_days
    FROM top_routes r, dates d
)
SELECT g.route_origin, g.route_dest, g.departure_date, g.departure_quarter, b.median_fare_usd, g.lead_days,
       CASE WHEN g.lead_days >= 0 AND b.median_fare_usd IS NOT NULL THEN
           CAST(round(b.median_fare_usd * CAST(1 + 0.02 * greatest(0, 30 - g.lead_days) AS DECIMAL(10,2))
                      * CASE WHEN isodow(g.departure_date) IN (5, 6) THEN 1.15 ELSE 1.00 END, 2) AS DECIMAL(18,2))
       END AS expected_fare_usd
FROM grid g
LEFT JOIN route_baselines_exact b
  ON g.route_origin = b.route_origin AND g.route_dest = b.route_dest AND g.departure_quarter = b.quarter_bucket
