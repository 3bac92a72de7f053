-- Expected fare from baseline, booking window and weekday per scored quote (reference SQL for expected_fares).
WITH x AS (
    SELECT *, CAST(departure_date - CAST(timezone('UTC', polled_at) AS DATE) AS BIGINT) AS lead_days
    FROM deal_scores
), f AS (
    SELECT *,
           CASE WHEN lead_days >= 0 AND baseline_median_usd IS NOT NULL
                THEN CAST(1 + 0.02 * greatest(0, 30 - lead_days) AS DECIMAL(10,2)) END AS window_factor,
           CASE WHEN lead_days >= 0 AND baseline_median_usd IS NOT NULL
                THEN CAST(CASE WHEN isodow(departure_date) IN (5, 6) THEN 1.15 ELSE 1.00 END AS DECIMAL(10,2)) END AS weekend_factor
    FROM x
)
SELECT snapshot_id, route_origin, route_dest, carrier, departure_date, polled_at, price_usd,
       baseline_median_usd, lead_days, window_factor, weekend_factor,
       CAST(round(baseline_median_usd * window_factor * weekend_factor, 2) AS DECIMAL(18,2)) AS expected_fare_usd
FROM f
