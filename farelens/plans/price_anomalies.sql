-- Quotes outside the 1.5 IQR fence of their baseline (reference SQL for price_anomalies).
WITH f AS (
    SELECT *, baseline_p25_usd - 1.5 * (baseline_p75_usd - baseline_p25_usd) AS lower_fence,
              baseline_p75_usd + 1.5 * (baseline_p75_usd - baseline_p25_usd) AS upper_fence
    FROM deal_scores WHERE baseline_p25_usd IS NOT NULL AND baseline_p75_usd IS NOT NULL
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_quarter, price_usd,
       CAST(lower_fence AS DECIMAL(20,9)) AS lower_fence, CAST(upper_fence AS DECIMAL(20,9)) AS upper_fence,
       CASE WHEN price_usd < lower_fence THEN 'low' ELSE 'high' END AS direction
FROM f WHERE price_usd < lower_fence OR price_usd > upper_fence
