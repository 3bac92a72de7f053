-- Exact rank quartiles and volume per route and quarter (reference SQL for route_baselines_exact).
WITH fares AS (
    SELECT year, quarter,
           least(origin, dest) AS route_origin,
           greatest(origin, dest) AS route_dest,
           CAST(mkt_fare_usd AS DECIMAL(18,9)) AS fare_usd,
           passengers
    FROM fares_historical
    WHERE mkt_fare_usd > 0 AND mkt_fare_usd < 1000000000 AND NOT isnan(mkt_fare_usd)
      AND passengers > 0 AND origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
)
SELECT md5(concat_ws('-', route_origin, route_dest,
           coalesce(CAST(quarter AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS baseline_id,
       route_origin, route_dest, quarter AS quarter_bucket,
       quantile_disc(fare_usd, 0.25) AS p25_fare_usd,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       quantile_disc(fare_usd, 0.75) AS p75_fare_usd,
       count(*) AS sample_size,
       CAST(sum(passengers) AS BIGINT) AS total_passengers,
       min(year) AS earliest_year,
       max(year) AS latest_year
FROM fares
GROUP BY route_origin, route_dest, quarter
