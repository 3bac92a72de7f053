-- The 10 busiest baselines with more than 100 fares (reference SQL for top_baselines).
SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC, route_origin NULLS FIRST,
            route_dest NULLS FIRST, quarter_bucket NULLS FIRST) AS BIGINT) AS position,
       route_origin, route_dest, quarter_bucket, median_fare_usd, p25_fare_usd, p75_fare_usd,
       sample_size, total_passengers
FROM route_baselines_exact
WHERE sample_size > 100
ORDER BY total_passengers DESC, route_origin NULLS FIRST, route_dest NULLS FIRST, quarter_bucket NULLS FIRST
LIMIT 10
