-- The 10 routes with most passengers over quarters with more than 100 fares (reference SQL for top_routes).
WITH kept AS (
    SELECT * FROM route_baselines_exact WHERE sample_size > 100
), routes AS (
    SELECT route_origin, route_dest,
           arg_min(median_fare_usd, coalesce(quarter_bucket, -1)) AS median_fare_usd,
           CAST(sum(total_passengers) AS BIGINT) AS total_passengers,
           count(*) AS quarters
    FROM kept GROUP BY route_origin, route_dest
)
SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC, route_origin, route_dest) AS BIGINT) AS position,
       route_origin, route_dest, median_fare_usd, total_passengers, quarters
FROM routes
ORDER BY total_passengers DESC, route_origin, route_dest
LIMIT 10
