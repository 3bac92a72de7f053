-- Quarter median against the route's mean quarterly median (reference SQL for route_seasonality).
WITH b AS (SELECT * FROM route_baselines_exact WHERE quarter_bucket IS NOT NULL)
SELECT route_origin, route_dest, quarter_bucket, median_fare_usd,
       CAST(avg(median_fare_usd) OVER w AS DOUBLE) AS route_mean_median_usd,
       CAST(median_fare_usd AS DOUBLE) / CAST(avg(median_fare_usd) OVER w AS DOUBLE) AS seasonality_index,
       count(*) OVER w AS quarters_present
FROM b WINDOW w AS (PARTITION BY route_origin, route_dest)
