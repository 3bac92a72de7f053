-- Annual median fare per route with change on the prior year (reference SQL for route_fare_trend).
WITH y AS (
    SELECT route_origin, route_dest, year, count(*) AS records, CAST(sum(passengers) AS BIGINT) AS passengers,
           quantile_disc(fare_usd, 0.5) AS median_fare_usd
    FROM stage_fares WHERE year IS NOT NULL GROUP BY ALL
)
SELECT a.route_origin, a.route_dest, a.year, a.records, a.passengers, a.median_fare_usd,
       CAST(a.median_fare_usd AS DOUBLE) / CAST(p.median_fare_usd AS DOUBLE) AS change_vs_prior_year
FROM y a LEFT JOIN y p
  ON a.route_origin = p.route_origin AND a.route_dest = p.route_dest AND a.year - 1 = p.year
