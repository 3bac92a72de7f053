-- Exact baselines per route, year and quarter with change on the prior year (reference SQL for baselines_by_year).
WITH y AS (
    SELECT route_origin, route_dest, year, quarter,
           quantile_disc(fare_usd, 0.25) AS p25_fare_usd,
           quantile_disc(fare_usd, 0.5) AS median_fare_usd,
           quantile_disc(fare_usd, 0.75) AS p75_fare_usd,
           count(*) AS sample_size, CAST(sum(passengers) AS BIGINT) AS total_passengers
    FROM stage_fares GROUP BY route_origin, route_dest, year, quarter
)
SELECT a.*, CAST(a.median_fare_usd AS DOUBLE) / CAST(p.median_fare_usd AS DOUBLE) AS change_vs_prior_year
FROM y a LEFT JOIN y p
  ON a.route_origin = p.route_origin AND a.route_dest = p.route_dest
 AND a.quarter = p.quarter AND a.year - 1 = p.year
