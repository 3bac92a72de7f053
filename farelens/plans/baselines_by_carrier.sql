-- Exact baselines per route, quarter and carrier (reference SQL for baselines_by_carrier).
SELECT route_origin, route_dest, quarter AS quarter_bucket, carrier,
       quantile_disc(fare_usd, 0.25) AS p25_fare_usd,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       quantile_disc(fare_usd, 0.75) AS p75_fare_usd,
       count(*) AS sample_size, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       min(year) AS earliest_year, max(year) AS latest_year
FROM stage_fares GROUP BY route_origin, route_dest, quarter, carrier
