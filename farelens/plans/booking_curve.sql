-- Mean and median quoted price per route by days to departure (reference SQL for booking_curve).
SELECT route_origin, route_dest, days_to_departure, count(*) AS quotes,
       CAST(avg(price_usd) AS DOUBLE) AS mean_price_usd,
       quantile_disc(price_usd, 0.5) AS median_price_usd
FROM stage_snapshots
WHERE days_to_departure >= 0
GROUP BY route_origin, route_dest, days_to_departure
