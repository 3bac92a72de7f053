-- Carrier median per route and quarter against the route median (reference SQL for carrier_pricing).
WITH c AS (
    SELECT route_origin, route_dest, quarter, carrier, count(*) AS records,
           CAST(sum(passengers) AS BIGINT) AS passengers,
           quantile_disc(fare_usd, 0.5) AS carrier_median_usd
    FROM stage_fares GROUP BY ALL
)
SELECT c.route_origin, c.route_dest, c.quarter, c.carrier, c.records, c.passengers, c.carrier_median_usd,
       b.median_fare_usd AS route_median_usd,
       CAST(c.carrier_median_usd AS DOUBLE) / CAST(b.median_fare_usd AS DOUBLE) AS price_ratio,
       CAST(c.passengers AS DOUBLE) / CAST(b.total_passengers AS DOUBLE) AS passenger_share
FROM c LEFT JOIN route_baselines_exact b
  ON c.route_origin = b.route_origin AND c.route_dest = b.route_dest
 AND c.quarter IS NOT DISTINCT FROM b.quarter_bucket
