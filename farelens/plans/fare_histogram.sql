-- Fare counts per route and quarter in $50 bands (reference SQL for fare_histogram).
SELECT route_origin, route_dest, quarter AS quarter_bucket,
       CAST(floor(fare_usd / 50) * 50 AS BIGINT) AS band_low,
       CAST(floor(fare_usd / 50) * 50 AS BIGINT) + 50 AS band_high,
       count(*) AS records, CAST(sum(passengers) AS BIGINT) AS passengers
FROM stage_fares
GROUP BY ALL
