-- Baselines from years before 2024 scoring later fares, per route (reference SQL for backtest_deals).
WITH train AS (SELECT * FROM stage_fares WHERE year < 2024),
test AS (SELECT * FROM stage_fares WHERE year >= 2024),
b AS (
    SELECT route_origin, route_dest, quarter, quantile_disc(fare_usd, 0.5) AS median
    FROM train GROUP BY ALL
), s AS (
    SELECT t.route_origin, t.route_dest,
           round((b.median - t.fare_usd) / nullif(b.median, 0), 9) AS score
    FROM test t LEFT JOIN b ON t.route_origin = b.route_origin AND t.route_dest = b.route_dest
                          AND t.quarter = b.quarter
)
SELECT route_origin, route_dest, count(*) AS tested, count(score) AS scored,
       count(*) FILTER (WHERE score >= 0.15) AS deals,
       CAST(count(*) FILTER (WHERE score >= 0.15) AS DOUBLE) / nullif(count(score), 0) AS deal_rate
FROM s GROUP BY ALL
