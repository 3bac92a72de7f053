-- Median price per route and lead bucket, ranked cheapest first (reference SQL for best_time_to_book).
WITH b AS (
    SELECT route_origin, route_dest, price_usd,
           CASE WHEN days_to_departure <= 6 THEN '0-6' WHEN days_to_departure <= 13 THEN '7-13'
                WHEN days_to_departure <= 29 THEN '14-29' WHEN days_to_departure <= 59 THEN '30-59'
                ELSE '60+' END AS lead_bucket
    FROM stage_snapshots WHERE days_to_departure >= 0
), m AS (
    SELECT route_origin, route_dest, lead_bucket, count(*) AS quotes,
           quantile_disc(price_usd, 0.5) AS median_price_usd
    FROM b GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY route_origin, route_dest ORDER BY median_price_usd) AS BIGINT) AS price_rank
FROM m
