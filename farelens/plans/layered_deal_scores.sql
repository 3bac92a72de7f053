-- Quotes against the finest baseline with over 100 fares (reference SQL for layered_deal_scores).
WITH carriers AS (
    SELECT route_origin AS o, route_dest AS d, quarter AS q, carrier AS c, quantile_disc(fare_usd, 0.5) AS median, count(*) AS n
    FROM stage_fares GROUP BY ALL HAVING count(*) > 100
), seasons AS (
    SELECT route_origin AS o, route_dest AS d, quarter AS q, quantile_disc(fare_usd, 0.5) AS median, count(*) AS n
    FROM stage_fares GROUP BY ALL HAVING count(*) > 100
), routes AS (
    SELECT route_origin AS o, route_dest AS d, quantile_disc(fare_usd, 0.5) AS median, count(*) AS n
    FROM stage_fares GROUP BY ALL
), found AS (
    SELECT s.*, CASE WHEN c.n > 0 THEN 'carrier' WHEN t.n > 0 THEN 'season' WHEN r.n > 0 THEN 'route' END AS baseline_level,
           coalesce(c.median, t.median, r.median) AS median, coalesce(c.n, t.n, r.n) AS n
    FROM stage_snapshots s
    LEFT JOIN carriers c ON c.o = route_origin AND c.d = route_dest AND c.q = quarter(departure_date) AND c.c = carrier
    LEFT JOIN seasons t ON t.o = route_origin AND t.d = route_dest AND t.q = quarter(departure_date)
    LEFT JOIN routes r ON r.o = route_origin AND r.d = route_dest
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date, price_usd,
       baseline_level, median AS baseline_median_usd, n AS baseline_sample_size,
       CAST(round((median - price_usd) / median, 9) AS DECIMAL(29,9)) AS deal_score,
       round((median - price_usd) / median, 9) >= 0.15 AS is_deal
FROM found
