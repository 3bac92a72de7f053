-- Best-scored quote per route and departure quarter (reference SQL for best_deal_per_route).
WITH s AS (SELECT * FROM deal_scores WHERE deal_score IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY route_origin, route_dest, departure_quarter
                                 ORDER BY deal_score DESC, snapshot_id, price_usd, polled_at,
                                          carrier NULLS FIRST, departure_date NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY route_origin, route_dest, departure_quarter) AS quotes,
           count(*) FILTER (WHERE is_deal) OVER (PARTITION BY route_origin, route_dest, departure_quarter) AS deals
    FROM s
)
SELECT route_origin, route_dest, departure_quarter, snapshot_id, carrier, departure_date, price_usd,
       deal_score, quotes, deals
FROM r WHERE rn = 1
