-- Deals over scored quotes per route (reference SQL for deal_frequency).
SELECT route_origin, route_dest, count(*) AS quotes, count(deal_score) AS scored,
       count(*) FILTER (WHERE is_deal) AS deals,
       CAST(count(*) FILTER (WHERE is_deal) AS DOUBLE) / nullif(count(deal_score), 0) AS deal_rate
FROM deal_scores GROUP BY route_origin, route_dest
