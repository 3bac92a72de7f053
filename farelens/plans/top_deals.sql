-- The 20 best-scored quotes that have a baseline (reference SQL for top_deals).
SELECT CAST(row_number() OVER (ORDER BY deal_score DESC, snapshot_id, price_usd) AS BIGINT) AS position,
       snapshot_id, route_origin, route_dest, carrier, departure_date, days_to_departure,
       price_usd, baseline_median_usd, deal_score, is_deal
FROM deal_scores
WHERE baseline_median_usd IS NOT NULL
ORDER BY deal_score DESC, snapshot_id, price_usd
LIMIT 20
