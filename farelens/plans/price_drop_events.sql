-- One event per deal quote (reference SQL for price_drop_events).
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, price_usd, baseline_median_usd, deal_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY deal_score DESC, polled_at, price_usd, route_origin,
                                 route_dest, carrier NULLS FIRST, baseline_median_usd) AS rn
    FROM deal_scores WHERE is_deal
) WHERE rn = 1
