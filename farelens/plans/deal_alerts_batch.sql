-- One alert per snapshot from the whole event queue (reference SQL for deal_alerts_batch).
SELECT snapshot_id, event_id, polled_at, route_origin, route_dest, carrier, price_usd, baseline_median_usd,
       deal_score, published_at, deliveries, detections
FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY published_at, event_id) AS rn,
           count(*) OVER (PARTITION BY snapshot_id) AS deliveries,
           count(DISTINCT event_id) OVER (PARTITION BY snapshot_id) AS detections
    FROM deal_events
) WHERE rn = 1
