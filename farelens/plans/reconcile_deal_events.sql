-- Published events against the deals among scored quotes (reference SQL for reconcile_deal_events).
WITH ids AS (SELECT snapshot_id FROM price_drop_events UNION SELECT snapshot_id FROM deal_events)
SELECT snapshot_id,
       CASE WHEN count(d.event_id) = 0 THEN 'missing' WHEN any_value(e.price_usd) IS NULL THEN 'unexpected'
            WHEN bool_or(CAST(d.price_usd AS DECIMAL(18,9)) = e.price_usd) THEN 'matched' ELSE 'differs' END AS status,
       any_value(e.price_usd) AS expected_price_usd, count(DISTINCT d.event_id) AS events,
       min(d.published_at) AS first_published_at
FROM ids LEFT JOIN price_drop_events e USING (snapshot_id) LEFT JOIN deal_events d USING (snapshot_id)
GROUP BY snapshot_id
