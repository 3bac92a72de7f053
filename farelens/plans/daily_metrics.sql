-- Polling, data quality and deals per UTC date (reference SQL for daily_metrics).
WITH dates AS (
    SELECT unnest(generate_series(min(epoch_us(polled_at) // 86400000000), max(epoch_us(polled_at) // 86400000000), 1)) AS d
    FROM price_snapshots
), raw AS (
    SELECT epoch_us(polled_at) // 86400000000 AS d, count(*) AS snapshots,
           count(DISTINCT epoch_us(polled_at) // 21600000000) AS polls
    FROM price_snapshots GROUP BY ALL
), valid AS (
    SELECT epoch_us(polled_at) // 86400000000 AS d, count(*) AS staged, count(deal_score) AS scored,
           count(*) FILTER (is_deal) AS deals, count(DISTINCT (route_origin, route_dest)) AS routes
    FROM deal_scores GROUP BY ALL
)
SELECT DATE '1970-01-01' + d::INTEGER AS metric_date, coalesce(polls, 0) AS polls, coalesce(snapshots, 0) AS snapshots,
       coalesce(snapshots, 0) - coalesce(staged, 0) AS rejected, coalesce(scored, 0) AS scored,
       coalesce(staged - scored, 0) AS unscored, coalesce(deals, 0) AS deals,
       deals::DOUBLE / nullif(scored, 0) AS deal_rate, coalesce(routes, 0) AS routes
FROM dates LEFT JOIN raw USING (d) LEFT JOIN valid USING (d)
