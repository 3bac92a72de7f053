-- Event queue health per UTC publish day (reference SQL for event_delivery_report).
WITH ev AS (SELECT DISTINCT event_id, snapshot_id, published_at FROM deal_events),
firsts AS (
    SELECT snapshot_id, min((published_at, event_id)) AS first FROM ev GROUP BY snapshot_id
), redet AS (
    SELECT CAST(timezone('UTC', ev.published_at) AS DATE) AS publish_date, count(*) AS redetections
    FROM ev JOIN firsts USING (snapshot_id)
    WHERE (ev.published_at, ev.event_id) <> firsts.first GROUP BY 1
), rows_ AS (
    SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date,
           count(*) AS events,
           count(*) - count(DISTINCT event_id) AS redelivered,
           count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(polled_at) > 86400000000) AS late,
           max(floor((epoch_us(published_at) - epoch_us(polled_at)) / 1000000)) AS max_lag_seconds
    FROM deal_events GROUP BY 1
)
SELECT r.publish_date, CAST(r.events AS BIGINT) AS events, CAST(r.redelivered AS BIGINT) AS redelivered,
       CAST(coalesce(d.redetections, 0) AS BIGINT) AS redetections, CAST(r.late AS BIGINT) AS late,
       CAST(r.max_lag_seconds AS BIGINT) AS max_lag_seconds
FROM rows_ r LEFT JOIN redet d USING (publish_date)
