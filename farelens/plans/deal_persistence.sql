-- Later polls that held each watched deal's price (reference SQL for deal_persistence).
WITH quotes AS (
    SELECT snapshot_id, polled_at, least(origin, dest) AS route_origin, greatest(origin, dest) AS route_dest,
           carrier, cabin_class, departure_date, try_cast(price_usd AS DECIMAL(18,9)) AS price_usd
    FROM watchlist_snapshots
    WHERE price_usd > 0 AND price_usd < 1e9 AND NOT isnan(price_usd) AND origin != dest
), polls AS (
    SELECT (route_origin, route_dest, carrier, cabin_class, departure_date) AS itinerary, polled_at, min(price_usd) AS price
    FROM quotes GROUP BY ALL
), deals AS (
    SELECT row_number() OVER () AS n, q.*,
           CAST(round((b.median_fare_usd - price_usd) / b.median_fare_usd, 9) AS DECIMAL(29,9)) AS deal_score
    FROM quotes q JOIN route_baselines_exact b
      ON q.route_origin = b.route_origin AND q.route_dest = b.route_dest AND quarter(departure_date) = quarter_bucket
    WHERE round((b.median_fare_usd - price_usd) / b.median_fare_usd, 9) >= 0.15
), followed AS (
    SELECT d.*, p.polled_at AS later_at, min(p.polled_at) FILTER (p.price > d.price_usd) OVER (PARTITION BY n) AS rose_at
    FROM deals d LEFT JOIN polls p
      ON (d.route_origin, d.route_dest, d.carrier, d.cabin_class, d.departure_date) IS NOT DISTINCT FROM p.itinerary
     AND p.polled_at > d.polled_at
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date, price_usd, deal_score,
       count(later_at) AS later_polls,
       count(later_at) FILTER (rose_at IS NULL OR later_at < rose_at) AS held_polls, rose_at
FROM followed
GROUP BY n, snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date, price_usd, deal_score, rose_at
