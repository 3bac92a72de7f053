-- Each quote with the previous price of its itinerary (reference SQL for price_history).
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
       CAST(row_number() OVER w AS BIGINT) AS seq, price_usd,
       lag(price_usd) OVER w AS prev_price_usd,
       price_usd - lag(price_usd) OVER w AS price_change
FROM stage_snapshots
WINDOW w AS (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
             ORDER BY polled_at, snapshot_id, price_usd)
