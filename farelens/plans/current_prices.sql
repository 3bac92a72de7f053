-- Latest quote per itinerary (reference SQL for current_prices).
SELECT route_origin, route_dest, carrier, cabin_class, departure_date, snapshot_id, polled_at, price_usd,
       seats_remaining, quotes, min_price_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
                                 ORDER BY polled_at DESC, snapshot_id DESC, price_usd DESC,
                                          seats_remaining IS NOT NULL DESC, seats_remaining DESC) AS rn,
           count(*) OVER (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date) AS quotes,
           min(price_usd) OVER (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date) AS min_price_usd
    FROM stage_snapshots
) WHERE rn = 1
