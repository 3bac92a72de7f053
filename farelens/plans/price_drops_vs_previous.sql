-- Quotes at least 10% cheaper than the itinerary's previous quote (reference SQL for price_drops_vs_previous).
SELECT * FROM (
    SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, departure_date,
           prev_price_usd, price_usd,
           CAST(round((prev_price_usd - price_usd) / prev_price_usd, 9) AS DECIMAL(29,9)) AS drop_share
    FROM price_history WHERE prev_price_usd IS NOT NULL
) WHERE drop_share >= 0.10
