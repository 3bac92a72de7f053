-- Each route's cheapest current offer and its daily lowest prices, as of the newest poll (reference SQL for route_search).
WITH latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
        ORDER BY polled_at DESC, snapshot_id DESC NULLS LAST, price_usd DESC) AS age
    FROM deal_scores
), offered AS (
    SELECT *, count(*) OVER (PARTITION BY route_origin, route_dest) AS offers, row_number() OVER (
        PARTITION BY route_origin, route_dest
        ORDER BY price_usd, departure_date, snapshot_id NULLS FIRST, carrier NULLS FIRST, cabin_class NULLS FIRST) AS place
    FROM latest
    WHERE age = 1 AND departure_date >= (SELECT CAST(max(polled_at) AT TIME ZONE 'UTC' AS DATE) FROM deal_scores)
), days AS (
    SELECT route_origin, route_dest, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS poll_date, min(price_usd) AS low_price_usd
    FROM deal_scores GROUP BY ALL
), history AS (
    SELECT route_origin, route_dest,
           list({'poll_date': poll_date, 'low_price_usd': low_price_usd} ORDER BY poll_date) AS price_history
    FROM days GROUP BY ALL
)
SELECT o.route_origin, o.route_dest, o.offers, o.snapshot_id, o.carrier, o.cabin_class, o.departure_date, o.price_usd,
       o.baseline_median_usd, o.deal_score, o.is_deal, h.price_history
FROM offered o JOIN history h USING (route_origin, route_dest)
WHERE o.place = 1
