-- Price spread and direction changes per watched itinerary (reference SQL for quote_volatility).
WITH polls AS (
    SELECT least(origin, dest) AS route_origin, greatest(origin, dest) AS route_dest, carrier, cabin_class,
           departure_date, polled_at, min(try_cast(price_usd AS DECIMAL(18,9))) AS price
    FROM watchlist_snapshots
    WHERE price_usd > 0 AND price_usd < 1e9 AND NOT isnan(price_usd) AND origin != dest
    GROUP BY ALL
), moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date
                                       ORDER BY polled_at) AS move
    FROM polls
), ups AS (
    SELECT route_origin, route_dest, carrier, cabin_class, departure_date,
           count(*) AS polls, min(price) AS low, max(price) AS high,
           coalesce(list(move > 0 ORDER BY polled_at) FILTER (move != 0), []) AS up
    FROM moves GROUP BY ALL
)
SELECT route_origin, route_dest, carrier, cabin_class, departure_date, polls,
       low AS min_price_usd, high AS max_price_usd, high - low AS spread_usd,
       len(list_filter(range(2, len(up) + 1), lambda i: up[i] != up[i - 1])) AS direction_changes
FROM ups
