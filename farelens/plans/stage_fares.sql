-- Valid fares on direction-free routes with the hashed fare id (reference SQL for stage_fares).
-- Each route's fares of a quarter and carrier are gathered into one ordered list; a fare's place in it is its number.
SELECT md5(concat(coalesce(year::VARCHAR, missing), '-', coalesce(quarter::VARCHAR, missing), '-',
                  route[1], '-', route[2], '-', coalesce(carrier, missing), '-', place)) AS fare_id,
       year, quarter, route[1] AS route_origin, route[2] AS route_dest,
       fare.airline_id, carrier, fare.usd AS fare_usd, fare.passengers, fare.distance_miles, fare.loaded_at
FROM (
    SELECT year, quarter, route, carrier, '_dbt_utils_surrogate_key_null_' AS missing,
           unnest(fares) AS fare, generate_subscripts(fares, 1) AS place
    FROM (
        SELECT year, quarter, list_sort([origin, dest]) AS route, carrier,
               list({'usd': try_cast(mkt_fare_usd AS DECIMAL(18,9)), 'passengers': passengers, 'distance_miles': distance_miles,
                     'airline_id': airline_id, 'loaded_at': loaded_at}
                    ORDER BY try_cast(mkt_fare_usd AS DECIMAL(18,9)), passengers, distance_miles NULLS FIRST,
                             airline_id NULLS FIRST, loaded_at NULLS FIRST) AS fares
        FROM fares_historical
        WHERE origin != dest AND passengers > 0 AND mkt_fare_usd > 0 AND mkt_fare_usd < 1e9 AND NOT isnan(mkt_fare_usd)
        GROUP BY ALL
    )
)
