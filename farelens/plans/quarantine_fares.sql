-- Raw fares that staging drops, with the first rule broken (reference SQL for quarantine_fares).
SELECT * FROM (
    SELECT *, CASE
        WHEN mkt_fare_usd IS NULL OR isnan(mkt_fare_usd) OR mkt_fare_usd <= 0 THEN 'fare_invalid'
        WHEN mkt_fare_usd >= 1000000000 THEN 'fare_too_large'
        WHEN passengers IS NULL OR passengers <= 0 THEN 'passengers_invalid'
        WHEN origin IS NULL THEN 'origin_null'
        WHEN dest IS NULL THEN 'dest_null'
        WHEN origin = dest THEN 'same_airport'
    END AS reason
    FROM fares_historical
) WHERE reason IS NOT NULL
