-- Raw snapshots that staging drops, with the first rule broken (reference SQL for quarantine_snapshots).
SELECT * FROM (
    SELECT *, CASE
        WHEN price_usd IS NULL OR isnan(price_usd) OR price_usd <= 0 THEN 'price_invalid'
        WHEN price_usd >= 1000000000 THEN 'price_too_large'
        WHEN origin IS NULL THEN 'origin_null'
        WHEN dest IS NULL THEN 'dest_null'
        WHEN origin = dest THEN 'same_airport'
    END AS reason
    FROM price_snapshots
) WHERE reason IS NOT NULL
