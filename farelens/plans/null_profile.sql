-- Nulls and NaNs per column of both raw tables (reference SQL for null_profile).
WITH f AS (SELECT * FROM fares_historical), s AS (SELECT * FROM price_snapshots)
SELECT 'fares_historical' AS table_name, c AS column_name, CAST((SELECT count(*) FROM f) AS BIGINT) AS rows,
       CAST(n AS BIGINT) AS nulls, CAST(x AS BIGINT) AS nans
FROM (VALUES
    ('year', (SELECT count(*) FROM f WHERE year IS NULL), 0),
    ('quarter', (SELECT count(*) FROM f WHERE quarter IS NULL), 0),
    ('origin', (SELECT count(*) FROM f WHERE origin IS NULL), 0),
    ('dest', (SELECT count(*) FROM f WHERE dest IS NULL), 0),
    ('airline_id', (SELECT count(*) FROM f WHERE airline_id IS NULL), 0),
    ('carrier', (SELECT count(*) FROM f WHERE carrier IS NULL), 0),
    ('mkt_fare_usd', (SELECT count(*) FROM f WHERE mkt_fare_usd IS NULL), (SELECT count(*) FROM f WHERE isnan(mkt_fare_usd))),
    ('passengers', (SELECT count(*) FROM f WHERE passengers IS NULL), 0),
    ('distance_miles', (SELECT count(*) FROM f WHERE distance_miles IS NULL), 0),
    ('loaded_at', (SELECT count(*) FROM f WHERE loaded_at IS NULL), 0)
) t(c, n, x)
UNION ALL
SELECT 'price_snapshots', c, CAST((SELECT count(*) FROM s) AS BIGINT), CAST(n AS BIGINT), CAST(x AS BIGINT)
FROM (VALUES
    ('snapshot_id', (SELECT count(*) FROM s WHERE snapshot_id IS NULL), 0),
    ('polled_at', (SELECT count(*) FROM s WHERE polled_at IS NULL), 0),
    ('origin', (SELECT count(*) FROM s WHERE origin IS NULL), 0),
    ('dest', (SELECT count(*) FROM s WHERE dest IS NULL), 0),
    ('carrier', (SELECT count(*) FROM s WHERE carrier IS NULL), 0),
    ('cabin_class', (SELECT count(*) FROM s WHERE cabin_class IS NULL), 0),
    ('price_usd', (SELECT count(*) FROM s WHERE price_usd IS NULL), (SELECT count(*) FROM s WHERE isnan(price_usd))),
    ('seats_remaining', (SELECT count(*) FROM s WHERE seats_remaining IS NULL), 0),
    ('departure_date', (SELECT count(*) FROM s WHERE departure_date IS NULL), 0),
    ('days_to_departure', (SELECT count(*) FROM s WHERE days_to_departure IS NULL), 0)
) t(c, n, x)
