-- Newest row of each raw source at 2026-10-01 UTC against 45-day and 12-hour limits (reference SQL for check_source_freshness).
WITH n AS (
    SELECT 'fares_historical' AS source, (SELECT max(loaded_at) FROM fares_historical) AS newest, 45 * 86400 AS lim
    UNION ALL
    SELECT 'price_snapshots', (SELECT max(polled_at) FROM price_snapshots), 12 * 3600
)
SELECT source, newest,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest)) / 1000000) AS BIGINT) AS age_seconds,
       coalesce(epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest) > CAST(lim AS BIGINT) * 1000000, true) AS stale
FROM n
