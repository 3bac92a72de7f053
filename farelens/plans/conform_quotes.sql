-- Observed quotes in snapshot form, missing poll times set to 2026-10-01 UTC (reference SQL for conform_quotes).
WITH q AS (
    SELECT *, coalesce(polled_at, TIMESTAMPTZ '2026-10-01 00:00:00+00') AS polled
    FROM observed_quotes
)
SELECT observation_id,
       coalesce(snapshot_id,
                origin || '-' || dest || '-' || carrier || '-' || strftime(departure_date, '%Y-%m-%d') || '-'
                || strftime(timezone('UTC', polled), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00') AS snapshot_id,
       polled AS polled_at, origin, dest, carrier, coalesce(cabin_class, 'economy') AS cabin_class,
       price_usd, seats_remaining, departure_date,
       CAST(departure_date - CAST(timezone('UTC', polled) AS DATE) AS BIGINT) AS days_to_departure
FROM q
