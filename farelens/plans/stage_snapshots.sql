-- Valid quotes on direction-free routes (reference SQL for stage_snapshots).
SELECT snapshot_id, polled_at,
       least(origin, dest) AS route_origin,
       greatest(origin, dest) AS route_dest,
       carrier, cabin_class,
       CAST(price_usd AS DECIMAL(18,9)) AS price_usd,
       seats_remaining, departure_date, days_to_departure
FROM price_snapshots
WHERE price_usd > 0 AND price_usd < 1000000000 AND NOT isnan(price_usd)
  AND origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
