-- Snapshot table after inserting conformed quotes with unseen ids (reference SQL for merge_quotes_into_snapshots).
SELECT snapshot_id, polled_at, origin, dest, carrier, cabin_class, price_usd, seats_remaining,
       departure_date, days_to_departure
FROM price_snapshots
UNION ALL
SELECT snapshot_id, polled_at, origin, dest, carrier, cabin_class, price_usd, seats_remaining,
       departure_date, days_to_departure
FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY observation_id) AS rn
    FROM conform_quotes c
    WHERE snapshot_id IS NOT NULL
      AND snapshot_id NOT IN (SELECT snapshot_id FROM price_snapshots WHERE snapshot_id IS NOT NULL)
) WHERE rn = 1
