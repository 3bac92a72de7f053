-- Snapshot ids on more than one valid quote (reference SQL for duplicate_snapshot_ids).
WITH d AS (SELECT DISTINCT * FROM stage_snapshots)
SELECT snapshot_id,
       (SELECT count(*) FROM stage_snapshots s WHERE s.snapshot_id = d.snapshot_id) AS copies,
       count(*) AS distinct_rows, count(DISTINCT cabin_class) AS cabins,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM d GROUP BY snapshot_id
HAVING (SELECT count(*) FROM stage_snapshots s WHERE s.snapshot_id = d.snapshot_id) > 1
