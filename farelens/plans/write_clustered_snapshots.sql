-- Staged quotes with their UTC poll day (reference SQL for write_clustered_snapshots).
SELECT *, CAST(timezone('UTC', polled_at) AS DATE) AS polled_date FROM stage_snapshots
