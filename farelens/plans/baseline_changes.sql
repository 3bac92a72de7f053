-- Per rebuild: baselines added, changed, unchanged and removed (reference SQL for baseline_changes).
WITH caps AS (
    SELECT DISTINCT ON (baseline_id, captured_at) baseline_id, captured_at,
           (p25_fare_usd, median_fare_usd, p75_fare_usd, sample_size, total_passengers,
            earliest_year, latest_year) AS vals
    FROM baseline_versions ORDER BY baseline_id, captured_at, version_id
), rebuilds AS (
    SELECT captured_at, row_number() OVER (ORDER BY captured_at) AS idx
    FROM (SELECT DISTINCT captured_at FROM caps)
), numbered AS (
    SELECT c.baseline_id, r.idx, c.vals FROM caps c JOIN rebuilds r USING (captured_at)
), per AS (
    SELECT r.captured_at, r.idx,
           (SELECT count(*) FROM numbered n WHERE n.idx = r.idx) AS baselines,
           (SELECT count(*) FROM numbered n WHERE n.idx = r.idx AND NOT EXISTS
               (SELECT 1 FROM numbered p WHERE p.idx = r.idx - 1 AND p.baseline_id = n.baseline_id)) AS added,
           (SELECT count(*) FROM numbered n JOIN numbered p ON p.baseline_id = n.baseline_id AND p.idx = r.idx - 1
             WHERE n.idx = r.idx AND n.vals IS DISTINCT FROM p.vals) AS changed,
           (SELECT count(*) FROM numbered n JOIN numbered p ON p.baseline_id = n.baseline_id AND p.idx = r.idx - 1
             WHERE n.idx = r.idx AND n.vals IS NOT DISTINCT FROM p.vals) AS unchanged,
           (SELECT count(*) FROM numbered p WHERE p.idx = r.idx - 1 AND NOT EXISTS
               (SELECT 1 FROM numbered n WHERE n.idx = r.idx AND p.baseline_id = n.baseline_id)) AS removed
    FROM rebuilds r
)
SELECT captured_at, CAST(baselines AS BIGINT) AS baselines, CAST(added AS BIGINT) AS added,
       CAST(changed AS BIGINT) AS changed, CAST(unchanged AS BIGINT) AS unchanged,
       CAST(removed AS BIGINT) AS removed
FROM per
