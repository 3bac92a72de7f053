-- The nine declared not-null and unique assertions (reference SQL for run_checks).
WITH c AS (
    SELECT 'stg_fares_historical' AS model, 'fare_id' AS column_name, 'not_null' AS "check",
           (SELECT count(*) FROM stage_fares WHERE fare_id IS NULL) AS failures
    UNION ALL SELECT 'stg_fares_historical', 'fare_id', 'unique',
           (SELECT count(*) FROM (SELECT fare_id FROM stage_fares WHERE fare_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_price_snapshots', 'snapshot_id', 'not_null',
           (SELECT count(*) FROM stage_snapshots WHERE snapshot_id IS NULL)
    UNION ALL SELECT 'stg_price_snapshots', 'snapshot_id', 'unique',
           (SELECT count(*) FROM (SELECT snapshot_id FROM stage_snapshots WHERE snapshot_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'int_route_baselines', 'baseline_id', 'not_null',
           (SELECT count(*) FROM route_baselines_exact WHERE baseline_id IS NULL)
    UNION ALL SELECT 'int_route_baselines', 'baseline_id', 'unique',
           (SELECT count(*) FROM (SELECT baseline_id FROM route_baselines_exact WHERE baseline_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'mart_deal_scores', 'snapshot_id', 'not_null',
           (SELECT count(*) FROM deal_scores WHERE snapshot_id IS NULL)
    UNION ALL SELECT 'mart_deal_scores', 'snapshot_id', 'unique',
           (SELECT count(*) FROM (SELECT snapshot_id FROM deal_scores WHERE snapshot_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'mart_deal_scores', 'deal_score', 'not_null',
           (SELECT count(*) FROM deal_scores WHERE deal_score IS NULL)
)
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
