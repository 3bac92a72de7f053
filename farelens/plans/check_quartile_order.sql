-- Recorded baselines with null or unordered quartiles; built ones are exact here and always pass (reference SQL for check_quartile_order).
SELECT 'recorded' AS relation, CAST(version_id AS VARCHAR) AS row_ref, route_origin, route_dest, quarter_bucket,
       CASE WHEN p25_fare_usd IS NULL OR median_fare_usd IS NULL OR p75_fare_usd IS NULL THEN 'null_quartile'
            ELSE 'out_of_order' END AS problem
FROM baseline_versions
WHERE p25_fare_usd IS NULL OR median_fare_usd IS NULL OR p75_fare_usd IS NULL
   OR p25_fare_usd > median_fare_usd OR median_fare_usd > p75_fare_usd
