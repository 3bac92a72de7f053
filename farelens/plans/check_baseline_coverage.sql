-- Route-quarters on only one side of staged fares and baselines (reference SQL for check_baseline_coverage).
WITH f AS (SELECT route_origin, route_dest, quarter, count(*) AS n FROM stage_fares GROUP BY ALL),
b AS (SELECT route_origin, route_dest, quarter_bucket AS quarter FROM route_baselines_exact)
SELECT coalesce(f.route_origin, b.route_origin) AS route_origin,
       coalesce(f.route_dest, b.route_dest) AS route_dest,
       CASE WHEN f.route_origin IS NULL THEN b.quarter ELSE f.quarter END AS quarter,
       CASE WHEN f.route_origin IS NULL THEN 'baseline_only' ELSE 'fares_only' END AS side,
       CAST(coalesce(f.n, 0) AS BIGINT) AS staged_records
FROM f FULL OUTER JOIN b
  ON f.route_origin = b.route_origin AND f.route_dest = b.route_dest AND f.quarter IS NOT DISTINCT FROM b.quarter
WHERE f.route_origin IS NULL OR b.route_origin IS NULL
