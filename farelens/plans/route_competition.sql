-- Carriers, share concentration and leading carrier per route and quarter (reference SQL for route_competition).
WITH c AS (
    SELECT route_origin, route_dest, quarter, carrier, sum(passengers) AS p
    FROM stage_fares GROUP BY ALL
), s AS (
    SELECT *, CAST(p AS DOUBLE) / CAST(sum(p) OVER (PARTITION BY route_origin, route_dest, quarter) AS DOUBLE) AS share
    FROM c
), r AS (
    SELECT route_origin, route_dest, quarter, count(*) AS carriers,
           sum(pow(CAST(p AS DOUBLE), 2)) / pow(CAST(sum(p) AS DOUBLE), 2) AS concentration
    FROM s GROUP BY ALL
), t AS (
    SELECT route_origin, route_dest, quarter, carrier AS top_carrier, share AS top_share
    FROM (SELECT *, row_number() OVER (PARTITION BY route_origin, route_dest, quarter
                                       ORDER BY share DESC, carrier NULLS FIRST) AS rn FROM s)
    WHERE rn = 1
)
SELECT r.route_origin, r.route_dest, r.quarter AS quarter_bucket, r.carriers, r.concentration,
       t.top_carrier, t.top_share, b.median_fare_usd
FROM r
JOIN t ON r.route_origin = t.route_origin AND r.route_dest = t.route_dest
      AND r.quarter IS NOT DISTINCT FROM t.quarter
LEFT JOIN route_baselines_exact b
  ON r.route_origin = b.route_origin AND r.route_dest = b.route_dest
 AND r.quarter IS NOT DISTINCT FROM b.quarter_bucket
