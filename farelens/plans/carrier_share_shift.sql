-- Carrier passenger share per route and quarter against the quarter before (reference SQL for carrier_share_shift).
WITH c AS (
    SELECT route_origin, route_dest, year, quarter, year * 4 + quarter - 1 AS period, carrier,
           CAST(sum(passengers) AS BIGINT) AS passengers
    FROM stage_fares WHERE year IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
), s AS (
    SELECT *, CAST(passengers AS DOUBLE)
              / CAST(sum(passengers) OVER (PARTITION BY route_origin, route_dest, period) AS DOUBLE) AS share
    FROM c
)
SELECT a.route_origin, a.route_dest, a.year, a.quarter, a.carrier, a.passengers, a.share,
       p.share AS prev_share, a.share - p.share AS share_change
FROM s a LEFT JOIN s p
  ON a.route_origin = p.route_origin AND a.route_dest = p.route_dest
 AND a.carrier IS NOT DISTINCT FROM p.carrier AND a.period = p.period + 1
