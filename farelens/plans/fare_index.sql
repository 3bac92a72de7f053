-- Chained Fisher index of fares over markets sold in successive quarters (reference SQL for fare_index).
WITH RECURSIVE periods AS (
    SELECT year, quarter, row_number() OVER (ORDER BY year, quarter) AS n
    FROM (SELECT DISTINCT year, quarter FROM stage_fares WHERE year IS NOT NULL AND quarter IS NOT NULL)
), markets AS (
    SELECT n, (route_origin, route_dest, carrier) AS market, CAST(sum(passengers) AS DOUBLE) AS q,
           CAST(sum(fare_usd * passengers) AS DOUBLE) / sum(passengers) AS p
    FROM stage_fares JOIN periods USING (year, quarter) GROUP BY ALL
), ratios AS (
    SELECT b.n, count(*) AS matched,
           sqrt(sum(b.p * a.q) / sum(a.p * a.q) * sum(b.p * b.q) / sum(a.p * b.q)) AS ratio
    FROM markets a JOIN markets b ON a.market IS NOT DISTINCT FROM b.market AND b.n = a.n + 1 GROUP BY b.n
), chain AS (
    SELECT CAST(1 AS BIGINT) AS n, CAST(100 AS DOUBLE) AS level FROM periods WHERE n = 1
    UNION ALL
    SELECT chain.n + 1, level * coalesce(ratio, 1)
    FROM chain JOIN periods ON periods.n = chain.n + 1 LEFT JOIN ratios ON ratios.n = chain.n + 1
)
SELECT year, quarter, coalesce(matched, 0) AS matched_markets, ratio AS price_ratio, level AS fare_index
FROM periods JOIN chain USING (n) LEFT JOIN ratios USING (n)
