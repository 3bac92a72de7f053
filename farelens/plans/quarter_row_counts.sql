-- Raw fare rows per year, quarter and load batch (reference SQL for quarter_row_counts).
SELECT year, quarter, loaded_at, count(*) AS rows, CAST(sum(passengers) AS BIGINT) AS passengers,
       count(*) OVER (PARTITION BY year, quarter) AS loads_in_quarter
FROM fares_historical GROUP BY year, quarter, loaded_at
