-- Repeated fare records per quarter (reference SQL for reloaded_fare_duplicates).
WITH d AS (
    SELECT year, quarter, count(*) AS n FROM (
        SELECT DISTINCT year, quarter, origin, dest, airline_id, carrier, mkt_fare_usd, passengers, distance_miles
        FROM fares_historical) GROUP BY ALL
)
SELECT f.year, f.quarter, count(*) AS rows, count(DISTINCT f.loaded_at) AS loads,
       any_value(d.n) AS distinct_records, count(*) - any_value(d.n) AS duplicate_rows
FROM fares_historical f JOIN d ON f.year IS NOT DISTINCT FROM d.year AND f.quarter IS NOT DISTINCT FROM d.quarter
GROUP BY f.year, f.quarter
