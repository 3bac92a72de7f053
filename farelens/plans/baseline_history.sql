-- Type 2 history of recorded baselines (reference SQL for baseline_history).
WITH caps AS (
    SELECT DISTINCT ON (baseline_id, captured_at) *
    FROM baseline_versions ORDER BY baseline_id, captured_at, version_id
), marked AS (
    SELECT *, lag((p25_fare_usd, median_fare_usd, p75_fare_usd, sample_size, total_passengers,
                   earliest_year, latest_year)) OVER (PARTITION BY baseline_id ORDER BY captured_at) AS prev,
              (p25_fare_usd, median_fare_usd, p75_fare_usd, sample_size, total_passengers,
               earliest_year, latest_year) AS cur,
              row_number() OVER (PARTITION BY baseline_id ORDER BY captured_at) AS rn
    FROM caps
), starts AS (
    SELECT * FROM marked WHERE rn = 1 OR cur IS DISTINCT FROM prev
)
SELECT baseline_id, route_origin, route_dest, quarter_bucket, p25_fare_usd, median_fare_usd, p75_fare_usd,
       sample_size, total_passengers, earliest_year, latest_year,
       captured_at AS valid_from,
       lead(captured_at) OVER (PARTITION BY baseline_id ORDER BY captured_at) AS valid_to,
       lead(captured_at) OVER (PARTITION BY baseline_id ORDER BY captured_at) IS NULL AS is_current
FROM starts
