-- Exact baselines at each monthly load cutoff from 2025-03-01 to 2026-03-01 (reference SQL for baselines_as_of_loads).
WITH cuts AS (
    SELECT timezone('UTC', c) AS cutoff
    FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) t(c)
), f AS (
    SELECT c.cutoff, s.* FROM stage_fares s JOIN cuts c ON s.loaded_at <= c.cutoff
)
SELECT cutoff,
       md5(concat_ws('-', route_origin, route_dest,
           coalesce(CAST(quarter AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS baseline_id,
       route_origin, route_dest, quarter AS quarter_bucket,
       quantile_disc(fare_usd, 0.25) AS p25_fare_usd,
       quantile_disc(fare_usd, 0.5) AS median_fare_usd,
       quantile_disc(fare_usd, 0.75) AS p75_fare_usd,
       count(*) AS sample_size, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       min(year) AS earliest_year, max(year) AS latest_year
FROM f GROUP BY cutoff, route_origin, route_dest, quarter
