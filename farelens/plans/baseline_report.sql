-- Readable lines for the top baselines (reference SQL for baseline_report).
SELECT position,
       route_origin || '-' || route_dest AS route,
       'Q' || CAST(quarter_bucket AS VARCHAR) AS quarter,
       '$' || CAST(CAST(round(median_fare_usd, 0) AS DECIMAL(38,0)) AS VARCHAR) AS median,
       '$' || CAST(CAST(round(p25_fare_usd, 0) AS DECIMAL(38,0)) AS VARCHAR) AS p25,
       '$' || CAST(CAST(round(p75_fare_usd, 0) AS DECIMAL(38,0)) AS VARCHAR) AS p75,
       format('{:,}', sample_size) AS samples,
       format('{:,}', total_passengers) AS passengers
FROM top_baselines
