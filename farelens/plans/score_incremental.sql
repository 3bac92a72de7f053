-- Each quote scored against the baseline version in force at its poll (reference SQL for score_incremental).
WITH caps AS (
    SELECT DISTINCT ON (baseline_id, captured_at) *
    FROM baseline_versions ORDER BY baseline_id, captured_at, version_id
), q AS (
    SELECT *, CAST(quarter(departure_date) AS BIGINT) AS departure_quarter FROM stage_snapshots
), m AS (
    SELECT q.*, v.captured_at AS baseline_captured_at,
           CAST(v.median_fare_usd AS DECIMAL(18,9)) AS baseline_median_usd,
           CAST(v.p25_fare_usd AS DECIMAL(18,9)) AS baseline_p25_usd,
           CAST(v.p75_fare_usd AS DECIMAL(18,9)) AS baseline_p75_usd,
           v.sample_size AS baseline_sample_size,
           row_number() OVER (PARTITION BY q.rowid_ ORDER BY v.captured_at DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM q) q
    LEFT JOIN caps v ON q.route_origin = v.route_origin AND q.route_dest = v.route_dest
                    AND q.departure_quarter = v.quarter_bucket AND v.captured_at <= q.polled_at
)
SELECT snapshot_id, polled_at, route_origin, route_dest, carrier, cabin_class, price_usd, departure_quarter,
       baseline_captured_at, baseline_median_usd, baseline_p25_usd, baseline_p75_usd, baseline_sample_size,
       CAST(round((baseline_median_usd - price_usd) / nullif(baseline_median_usd, 0), 9) AS DECIMAL(29,9)) AS deal_score,
       round((baseline_median_usd - price_usd) / nullif(baseline_median_usd, 0), 9) >= 0.15 AS is_deal
FROM m WHERE rn = 1
