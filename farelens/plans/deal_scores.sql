-- Every valid quote scored against the exact baseline of its departure quarter (reference SQL for deal_scores).
SELECT s.snapshot_id, s.polled_at, s.route_origin, s.route_dest, s.carrier, s.cabin_class,
       s.price_usd, s.seats_remaining, s.departure_date, s.days_to_departure,
       CAST(quarter(s.departure_date) AS BIGINT) AS departure_quarter,
       b.median_fare_usd AS baseline_median_usd,
       b.p25_fare_usd AS baseline_p25_usd,
       b.p75_fare_usd AS baseline_p75_usd,
       b.sample_size AS baseline_sample_size,
       CAST(round((b.median_fare_usd - s.price_usd) / nullif(b.median_fare_usd, 0), 9) AS DECIMAL(29,9)) AS deal_score,
       round((b.median_fare_usd - s.price_usd) / nullif(b.median_fare_usd, 0), 9) >= 0.15 AS is_deal
FROM stage_snapshots s
LEFT JOIN route_baselines_exact b
  ON s.route_origin = b.route_origin AND s.route_dest = b.route_dest
 AND quarter(s.departure_date) = b.quarter_bucket
