-- Route-quarters whose quotes found no baseline (reference SQL for score_coverage).
SELECT route_origin, route_dest, departure_quarter, count(*) AS unscored,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       EXISTS (SELECT 1 FROM route_baselines_exact b
               WHERE b.route_origin = s.route_origin AND b.route_dest = s.route_dest) AS has_history
FROM deal_scores s
WHERE baseline_median_usd IS NULL
GROUP BY route_origin, route_dest, departure_quarter
