-- Alerts of the deal rule at several thresholds, and their timing (reference SQL for replay_deal_rule).
WITH quotes AS (
    SELECT (least(origin, dest), greatest(origin, dest), carrier, cabin_class, departure_date) AS itinerary, polled_at,
           least(origin, dest) AS o, greatest(origin, dest) AS d, quarter(departure_date) AS q,
           min(try_cast(price_usd AS DECIMAL(18,9))) AS price
    FROM watchlist_snapshots
    WHERE price_usd > 0 AND price_usd < 1e9 AND NOT isnan(price_usd) AND origin != dest
    GROUP BY ALL
), polls AS (
    SELECT itinerary, polled_at, price,
           CAST(round((median_fare_usd - price) / median_fare_usd, 9) AS DECIMAL(29,9)) AS score
    FROM quotes JOIN route_baselines_exact ON o = route_origin AND d = route_dest AND q = quarter_bucket
), rules AS (
    SELECT CAST(unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30]) AS DECIMAL(3,2)) AS threshold
), firsts AS (
    SELECT threshold, itinerary, min(polled_at) FILTER (score >= threshold) AS alerted_at, arg_max(score, polled_at) AS last
    FROM rules, polls GROUP BY threshold, itinerary
), outcomes AS (
    SELECT threshold, itinerary, alerted_at, any_value(last) AS last, arg_min(score, polled_at) AS score,
           max(score) AS best, arg_min(price, polled_at) = min(price) AS well_timed
    FROM firsts LEFT JOIN polls USING (itinerary)
    WHERE alerted_at IS NULL OR polled_at >= alerted_at GROUP BY threshold, itinerary, alerted_at
)
SELECT threshold, count(*) AS itineraries, count(alerted_at) AS alerts,
       count(*) FILTER (alerted_at IS NOT NULL AND well_timed) AS well_timed,
       CAST(avg(score - last) FILTER (alerted_at IS NOT NULL) AS DOUBLE) AS mean_gain,
       CAST(avg(best - score) FILTER (alerted_at IS NOT NULL) AS DOUBLE) AS mean_regret
FROM outcomes GROUP BY threshold
