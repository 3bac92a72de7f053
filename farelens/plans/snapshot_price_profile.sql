-- Price quartiles by route, cabin, weekday and lead bucket (reference SQL for snapshot_price_profile).
WITH b AS (
    SELECT route_origin, route_dest, cabin_class, CAST(isodow(departure_date) AS BIGINT) AS departure_weekday,
           CASE WHEN days_to_departure <= 6 THEN '0-6' WHEN days_to_departure <= 13 THEN '7-13'
                WHEN days_to_departure <= 29 THEN '14-29' WHEN days_to_departure <= 59 THEN '30-59'
                ELSE '60+' END AS lead_bucket,
           price_usd
    FROM stage_snapshots WHERE departure_date IS NOT NULL AND days_to_departure >= 0
)
SELECT route_origin, route_dest, cabin_class, departure_weekday, lead_bucket, count(*) AS quotes,
       quantile_disc(price_usd, 0.25) AS p25_price_usd,
       quantile_disc(price_usd, 0.5) AS median_price_usd,
       quantile_disc(price_usd, 0.75) AS p75_price_usd
FROM b GROUP BY ALL
