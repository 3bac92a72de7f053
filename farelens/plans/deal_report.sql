-- Readable lines for the top deals (reference SQL for deal_report).
SELECT position,
       route_origin || '-' || route_dest AS route,
       coalesce(carrier, '') AS carrier,
       coalesce(strftime(departure_date, '%Y-%m-%d'), '') AS departs,
       coalesce(CAST(days_to_departure AS VARCHAR), '') AS days_out,
       '$' || CAST(CAST(round(price_usd, 0) AS DECIMAL(38,0)) AS VARCHAR) AS price,
       '$' || CAST(CAST(round(baseline_median_usd, 0) AS DECIMAL(38,0)) AS VARCHAR) AS baseline,
       CAST(CAST(round(deal_score * 100, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' AS score,
       CASE WHEN is_deal THEN '✓ DEAL' ELSE '' END AS deal
FROM top_deals
