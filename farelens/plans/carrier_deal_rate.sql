-- Deals over scored quotes per carrier and cabin (reference SQL for carrier_deal_rate).
SELECT carrier, cabin_class, count(*) AS quotes, count(deal_score) AS scored,
       count(*) FILTER (WHERE is_deal) AS deals,
       CAST(count(*) FILTER (WHERE is_deal) AS DOUBLE) / nullif(count(deal_score), 0) AS deal_rate,
       CAST(avg(deal_score) AS DOUBLE) AS mean_score
FROM deal_scores GROUP BY carrier, cabin_class
