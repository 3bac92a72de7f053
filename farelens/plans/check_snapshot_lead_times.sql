-- Quotes whose lead time is missing, past or inconsistent (reference SQL for check_snapshot_lead_times).
SELECT * FROM (
    SELECT snapshot_id, polled_at, departure_date, days_to_departure,
           CAST(departure_date - CAST(timezone('UTC', polled_at) AS DATE) AS BIGINT) AS expected_days,
           CASE WHEN departure_date IS NULL OR days_to_departure IS NULL THEN 'missing'
                WHEN departure_date - CAST(timezone('UTC', polled_at) AS DATE) < 0 THEN 'departed'
                WHEN days_to_departure <> departure_date - CAST(timezone('UTC', polled_at) AS DATE) THEN 'mismatch'
           END AS problem
    FROM stage_snapshots
) WHERE problem IS NOT NULL
