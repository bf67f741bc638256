WITH actions AS (
    SELECT last_day(valid_time)::TIMESTAMP AS time, lat, lon,
        CASE
            WHEN max(received_at) < '2025-10-01' THEN 'unchanged'
            WHEN min(received_at) >= '2025-10-01' THEN 'inserted'
            ELSE 'updated'
        END AS refresh_action
    FROM $land_readings
    GROUP BY ALL
)
SELECT * FROM $land_monthly_means JOIN actions USING (time, lat, lon)
