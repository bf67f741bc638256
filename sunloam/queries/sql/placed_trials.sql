SELECT DISTINCT trial_id, crop_id, score,
    date_trunc('month', observed_at)::TIMESTAMP AS time,
    floor((round(lat * 10000) + 500) / 1000) / 10 AS lat,
    floor((round(lon * 10000) + 500) / 1000) / 10 AS lon
FROM crop_trials
