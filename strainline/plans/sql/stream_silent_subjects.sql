SELECT
    subject_id,
    received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY subject_id ORDER BY received_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)) / 3600e6
        AS silent_hours
FROM (SELECT DISTINCT subject_id, received_at FROM wearable_records)
QUALIFY silent_hours > 72
