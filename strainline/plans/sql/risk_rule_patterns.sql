-- Uses: fired_rules
SELECT *, row_count / sum(row_count) OVER (PARTITION BY risk_level) AS share_of_level
FROM (
    SELECT
        short_sleep, high_fatigue, high_soreness, raised_resting_hr, suppressed_hrv, high_load,
        risk_score, risk_level,
        count(*) AS row_count,
        count(DISTINCT subject_id) AS subject_count
    FROM fired_rules
    GROUP BY ALL
)
