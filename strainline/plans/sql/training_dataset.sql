-- Uses: fired_rules
SELECT * EXCLUDE (
    short_sleep, high_fatigue, high_soreness, raised_resting_hr, suppressed_hrv, high_load
)
FROM fired_rules
