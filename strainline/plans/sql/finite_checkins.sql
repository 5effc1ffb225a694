-- The check-ins, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(fatigue), fatigue, NULL) AS fatigue,
    if(isfinite(soreness), soreness, NULL) AS soreness,
    if(isfinite(readiness), readiness, NULL) AS readiness,
    if(isfinite(intensity), intensity, NULL) AS intensity
)
FROM checkins
