-- Every raw record with its number, its two instants and the dates written in them.
WITH times AS (
    SELECT
        text,
        CAST(left(text, 10) AS DATE) AS written_date,
        make_timestamp(epoch_us(strptime(text, '%Y-%m-%d %H:%M:%S %z'))) AS instant
    FROM (
        SELECT start_date FROM wearable_records UNION SELECT end_date FROM wearable_records
    ) t(text)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d [+-]\d\d[0-5]\d')
      AND left(text, 4) > '0000'
      AND right(text, 4) <= '1800'
      AND try_strptime(text, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
)
SELECT
    r.*,
    CASE record_type
        WHEN 'HKQuantityTypeIdentifierRestingHeartRate' THEN 'resting_hr'
        WHEN 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN' THEN 'hrv'
        WHEN 'HKCategoryTypeIdentifierSleepAnalysis' THEN 'sleep'
        WHEN 'HKQuantityTypeIdentifierAppleExerciseTime' THEN 'exercise'
    END AS kind,
    coalesce(
        regexp_full_match(value_text, 'HKCategoryValueSleepAnalysisAsleep(Core|Deep|REM)?'), false
    ) AS is_asleep,
    CASE
        WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(TRY_CAST(value_text AS DOUBLE))
        THEN TRY_CAST(value_text AS DOUBLE)
    END AS reading,
    s.instant AS start_time,
    e.instant AS end_time,
    s.written_date AS start_day,
    e.written_date AS end_day
FROM wearable_records r
LEFT JOIN times s ON s.text = r.start_date
LEFT JOIN times e ON e.text = r.end_date
