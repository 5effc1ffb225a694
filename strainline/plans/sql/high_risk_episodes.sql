-- Uses: scored_dates
WITH high AS (
    SELECT
        *,
        local_date - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY local_date) AS INT)
            AS run
    FROM scored_dates
    WHERE risk_score >= 6
), episodes AS (
    SELECT
        subject_id,
        min(local_date) AS first_date,
        max(local_date) AS last_date,
        CAST(count(*) AS INT) AS day_count,
        max(risk_score) AS peak_score
    FROM high
    GROUP BY subject_id, run
)
SELECT
    episodes.*,
    low.local_date AS recovery_date,
    CAST(low.local_date - last_date AS INT) AS recovery_days
FROM episodes
ASOF LEFT JOIN (SELECT * FROM scored_dates WHERE risk_score <= 2) low
    ON low.subject_id = episodes.subject_id AND low.local_date > episodes.last_date
