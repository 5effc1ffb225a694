-- Uses: scored_dates
WITH moves AS (
    SELECT today.risk_level AS from_level, tomorrow.risk_level AS to_level, today.subject_id
    FROM scored_dates today
    JOIN scored_dates tomorrow
        ON tomorrow.subject_id = today.subject_id AND tomorrow.local_date = today.local_date + 1
), cells AS (
    SELECT from_level, unnest(['low', 'medium', 'high']) AS to_level
    FROM unnest(['low', 'medium', 'high']) levels(from_level)
)
SELECT
    from_level,
    to_level,
    count(subject_id) AS transition_count,
    transition_count / nullif(sum(transition_count) OVER (PARTITION BY from_level), 0)
        AS probability
FROM cells
LEFT JOIN moves USING (from_level, to_level)
GROUP BY from_level, to_level
