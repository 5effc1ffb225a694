-- Uses: combined_dataset
WITH inputs AS (
    UNPIVOT combined_dataset ON COLUMNS(* EXCLUDE (subject_id, local_date, checkin_id))
    INTO NAME input_column VALUE amount
), fired AS (
    SELECT
        rule_set,
        checkin_id,
        sum(points) AS total_points,
        string_agg(rule_name, ',' ORDER BY rule_name) AS rule_names
    FROM inputs
    JOIN risk_rules USING (input_column)
    WHERE isfinite(threshold) AND CASE comparison
        WHEN '<' THEN amount < threshold - 1e-9
        WHEN '<=' THEN amount <= threshold + 1e-9
        WHEN '>' THEN amount > threshold + 1e-9
        WHEN '>=' THEN amount >= threshold - 1e-9
    END
    GROUP BY ALL
)
SELECT
    rule_set,
    subject_id,
    local_date,
    checkin_id,
    CAST(coalesce(total_points, 0) AS BIGINT) AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 5 THEN 'medium' ELSE 'high' END
        AS risk_level,
    coalesce(rule_names, '') AS fired_rules
FROM (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM risk_rules)) AS rule_set
    FROM combined_dataset
)
LEFT JOIN fired USING (rule_set, checkin_id)
