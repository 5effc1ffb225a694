-- Uses: examples
SELECT
    risk_level,
    count(*) AS row_count,
    CAST(row_number() OVER (ORDER BY row_count DESC, risk_level) AS INT) AS frequency_rank,
    sum(row_count) OVER () / (count(*) OVER () * row_count) AS class_weight
FROM examples
WHERE split_name = 'train'
GROUP BY risk_level
