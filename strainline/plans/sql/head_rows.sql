-- Uses: finite_days
SELECT *
FROM finite_days
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY local_date) <= 10
