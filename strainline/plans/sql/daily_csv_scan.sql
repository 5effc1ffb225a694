-- Uses: finite_days
SELECT * FROM finite_days
