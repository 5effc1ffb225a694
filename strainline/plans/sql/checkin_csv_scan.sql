-- Uses: finite_checkins
SELECT * FROM finite_checkins
