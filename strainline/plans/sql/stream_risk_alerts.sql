-- Uses: records_to_risk_days
SELECT subject_id, local_date, checkin_id, risk_score
FROM records_to_risk_days
WHERE risk_score >= 6
