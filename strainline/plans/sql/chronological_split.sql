-- Uses: merge_checkins
SELECT
    subject_id,
    local_date,
    checkin_id,
    row_number() OVER (PARTITION BY subject_id ORDER BY local_date, checkin_id) AS row_no,
    count(*) OVER (PARTITION BY subject_id) AS subject_rows,
    if(row_no <= subject_rows * 4 // 5, 'train', 'test') AS split_name
FROM merge_checkins
