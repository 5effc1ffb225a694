-- Uses: parsed_records
SELECT
    date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS record_count,
    count(DISTINCT subject_id) AS subject_count,
    count(*) FILTER (record_type IS NULL) AS untyped_count,
    count(*) FILTER (start_time IS NULL) AS bad_start_count,
    count(*) FILTER (epoch_us(received_at) > epoch_us(start_time + INTERVAL 72 HOUR)) AS late_count
FROM parsed_records
GROUP BY ALL
