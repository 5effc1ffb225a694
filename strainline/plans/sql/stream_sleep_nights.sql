-- Uses: sleep_nights
SELECT subject_id, sleep_start, sleep_end, segment_count, summed_hours FROM sleep_nights
