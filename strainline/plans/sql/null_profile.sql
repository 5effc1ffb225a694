-- Uses: combined_dataset
SELECT column_name, replace(lower(profile.kind), 'integer', 'int') AS data_type, profile.row_count,
    profile.null_count
FROM (
    UNPIVOT (
        SELECT {
            'kind': typeof(any_value(COLUMNS(*))),
            'row_count': count(*),
            'null_count': count(*) - count(COLUMNS(*))
        }
        FROM combined_dataset
    ) ON COLUMNS(*) INTO NAME column_name VALUE profile
)
