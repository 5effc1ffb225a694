-- The labelled rows with the split that each belongs to.
-- Uses: training_dataset, chronological_split
SELECT training_dataset.*, split_name
FROM training_dataset
JOIN chronological_split USING (checkin_id)
