SELECT * FROM wearable_records WHERE record_type = 'HKQuantityTypeIdentifierRestingHeartRate'
