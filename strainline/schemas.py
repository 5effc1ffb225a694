"""Record type constants and table schemas. Each schema maps column names to Spark types."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Record types that feed the daily metrics, exactly as the devices emit them.
RESTING_HR_TYPE = "HKQuantityTypeIdentifierRestingHeartRate"
HRV_TYPE = "HKQuantityTypeIdentifierHeartRateVariabilitySDNN"
SLEEP_TYPE = "HKCategoryTypeIdentifierSleepAnalysis"
EXERCISE_TYPE = "HKQuantityTypeIdentifierAppleExerciseTime"

# Sleep stages that count as asleep. The in-bed and awake stages are excluded.
ASLEEP_STAGES = (
    "HKCategoryValueSleepAnalysisAsleep",
    "HKCategoryValueSleepAnalysisAsleepCore",
    "HKCategoryValueSleepAnalysisAsleepDeep",
    "HKCategoryValueSleepAnalysisAsleepREM",
)

# Expected unit for each numeric record type. Units are audited, never converted.
EXPECTED_UNITS = {RESTING_HR_TYPE: "count/min", HRV_TYPE: "ms", EXERCISE_TYPE: "min"}
NUMERIC_TYPES = tuple(EXPECTED_UNITS)
DAILY_TYPES = (*NUMERIC_TYPES, SLEEP_TYPE)

# Ordered from least to most severe.
RISK_LEVELS = ("low", "medium", "high")

# Subject ID assigned to rows from a single-subject file that does not specify one.
DEFAULT_SUBJECT_ID = 0

DAY_KEY = ["subject_id", "local_date"]
RECORD_FIELDS = ("record_type", "value_text", "unit", "start_date", "end_date")
METRICS = ("resting_hr", "hrv", "sleep_hours", "workout_minutes")
ROLLING_FEATURES = (
    "resting_hr_7d_mean",
    "resting_hr_diff_from_7d_mean",
    "hrv_7d_mean",
    "hrv_diff_from_7d_mean",
    "sleep_3d_avg",
    "workout_load_3d_sum",
    "workout_load_7d_sum",
)

# Maps each classifier feature to the suffix of its weight and imputation columns in a model table.
MODEL_FEATURES = {
    "sleep_hours": "sleep",
    "hrv_diff_from_7d_mean": "hrv_diff",
    "resting_hr_diff_from_7d_mean": "resting_hr_diff",
    "workout_load_7d_sum": "load_7d",
    "fatigue": "fatigue",
    "soreness": "soreness",
}
WEIGHT_COLUMNS = tuple(f"w_{suffix}" for suffix in MODEL_FEATURES.values())
FILL_COLUMNS = tuple(f"fill_{suffix}" for suffix in MODEL_FEATURES.values())

# Self-reported daily check-in fields: three ratings, two workout flags and the workout intensity.
CHECKIN_ANSWERS = {
    "fatigue": "double",
    "soreness": "double",
    "readiness": "double",
    "bjj": "int",
    "lifting": "int",
    "intensity": "double",
}

DAY_KEY_SCHEMA = {"subject_id": "bigint", "local_date": "date"}
RECORDS_SCHEMA = {
    "subject_id": "bigint",
    **dict.fromkeys(RECORD_FIELDS, "string"),
    "received_at": "timestamp",
}
DAILY_SCHEMA = {**DAY_KEY_SCHEMA, **dict.fromkeys(METRICS, "double")}
EXPORT_DAILY_SCHEMA = {**DAY_KEY_SCHEMA, "export_id": "bigint", **DAILY_SCHEMA}
CHECKINS_SCHEMA = {
    "checkin_id": "bigint",
    **DAY_KEY_SCHEMA,
    **CHECKIN_ANSWERS,
    "entered_at": "timestamp",
}
MATCHED_SCHEMA = {
    **DAY_KEY_SCHEMA,
    "checkin_id": "bigint",
    **DAILY_SCHEMA,
    **CHECKIN_ANSWERS,
}
COMBINED_SCHEMA = {**MATCHED_SCHEMA, **dict.fromkeys(ROLLING_FEATURES, "double")}
RISK_SCHEMA = {"risk_score": "int", "risk_level": "string"}
EXPORT_FILES_SCHEMA = {
    "export_id": "bigint",
    "subject_id": "bigint",
    "received_at": "timestamp",
    "xml_text": "string",
}
CHECKIN_FILES_SCHEMA = {
    "file_id": "bigint",
    "subject_id": "bigint",
    "received_at": "timestamp",
    "csv_text": "string",
}
RISK_RULES_SCHEMA = {
    "rule_set": "string",
    "rule_name": "string",
    "input_column": "string",
    "comparison": "string",
    "threshold": "double",
    "points": "int",
}
MODEL_LEVEL_SCHEMA = {
    "risk_level": "string",
    **dict.fromkeys(("intercept", *WEIGHT_COLUMNS, *FILL_COLUMNS), "double"),
}
SAVED_MODELS_SCHEMA = {"model_name": "string", **MODEL_LEVEL_SCHEMA}
PERSONAL_MODELS_SCHEMA = {"subject_id": "bigint", **MODEL_LEVEL_SCHEMA}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and UDFs."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
