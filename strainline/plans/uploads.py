"""Queries on uploaded XML exports and check-in sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.jobs import daily, end_to_end, ingest
from strainline.plans.inputs import as_files, create_output_folder, stage_upload_folders
from strainline.sources.csv_tables import read_combined_csv, read_daily_csv
from strainline.sources.exports import validate_exports, rejected_exports
from strainline.sources.warehouse import table_path


def xml_export_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the records of all well-formed exports, keeping their fields as strings."""
    exports_path = as_files(spark, warehouse, "export_files")
    return ingest.land_exports(spark, exports_path, create_output_folder(spark))


def xml_bad_input(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the archived exports rejected as missing or malformed, with the reason."""
    uploads = ingest.list_export_uploads(spark, table_path(warehouse, "export_files"))
    return rejected_exports(validate_exports(uploads))


def export_inspection(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each export's parse status and record counts for the daily metric types."""
    inspection_df = ingest.inspect_exports(
        spark, as_files(spark, warehouse, "export_files")
    )
    return inspection_df.drop("received_at", "reason")


def export_to_daily_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute daily metrics from each subject's latest well-formed export."""
    exports_path = as_files(spark, warehouse, "export_files")
    write_result = daily.daily_from_exports(
        spark, exports_path, create_output_folder(spark)
    )
    return read_daily_csv(spark, write_result.path)


def export_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Diff each export against the subject's previous one: records added, removed and unchanged."""
    archive_path = table_path(warehouse, "export_files")
    return ingest.compare_exports(spark, archive_path, create_output_folder(spark))


def checkin_csv_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest typed rows from every check-in sheet that has the required columns."""
    sheets_path = as_files(spark, warehouse, "checkin_files")
    return ingest.land_sheets(spark, sheets_path, create_output_folder(spark)).drop(
        "line_no", "extras"
    )


def checkin_file_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sheet's validation status, missing columns and number of suspect rows."""
    sheets_path = as_files(spark, warehouse, "checkin_files")
    return ingest.validate_sheets(spark, sheets_path, create_output_folder(spark))


def files_to_combined_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the combined table from uploaded files, with each row's lineage, notes and body weight."""
    exports_path, sheets_path = stage_upload_folders(spark, warehouse)
    result = end_to_end.combine_uploads(
        spark, exports_path, sheets_path, create_output_folder(spark)
    )
    combined_df = read_combined_csv(spark, result.combined.path)
    weight_from_extras = F.get_json_object("extras", "$.weight_kg").alias("weight_kg")
    return combined_df.select(
        *schemas.DAY_KEY,
        *("export_id", "file_id", "line_no"),
        *schemas.METRICS,
        *schemas.CHECKIN_ANSWERS,
        "notes",
        "weight_kg" if "weight_kg" in combined_df.columns else weight_from_extras,
        *schemas.ROLLING_FEATURES,
    )
