"""Tests that row I/O for a single-subject, single-day micro-batch stays low on large tables."""

import pytest
from pyspark.sql import DataFrame

from strainline import schemas
from strainline.session import unless_configured
from strainline.sources.tables import write_table
from strainline.sources.warehouse import load
from strainline.streaming.landing import RecordDeduplicationJob, IngestQualityJob
from strainline.streaming.risk import LatestPredictionsJob, RiskAlertsJob
from strainline.streaming.sessions import InactivityMonitorJob
from tests.measuring import measure_row_io

SUBJECTS, DAYS = 2000, 40
STORED_ROWS = SUBJECTS * DAYS


def generate_cohort_df(
    spark, start: int, end: int, schema: schemas.Schema
) -> DataFrame:
    """Generate time-ordered synthetic rows for a schema, one per subject every fourth day."""
    date_expr = f"date_add(DATE '2024-01-01', int(id DIV {SUBJECTS}) * 4)"
    column_exprs = {
        "subject_id": f"id % {SUBJECTS}",
        "checkin_id": "id",
        "record_type": f"'{schemas.HRV_TYPE}'",
        **dict.fromkeys(("local_date", "received_at", "entered_at"), date_expr),
        **dict.fromkeys(
            ("start_date", "end_date"), f"{date_expr} || ' 08:00:00 +0000'"
        ),
    }
    cast_exprs = (
        f"CAST({column_exprs.get(name, 5)} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    )
    return spark.range(start, end, numPartitions=1).selectExpr(*cast_exprs)


@pytest.mark.parametrize(
    ("kind", "inputs"),
    [
        (RecordDeduplicationJob, [schemas.RECORDS_SCHEMA]),
        (IngestQualityJob, [schemas.RECORDS_SCHEMA]),
        (InactivityMonitorJob, [schemas.RECORDS_SCHEMA]),
        (RiskAlertsJob, [schemas.RECORDS_SCHEMA, schemas.CHECKINS_SCHEMA]),
        (LatestPredictionsJob, [schemas.CHECKINS_SCHEMA]),
    ],
)
def test_small_batch_on_large_table_has_bounded_row_io(
    spark, hostile, inbox, output, kind, inputs
):
    static_dfs = []
    if kind is LatestPredictionsJob:
        with unless_configured(
            spark, {"spark.sql.files.maxRecordsPerFile": str(SUBJECTS)}
        ):
            daily_df = write_table(
                generate_cohort_df(spark, 0, STORED_ROWS + 1, schemas.DAILY_SCHEMA),
                f"{output}/days",
            )
        static_dfs = [daily_df, load(spark, hostile, "saved_models")]
    job = kind(spark, output, *static_dfs)

    def process_batch(version: int, start: int, end: int) -> None:
        job.absorb(
            job.prepare(
                *(generate_cohort_df(spark, start, end, schema) for schema in inputs)
            ),
            version,
        )

    with unless_configured(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        process_batch(0, 0, STORED_ROWS)
        row_io = measure_row_io(
            spark, lambda: process_batch(1, STORED_ROWS, STORED_ROWS + 1), inbox
        )
    assert 0 < row_io[0] < STORED_ROWS / 10 and 0 < row_io[1] < 100


def test_first_record_batch_is_read_once(spark, inbox, output):
    job = RecordDeduplicationJob(spark, output)
    records_df = write_table(
        generate_cohort_df(spark, 0, SUBJECTS, schemas.RECORDS_SCHEMA),
        f"{output}/arrived",
    )
    row_io = measure_row_io(
        spark, lambda: job.absorb(job.prepare(records_df), 0), inbox
    )
    assert row_io == (SUBJECTS, SUBJECTS)
