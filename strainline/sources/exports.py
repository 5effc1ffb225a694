"""XML export parsing. Each file is accepted or rejected as a whole.

Spark's built-in XML source cannot guarantee this: it silently returns the leading records of a
truncated file. Instead, Spark distributes the files and each task reads them with a strict parser.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline import schemas
from strainline.sources.uploads import EXPORT_UPLOAD, parse_uploads

# The XML element for a record, and its attributes in ``schemas.RECORD_FIELDS`` order.
RECORD_ELEMENT = "Record"
RECORD_ATTRIBUTES = ("type", "value", "unit", "startDate", "endDate")

# File identifiers and validation result. The status is ok, missing, malformed or misnamed.
VALIDATION_COLUMNS = [*EXPORT_UPLOAD.identity, "status", "reason"]

_RECORD_DDL = schemas.to_ddl(dict.fromkeys(schemas.RECORD_FIELDS, "string"))
_CHUNK_SCHEMA = {
    "status": "string",
    "reason": "string",
    "records": f"array<struct<{_RECORD_DDL}>>",
}
_OK_STATUS = {"status": "ok"}
_CHUNK_BYTES = 256 * 2**10
_MAX_BUFFERED_CHUNKS = 32


def parse_exports(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one or more rows of ``VALIDATION_COLUMNS`` and a chunk of ``records``."""
    return _with_validation_status(
        parse_uploads(uploads, _parse_export_chunks, _CHUNK_SCHEMA)
    )


def validate_exports(uploads: DataFrame) -> DataFrame:
    """Return only each upload's ``VALIDATION_COLUMNS``, several times faster than reading its records."""
    return _with_validation_status(
        parse_uploads(uploads, _validate_export_file, _CHUNK_SCHEMA)
    ).select(*VALIDATION_COLUMNS)


def is_valid_export() -> Column:
    """Return a predicate matching rows from well-formed exports."""
    return F.col("status") == "ok"


def explode_export_records(exports: DataFrame) -> DataFrame:
    """Explode parsed exports into one row per record, keeping record fields as strings."""
    return exports.select("export_id", "subject_id", F.inline("records"))


def rejected_exports(exports: DataFrame) -> DataFrame:
    """Return one row per invalid export, with the rejection reason."""
    return exports.filter(~is_valid_export()).select(*VALIDATION_COLUMNS)


def count_export_records(exports: DataFrame) -> DataFrame:
    """Return each export's validation result and record counts, in total and per daily metric type."""
    counted_types = {
        "resting_hr_records": schemas.RESTING_HR_TYPE,
        "hrv_records": schemas.HRV_TYPE,
        "sleep_records": schemas.SLEEP_TYPE,
        "exercise_records": schemas.EXERCISE_TYPE,
    }
    record_type = F.col("record.record_type")
    return (
        exports.select(*VALIDATION_COLUMNS, F.explode_outer("records").alias("record"))
        .groupBy(*VALIDATION_COLUMNS)
        .agg(
            F.count("record").alias("record_count"),
            *(
                F.count_if(record_type == type_id).alias(name)
                for name, type_id in counted_types.items()
            ),
        )
    )


def _with_validation_status(parsed_df: DataFrame) -> DataFrame:
    status_cols = {
        "status": F.coalesce("status", F.lit("misnamed")),
        "reason": F.coalesce("reason", "misnamed"),
    }
    return parsed_df.withColumns(status_cols).drop("misnamed")


def _validate_export_file(file: BinaryIO | None) -> list[dict]:
    if file is None:
        return [{"status": "missing", "reason": "the file never arrived"}]
    parser = expat.ParserCreate("utf-8")
    file.seek(0)
    try:
        while data := file.read(_CHUNK_BYTES):
            parser.Parse(data)
        parser.Parse(b"", True)
    except expat.ExpatError as exc:
        return [{"status": "malformed", "reason": str(exc)}]
    return [_OK_STATUS]


def _parse_export_chunks(file: BinaryIO | None) -> Iterable[dict]:
    """Buffer a small file's records until EOF; validate a large file first, then stream it."""
    if file is None:
        return _validate_export_file(file)
    try:
        chunks = list(islice(_iter_record_chunks(file), _MAX_BUFFERED_CHUNKS))
    except expat.ExpatError:
        return _validate_export_file(file)
    if len(chunks) == _MAX_BUFFERED_CHUNKS:
        if (validation_result := _validate_export_file(file)) != [_OK_STATUS]:
            return validation_result
        file.seek(0)
        chunks = _iter_record_chunks(file)
    return ({**_OK_STATUS, "records": records} for records in chunks)


def _iter_record_chunks(file: BinaryIO) -> Iterator[list[tuple]]:
    def on_element(name: str, attributes: dict[str, str]) -> None:
        if name == RECORD_ELEMENT:
            records.append(tuple(map(attributes.get, RECORD_ATTRIBUTES)))

    parser = expat.ParserCreate("utf-8")
    parser.specified_attributes = True
    parser.StartElementHandler = on_element
    at_eof = False
    while not at_eof:
        records = []
        data = file.read(_CHUNK_BYTES)
        at_eof = len(data) < _CHUNK_BYTES
        parser.Parse(data, at_eof)
        yield records
