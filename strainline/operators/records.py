"""Filter, parse and validate raw wearable records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.numbers import parse_number
from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.times import parse_instant, seconds_between, written_date

# Outcomes for records that fail validation, as opposed to being irrelevant.
INVALID_OUTCOMES = ("no_type", "bad_time", "bad_length", "not_a_number")

_PREVIEW_ORDER = (
    "received_at",
    "start_date",
    "record_type",
    "end_date",
    "value_text",
    "unit",
)

# Subjects are hashed into this many buckets, so the cutoff table stays small enough to broadcast.
CUTOFF_SLOTS = 1 << 20


def is_type(*record_types: str) -> Column:
    """Check whether the record type exactly matches one of ``record_types``."""
    return F.col("record_type").isin(*record_types)


def is_asleep() -> Column:
    """Check whether the record is a sleep segment in a stage that counts as asleep."""
    return is_type(schemas.SLEEP_TYPE) & F.col("value_text").isin(
        *schemas.ASLEEP_STAGES
    )


def filter_record_types(records_df: DataFrame, *record_types: str) -> DataFrame:
    """Return records of the given types, leaving their fields as unparsed strings."""
    return records_df.filter(is_type(*record_types))


def parse_numeric_readings(records_df: DataFrame) -> DataFrame:
    """Parse heart rate, HRV and exercise records. Unparseable values become null."""
    start = F.col("start_date")
    parsed_cols = with_pushdown_barrier(
        reading=parse_number(F.col("value_text")),
        start_time=parse_instant(start),
        local_date=written_date(start),
    )
    return (
        filter_record_types(records_df, *schemas.NUMERIC_TYPES)
        .select("*", parsed_cols)
        .select(
            "subject_id",
            "record_type",
            "reading",
            "unit",
            "start_time",
            "end_date",
            "local_date",
        )
    )


def extract_sleep_segments(records_df: DataFrame) -> DataFrame:
    """Return asleep segments with a positive duration, each assigned to its local end date."""
    parsed_cols = with_pushdown_barrier(
        start_time=parse_instant(F.col("start_date")),
        end_time=parse_instant(F.col("end_date")),
        local_date=written_date(F.col("end_date")),
    )
    return (
        records_df.filter(is_asleep())
        .select("subject_id", F.col("value_text").alias("stage"), parsed_cols)
        .withColumn(
            "sleep_seconds", seconds_between(F.col("start_time"), F.col("end_time"))
        )
        .filter(F.col("sleep_seconds") > 0)
    )


def with_outcome(records_df: DataFrame) -> DataFrame:
    """Add ``outcome``: either ``ok`` or the reason the record is irrelevant or invalid."""
    start = parse_instant(F.col("start_date"))
    end = parse_instant(F.col("end_date"))
    is_sleep = is_type(schemas.SLEEP_TYPE)
    duration = F.col("_sleep_seconds")
    sleep_outcome = (
        F.when(F.col("value_text").isNull() | ~is_asleep(), "not_asleep")
        .when(duration.isNull(), "bad_time")
        .when(duration <= 0, "bad_length")
        .otherwise("ok")
    )
    outcome = (
        F.when(F.col("record_type").isNull(), "no_type")
        .when(~is_type(*schemas.DAILY_TYPES), "other_type")
        .when(is_sleep, sleep_outcome)
        .when(written_date(F.col("start_date")).isNull(), "bad_time")
        .when(parse_number(F.col("value_text")).isNull(), "not_a_number")
        .otherwise("ok")
    )
    sleep_seconds = with_pushdown_barrier(
        _sleep_seconds=F.when(is_asleep(), seconds_between(start, end))
    )
    return records_df.select("*", sleep_seconds).select(
        *records_df.columns, with_pushdown_barrier(outcome=outcome)
    )


def tally_outcomes(records_df: DataFrame) -> DataFrame:
    """Validate all records in one pass, as input to ``count_outcomes`` and ``get_invalid_records``.

    Valid and irrelevant records are aggregated to counts, while each invalid one keeps its own row.
    """
    has_unexpected_unit = F.lit(False)
    for record_type, unit in schemas.EXPECTED_UNITS.items():
        has_unexpected_unit |= is_type(record_type) & ~F.col("unit").eqNullSafe(unit)
    record_struct = F.struct("_serial", *records_df.columns)
    invalid_record = F.when(
        F.col("outcome").isin(*INVALID_OUTCOMES), record_struct
    ).alias("unusable")
    return (
        with_outcome(records_df.withColumn("_serial", F.monotonically_increasing_id()))
        .groupBy("subject_id", "outcome", invalid_record)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(has_unexpected_unit).alias("odd_unit_count"),
        )
    )


def count_outcomes(validation_df: DataFrame) -> DataFrame:
    """Count all records, and those with an unexpected unit, per subject and outcome."""
    counts = (F.sum(name).alias(name) for name in ("record_count", "odd_unit_count"))
    return validation_df.groupBy("subject_id", "outcome").agg(*counts)


def get_invalid_records(validation_df: DataFrame) -> DataFrame:
    """Return the invalid records with their original columns and their ``outcome``."""
    return (
        validation_df.filter(F.isnotnull("unusable"))
        .select("unusable.*", "outcome")
        .drop("_serial")
    )


def count_types(records_df: DataFrame) -> DataFrame:
    """Count records per subject and type. Null types form their own group."""
    return records_df.groupBy("subject_id", "record_type").agg(
        F.count("*").alias("record_count")
    )


def cohort_type_counts(type_counts_df: DataFrame) -> DataFrame:
    """Roll up ``count_types`` output to record and subject counts per type, plus a total row."""
    record_count = F.zeroifnull(F.sum("record_count")).alias("record_count")
    per_type_df = type_counts_df.groupBy(
        F.lit(False).alias("is_total"), "record_type"
    ).agg(record_count, F.count("*").alias("subject_count"))
    total_df = type_counts_df.agg(
        F.lit(True).alias("is_total"),
        record_count,
        F.count_distinct("subject_id").alias("subject_count"),
    )
    return per_type_df.unionByName(total_df, allowMissingColumns=True)


def get_top_types(type_counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return each subject's most frequent types from ``count_types``, breaking ties by name."""
    frequency_window = Window.partitionBy("subject_id").orderBy(
        F.desc("record_count"), F.asc_nulls_last("record_type")
    )
    type_rank = F.row_number().over(frequency_window).alias("type_rank")
    ranked_df = type_counts_df.select(
        "subject_id", type_rank, "record_type", "record_count"
    )
    return ranked_df.filter(F.col("type_rank") <= limit)


def get_earliest_records(records_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each subject's ``limit`` earliest received records in a deterministic order.

    Only prefiltered candidates are sorted. If many of them tie, Spark rebalances the partitions by
    size, splitting a skewed subject, and also applies the limit within each partition.
    """
    # Rebalancing on subject_id itself would satisfy the window's required distribution,
    # which would stop Spark from splitting skewed partitions.
    candidates_df = _prefilter_earliest_records(records_df, limit).withColumn(
        "_deal", F.xxhash64("subject_id")
    )
    rebalanced_df = candidates_df.hint("rebalance", "_deal")
    arrival_window = Window.partitionBy("subject_id").orderBy(
        *map(F.asc_nulls_last, _PREVIEW_ORDER)
    )
    row_no = F.row_number().over(arrival_window).alias("row_no")
    numbered_df = rebalanced_df.select(
        "subject_id", row_no, *schemas.RECORD_FIELDS, "received_at"
    )
    return numbered_df.filter(F.col("row_no") <= limit)


def _prefilter_earliest_records(records_df: DataFrame, limit: int) -> DataFrame:
    """Return a superset of each subject's ``limit`` earliest records and their ties, with no sort.

    Arrival times are hashed into buckets. Each bucket's minimum comes from a different record, so
    the ``limit``-th smallest minimum is a safe cutoff. A subject with fewer than ``limit`` non-empty
    buckets has no cutoff, and subjects that share a subject bucket use the least restrictive one.
    """
    received_at = F.col("received_at")
    arrival_bucket = F.pmod(F.xxhash64(received_at), F.lit(2 * max(limit, 1)))
    subject_bucket = F.pmod(F.xxhash64("subject_id"), F.lit(CUTOFF_SLOTS)).alias(
        "_slot"
    )
    cutoffs_df = (
        records_df.groupBy("subject_id", arrival_bucket)
        .agg(F.min(received_at).alias("earliest"))
        .groupBy("subject_id")
        .agg(F.get(F.sort_array(F.collect_list("earliest")), limit - 1).alias("cutoff"))
        .groupBy(subject_bucket)
        .agg(F.when(F.every(F.isnotnull("cutoff")), F.max("cutoff")).alias("_cutoff"))
    )
    joined_df = records_df.select("*", subject_bucket).join(
        F.broadcast(cutoffs_df), "_slot", "left"
    )
    return joined_df.filter(
        F.isnull("_cutoff") | (received_at <= F.col("_cutoff"))
    ).drop(*cutoffs_df.columns)
