"""Per-subject baselines using exponential smoothing, with clipped updates to resist outliers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.operators.daily import unpivot_metrics
from strainline.schemas import to_ddl

_VALUES_SCHEMA = {
    "subject_id": "bigint",
    "metric": "string",
    "local_date": "date",
    "metric_value": "double",
}
_BASELINE_SCHEMA = {**_VALUES_SCHEMA, "deviation": "double", "baseline": "double"}


def track_baselines(
    daily_df: DataFrame,
    metrics: tuple[str, ...] = ("resting_hr", "hrv"),
    rate: float = 0.25,
    max_deviation: float = 5.0,
) -> DataFrame:
    """Compute a running baseline per subject and metric, updated by ``rate`` times the deviation.

    Each update clips the deviation to ``max_deviation``. No window function can express the
    resulting recurrence, so sorted rows are streamed through a scan whose only state is the
    previous baseline. A subject's full history never has to fit in memory.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_baseline = 0.0
        for batch in filter(len, batches):
            values = batch["metric_value"].to_numpy()
            is_start = np.asarray(batch["first"])
            deviations, baselines = _compute_baselines(
                values, is_start, last_baseline, rate, max_deviation
            )
            last_baseline = baselines[-1]
            new_columns = pa.array(deviations, mask=is_start), pa.array(baselines)
            yield pa.record_batch(
                [*batch.select(list(_VALUES_SCHEMA)).columns, *new_columns],
                list(_BASELINE_SCHEMA),
            )

    series_key = ["subject_id", "metric"]
    is_first = (
        F.row_number().over(Window.partitionBy(*series_key).orderBy("local_date")) == 1
    )
    return (
        unpivot_metrics(daily_df.repartition("subject_id"), metrics)
        .select(*_VALUES_SCHEMA, is_first.alias("first"))
        .sortWithinPartitions(*series_key, "local_date")
        .mapInArrow(scan_partition, to_ddl(_BASELINE_SCHEMA))
    )


def _compute_baselines(
    values: np.ndarray,
    is_start: np.ndarray,
    last_baseline: float,
    rate: float,
    max_deviation: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorise the scan across a batch's series. The first may resume from ``last_baseline``."""
    deviations = np.zeros(len(values))
    baselines = values.copy()
    is_continuation = np.append(~is_start, False)
    indices = np.flatnonzero(is_continuation & np.append(True, is_start))
    previous = np.where(indices > 0, values[indices - 1], last_baseline)
    while len(indices):
        deviations[indices] = values[indices] - previous
        baselines[indices] = previous + rate * deviations[indices].clip(
            -max_deviation, max_deviation
        )
        indices = indices[is_continuation[indices + 1]] + 1
        previous = baselines[indices - 1]
    return deviations, baselines
