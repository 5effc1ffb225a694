"""Rolling per-subject baselines and training load.

The "3d" and "7d" in the column names count rows, so windows can span calendar gaps. Only
``add_calendar_features`` uses calendar days.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strainline.operators.checkins import history_sort_keys, match_busy_days, match_days
from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.ordering import Grouping, SkewAwareWindow

ACUTE_WINDOW_SIZE = 3
CHRONIC_WINDOW_SIZE = 7
MIN_BASELINE_VALUES = 3

# Number of preceding rows that can affect a row's features.
LOOKBACK_ROWS = CHRONIC_WINDOW_SIZE - 1

# Builds a trailing window frame of the given width.
FrameFactory = Callable[[int], WindowSpec]


def date_window() -> WindowSpec:
    """Return a per-subject window ordered by date.

    With one row per date, partition size is bounded by the date range.
    """
    return Window.partitionBy("subject_id").orderBy("local_date")


def day_number_window() -> WindowSpec:
    """Like ``date_window``, but for range frames in days. Requires ``with_day_number``."""
    return Window.partitionBy("subject_id").orderBy("day_number")


def with_day_number(daily_df: DataFrame) -> DataFrame:
    """Add the date as days since the epoch, so that all calendar frames share one sort."""
    return daily_df.withColumn("day_number", F.unix_date("local_date"))


def next_day_value(col_name: str) -> Column:
    """Return a column's value on the subject's next calendar date, or null if it has no row."""
    has_next_day = (
        F.datediff(F.lead("local_date").over(date_window()), "local_date") == 1
    )
    return F.when(has_next_day, F.lead(col_name).over(date_window()))


def trailing_row_frames(window: WindowSpec) -> FrameFactory:
    """Return a factory for row-based frames that end at the current row."""
    return lambda width: window.rowsBetween(1 - width, 0)


def baseline_columns(frames: FrameFactory, metric: str) -> dict[str, Column]:
    """Return a metric's rolling mean and each row's deviation from it.

    Both are null if the frame has fewer than ``MIN_BASELINE_VALUES`` non-null values.
    """
    frame = frames(CHRONIC_WINDOW_SIZE)
    mean = F.when(
        F.count(metric).over(frame) >= MIN_BASELINE_VALUES, F.avg(metric).over(frame)
    )
    return {
        f"{metric}_{CHRONIC_WINDOW_SIZE}d_mean": mean,
        f"{metric}_diff_from_{CHRONIC_WINDOW_SIZE}d_mean": F.col(metric) - mean,
    }


def sleep_columns(
    frames: FrameFactory, widths: Iterable[int] = (ACUTE_WINDOW_SIZE,)
) -> dict[str, Column]:
    """Return a rolling mean of sleep hours for each width, named ``sleep_<width>d_avg``."""
    return {
        f"sleep_{width}d_avg": F.avg("sleep_hours").over(frames(width))
        for width in widths
    }


def load_columns(frames: FrameFactory) -> dict[str, Column]:
    """Return acute and chronic training load as rolling sums of workout minutes."""
    return {
        f"workout_load_{width}d_sum": F.sum("workout_minutes").over(frames(width))
        for width in (ACUTE_WINDOW_SIZE, CHRONIC_WINDOW_SIZE)
    }


def feature_columns(frames: FrameFactory) -> dict[str, Column]:
    """Return all seven rolling feature columns."""
    return {
        **baseline_columns(frames, "resting_hr"),
        **baseline_columns(frames, "hrv"),
        **sleep_columns(frames),
        **load_columns(frames),
    }


def add_daily_features(
    daily_df: DataFrame,
    build_columns: Callable[[FrameFactory], dict[str, Column]] = feature_columns,
) -> DataFrame:
    """Add rolling features to a table that has one row per subject and date."""
    return nullify_non_finite_metrics(daily_df).withColumns(
        build_columns(trailing_row_frames(date_window()))
    )


def add_features(matched_df: DataFrame) -> DataFrame:
    """Add or replace rolling features on matched rows, allowing multiple rows per date.

    Also adds ``row_no`` (position in the subject's history) and ``group_rows`` (its row count).
    """
    return _build_feature_window(matched_df).add_to(
        nullify_non_finite_metrics(matched_df)
    )


def build_combined_dataset(daily_df: DataFrame, checkins_df: DataFrame) -> DataFrame:
    """Join daily metrics with check-ins, then add features. Baselines exclude unmatched days.

    Both tables grow with the cohort and look deceptively small on disk, so neither is broadcast.
    """
    feature_window = _build_feature_window(checkins_df)
    grouping = Grouping.measure(checkins_df, "subject_id")
    return grouping.route(
        checkins_df,
        ordinary=lambda df: feature_window.in_one_task(
            match_days(daily_df.hint("merge"), df)
        ),
        crowded=lambda df: feature_window.in_chunks(
            match_busy_days(grouping.crowded_part(daily_df), df)
        ),
    )


def add_calendar_features(daily_df: DataFrame) -> DataFrame:
    """Add rolling features over calendar days, plus the acute-to-chronic load ratio."""

    def calendar_frame(width: int) -> WindowSpec:
        return day_number_window().rangeBetween(1 - width, 0)

    features = feature_columns(calendar_frame)

    def avg_daily_load(width: int) -> Column:
        return features[f"workout_load_{width}d_sum"] / width

    load_ratio = F.try_divide(
        avg_daily_load(ACUTE_WINDOW_SIZE), avg_daily_load(CHRONIC_WINDOW_SIZE)
    )
    days_in_window = F.count("*").over(calendar_frame(CHRONIC_WINDOW_SIZE)).cast("int")
    columns = {**features, "load_ratio": load_ratio, "days_in_window": days_in_window}
    return (
        with_day_number(nullify_non_finite_metrics(daily_df))
        .withColumns(columns)
        .drop("day_number")
    )


def _build_feature_window(checkins_df: DataFrame) -> SkewAwareWindow:
    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return feature_columns(trailing_row_frames(window))

    return SkewAwareWindow(
        ["subject_id"], history_sort_keys(checkins_df), build_columns, LOOKBACK_ROWS
    )
