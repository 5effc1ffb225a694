"""Chronological train/test split per subject. A random split would leak future data."""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.schemas import DAY_KEY, MODEL_FEATURES
from strainline.sources.scratch import materialize_with_aggregates

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = Fraction(4, 5)

# Below this row count, both splits are too small to be meaningful.
MIN_ROWS = 20


@dataclass(frozen=True)
class Split:
    """Materialised labelled examples with a ``split_name`` column, and each split's row count."""

    examples: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training examples."""
        return self.examples.filter(F.col("split_name") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out examples."""
        return self.examples.filter(F.col("split_name") == TEST)


def fraction_row_count(total: Column, fraction: Fraction = TRAIN_FRACTION) -> Column:
    """Return ``fraction`` of a row count, rounded down."""
    return F.floor(total * fraction.numerator / fraction.denominator)


def is_training_row(train_fraction: Fraction = TRAIN_FRACTION) -> Column:
    """Check whether ``row_no`` is in the first ``train_fraction`` of a subject's ``group_rows``."""
    return F.col("row_no") <= fraction_row_count(F.col("group_rows"), train_fraction)


def add_split_column(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split_name`` based on the per-subject ``row_no`` and ``group_rows`` columns."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The share of training rows must lie between 0 and 1, not at {train_fraction}"
        )
    return df.withColumn(
        "split_name", F.when(is_training_row(train_fraction), TRAIN).otherwise(TEST)
    )


def split_by_time(
    scored_df: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    min_rows: int = MIN_ROWS,
) -> Split:
    """Split and materialise scored rows, logging the sizes. Raises below ``min_rows`` total rows."""
    columns = [
        *DAY_KEY,
        "checkin_id",
        "row_no",
        "group_rows",
        *MODEL_FEATURES,
        "risk_level",
    ]
    split_df = add_split_column(
        scored_df.select(*(name for name in columns if name in scored_df.columns)),
        train_fraction,
    )
    counts = {name: F.count_if(F.col("split_name") == name) for name in (TRAIN, TEST)}
    examples_df, sizes = materialize_with_aggregates(split_df, "examples", **counts)
    if sum(sizes.values()) < min_rows:
        raise ValueError(
            f"Training needs at least {min_rows} check-ins that have wearable data, "
            f"but there are {sum(sizes.values())}"
        )
    logger.info(
        "Split into %d training rows and %d test rows", sizes[TRAIN], sizes[TEST]
    )
    return Split(examples_df, sizes[TRAIN], sizes[TEST])
