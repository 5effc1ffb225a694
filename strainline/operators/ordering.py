"""Skew-aware row numbers, running totals and trailing windows.

A standard window sorts each group in a single task. That is the best plan for nearly every group,
so it remains the default. The few skewed (``crowded``) groups, such as an account shared by many
devices, are range-partitioned into blocks instead, and each block receives the state it needs from
preceding blocks. Both paths return the same result, so skew detection only affects performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strainline.session import get_shuffle_partitions
from strainline.sources.scratch import materialize

# Session config key for the row count up to which a group is always processed in a single task.
GROUP_ROWS_SETTING = "spark.strainline.maxGroupRows"
DEFAULT_GROUP_ROWS = 20_000

# Only the largest groups are split. Any group beyond this limit holds under 0.1% of the rows.
MAX_SKEWED_GROUPS = 1000

# Chunks are hash-partitioned, which only balances the load if each task gets several.
_CHUNKS_PER_TASK = 20

Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Maps a column name to an aggregate that can be reapplied to partial results, like sum or max.
Accumulators = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class Grouping:
    """Grouping columns (``keys``) and the group keys of any skewed groups (``crowded``)."""

    keys: tuple[str, ...]
    crowded: tuple = ()

    @classmethod
    def measure(
        cls, rows: DataFrame, *keys: str, size: Column | None = None
    ) -> "Grouping":
        """Detect groups larger than both ``get_max_group_rows`` and half the mean partition size.

        This takes one pre-aggregated pass over the key columns. ``rows`` may be any cheap proxy
        with the same skew, such as the input of a join, or a summary in which each row represents
        ``size`` rows.
        """
        group_rows = F.sum(F.lit(1) if size is None else size).alias("group_rows")
        top_counts = (
            rows.withColumn("_marker", _group_key(keys))
            .rollup("_marker")
            .agg(group_rows, F.grouping("_marker").alias("is_total"))
            .filter(F.col("group_rows") > get_max_group_rows(rows))
            .orderBy(F.desc("is_total"), F.desc("group_rows"))
            .take(1 + MAX_SKEWED_GROUPS)
        )
        avg_partition_rows = (
            top_counts[0].group_rows / get_shuffle_partitions(rows) if top_counts else 0
        )
        return cls(
            keys,
            tuple(key for key, n, _ in top_counts[1:] if n > avg_partition_rows / 2),
        )

    def route(
        self, rows: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply ``crowded`` to skewed groups and ``ordinary`` to the rest; union the results."""
        if not self.crowded:
            return ordinary(rows)
        is_skewed = self._is_crowded()
        return ordinary(rows.filter(~is_skewed)).unionByName(
            crowded(rows.filter(is_skewed))
        )

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join to a lookup table with one row per group, broadcasting the skewed groups' rows."""
        return self.route(
            rows,
            lambda df: df.join(lookup_df, list(self.keys)),
            lambda df: df.join(
                F.broadcast(self.crowded_part(lookup_df)), list(self.keys)
            ),
        )

    def crowded_part(self, rows: DataFrame) -> DataFrame:
        """Filter any DataFrame that has the grouping columns down to the skewed groups."""
        return rows.filter(self._is_crowded())

    def _is_crowded(self) -> Column:
        group_key = _group_key(self.keys)
        is_skewed = group_key.isNotNull() & group_key.isin(
            [key for key in self.crowded if key is not None]
        )
        return is_skewed | group_key.isNull() if None in self.crowded else is_skewed


def get_max_group_rows(rows: DataFrame) -> int:
    """Read ``GROUP_ROWS_SETTING`` from the DataFrame's Spark session."""
    return int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class SkewAwareWindow:
    """Adds row numbers (``row_no``), group sizes (``group_rows``) and trailing window columns.

    ``columns`` receives the ordered window and returns columns whose frames include at most
    ``lookback`` preceding rows and no following rows. Catalyst prunes any unselected columns.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    columns: WindowColumns
    lookback: int

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Detect skew, then add the window columns using the appropriate path for each group."""
        return Grouping.measure(rows, *self.keys).route(
            rows, self.in_one_task, self.in_chunks
        )

    def in_one_task(self, rows: DataFrame) -> DataFrame:
        """Process non-skewed groups with a standard window."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position_cols = {
            "row_no": F.row_number().over(window).cast("bigint"),
            "group_rows": F.count("*").over(unbounded_window),
        }
        return rows.withColumns({**self.columns(window), **position_cols})

    def in_chunks(self, rows: DataFrame) -> DataFrame:
        """Process skewed groups in chunks, each padded with the preceding ``lookback`` rows."""
        chunk_size = get_max_group_rows(rows) // _CHUNKS_PER_TASK + 1
        primary_chunk = F.floor(F.col("row_no") / chunk_size)
        last_chunk = F.floor((F.col("row_no") + self.lookback) / chunk_size)
        return (
            add_row_numbers(rows, self.keys, self.order)
            .withColumn("_chunk", F.explode(F.sequence(primary_chunk, last_chunk)))
            .repartition(get_shuffle_partitions(rows), *self.keys, "_chunk")
            .withColumns(
                self.columns(Window.partitionBy(*self.keys, "_chunk").orderBy("row_no"))
            )
            .filter(F.col("_chunk") == primary_chunk)
            .drop("_chunk")
        )


def with_running_totals(
    rows: DataFrame, grouping: Grouping, order: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum ``running_<name>`` for each of ``sum_cols``, including tied rows."""
    kwargs = {
        "keys": grouping.keys,
        "order": order,
        "accumulators": dict.fromkeys(sum_cols, F.sum),
    }
    return grouping.route(
        rows, partial(accumulate, **kwargs), partial(accumulate_in_blocks, **kwargs)
    )


def accumulate(
    rows: DataFrame, keys: Sequence[str], order: str, accumulators: Accumulators
) -> DataFrame:
    """Add a per-group cumulative ``running_<name>`` for each accumulator, ordered by ``order``."""
    window = Window.partitionBy(*keys).orderBy(order)
    return rows.withColumns(
        {
            f"running_{name}": agg_fn(name).over(window)
            for name, agg_fn in accumulators.items()
        }
    )


def accumulate_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: str, accumulators: Accumulators
) -> DataFrame:
    """Compute ``accumulate`` for skewed groups.

    Each block is seeded with a carry-over row that aggregates the group's preceding blocks.
    """
    blocks_df = _sort_into_blocks(rows, keys, [F.col(order)])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in accumulators.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in accumulators.items()
            }
        )
    )
    seeded_df = blocks_df.unionByName(carryover_df, allowMissingColumns=True)
    partitioned_df = seeded_df.repartitionById(get_shuffle_partitions(rows), "_block")
    accumulated_df = accumulate(partitioned_df, ["_block", *keys], order, accumulators)
    original_type_casts = {
        name: F.col(name).cast(rows.schema[name].dataType) for name in accumulators
    }
    return (
        accumulated_df.dropna(subset="_serial")
        .withColumns(original_type_casts)
        .drop("_block", "_serial")
    )


def add_global_rank(
    rows: DataFrame, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number without shuffling all rows into a single partition."""
    numbered_df = add_row_numbers(
        rows.withColumn("_table", F.lit(0)), ["_table"], order
    )
    return numbered_df.withColumnRenamed("row_no", rank_col).drop(
        "_table", "group_rows"
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``row_no`` and ``group_rows``. Expects at most ``MAX_SKEWED_GROUPS`` groups."""
    blocks_df = _sort_into_blocks(rows, keys, order)
    group_window = Window.partitionBy(*keys)
    join_key = F.struct(*keys, "_block")
    rows_before = F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size")
    offsets_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            join_key.alias("_identity"),
            (rows_before + 1 - F.col("_first")).alias("_shift"),
            F.sum("_size").over(group_window).alias("_group_rows"),
        )
    )
    position_cols = {
        "row_no": F.col("_serial") + F.col("_shift"),
        "group_rows": F.col("_group_rows"),
    }
    # Safe to broadcast: blocks are sorted by group, so offset rows < shuffle partitions + groups.
    return (
        blocks_df.join(F.broadcast(offsets_df), join_key == F.col("_identity"))
        .withColumns(position_cols)
        .drop("_block", "_serial", *offsets_df.columns)
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Return a hash of the keys, or a single key unhashed to allow predicate pushdown."""
    return F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)


def _sort_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition and sort, adding a block ID and a sequential row ID within each block.

    Spark resamples the range boundaries on every run, so the result is materialized to ensure that
    all downstream stages, including retries, see the same blocks.
    """
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows), *keys, *order
    )
    id_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*keys, *order).withColumns(id_cols),
        "blocks",
    )
