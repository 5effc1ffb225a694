"""Versioned Parquet tables that are updated incrementally.

Each batch writes one numbered folder, a *version*, which is committed once Spark marks it complete.
Earlier versions are immutable, so an interrupted job loses no data, and rerunning a batch with the
same version number is idempotent.

Files are sorted and written with small pages, so a lookup of a few keys skips nearly all pages.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainline.schemas import Schema, to_ddl
from strainline.sources import folders
from strainline.sources.tables import create_small_table

# Number of versions between compactions, which limit how many folders a reader has to open.
SNAPSHOT_INTERVAL = 16

# A filter with more values than this would match most pages anyway, so it would gain nothing.
_MAX_FILTER_VALUES = 256
_VERSION_RANGE_PATTERN = re.compile("[0-9]+-[0-9]+")
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


def prefilter_by_join_keys(
    df: DataFrame, keys_df: DataFrame, *columns: str
) -> DataFrame:
    """Add IN filters on low-cardinality join keys so the scan skips rows that cannot match ``keys_df``.

    One query collects the distinct values, column by column. A high-cardinality column can exhaust
    the row limit and force another query for the remaining columns, so pass ``columns`` in order of
    increasing cardinality.
    """
    if not columns:
        return df
    distinct_values = (
        keys_df.groupingSets([[name] for name in columns], *columns)
        .agg(F.grouping_id())
        .orderBy(*map(F.asc_nulls_last, columns))
        .limit((_MAX_FILTER_VALUES + 1) * len(columns))
        .toArrow()
    )
    for index, name in enumerate(columns):
        values = distinct_values[name].drop_null()
        if len(values) > _MAX_FILTER_VALUES:
            return prefilter_by_join_keys(df, keys_df, *columns[index + 1 :])
        df = df.filter(F.col(name).isin(values.to_pylist()))
    return df


class _VersionStore:
    """Stores each version in a numbered folder, with every file sorted by the ``order`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, order: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self._made: set[str] = set()

    def next_version(self) -> int:
        """Return the number of committed versions. Versions are written sequentially from 0."""
        versions = [
            int(name)
            for name in folders.list_entry_names(self.spark, self.path)
            if name.isdigit()
        ]
        latest = max(versions, default=0)
        return (
            latest
            if folders.get_completion_time(self.spark, self.folder(latest)) is None
            else latest + 1
        )

    def append(self, version: int, df: DataFrame) -> None:
        """Write the next version, or overwrite the latest one on a retry."""
        expected = self.next_version()
        if version not in (expected - 1, expected):
            raise ValueError(f"{self.path} expects version {expected}, not {version}")
        self._write(df, self.folder(version))

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the versions in ``[since, before)``, by default all committed versions."""
        paths = self.folders_for(
            since, self.next_version() if before is None else before
        )
        if not paths:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def folder(self, *versions: int) -> str:
        return folders.join_path(
            self.path, "-".join(f"{version:010d}" for version in versions)
        )

    def folders_for(self, since: int, before: int) -> list[str]:
        return [self.folder(version) for version in range(since, before)]

    def keep_only(self, retained_paths: Collection[str]) -> None:
        """Delete all other folders created by this instance. Folders from earlier runs are kept."""
        for path in self._made.difference(retained_paths):
            fs, hadoop_path = folders.locate(self.spark, path)
            fs.delete(hadoop_path, True)
        self._made.intersection_update(retained_paths)

    def _write(self, df: DataFrame, path: str) -> None:
        if not folders.exists(self.spark, path):
            self._made.add(path)
        columns = (F.col(name).cast(dtype) for name, dtype in self.schema.items())
        sorted_df = df.select(*columns).sortWithinPartitions(*self.order)
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).mode("overwrite").parquet(path)


class AppendTable(_VersionStore):
    """An append-only table with tiered compaction.

    Every 16 versions are compacted into one folder, every 16 of those into one, and so on. Both the
    number of folders to read and the write amplification grow logarithmically with the version count.
    """

    def append(self, version: int, df: DataFrame) -> None:
        super().append(version, df)
        span = 1
        while version > 0 and version % (span * SNAPSHOT_INTERVAL) == 0:
            span *= SNAPSHOT_INTERVAL
        if span > 1 and len(self.folders_for(version - span, version)) > 1:
            # Folders superseded now are kept until the next compaction, as readers may still use them.
            self.keep_only(self.folders_for(0, version + 1))
            compacted_df = self.read(version, version - span).repartitionByRange(
                *self.order
            )
            self._write(compacted_df, self.folder(version - span, version))

    def folders_for(self, since: int, before: int) -> list[str]:
        """Return the fewest committed folders that cover exactly the versions in ``[since, before)``."""
        names = folders.list_entry_names(self.spark, self.path)
        spans = (
            tuple(map(int, name.split("-")))
            for name in names
            if _VERSION_RANGE_PATTERN.fullmatch(name)
        )
        max_end_by_start = {
            start: end
            for start, end in spans
            if end <= before
            and folders.get_completion_time(self.spark, self.folder(start, end))
        }
        paths = []
        while since < before:
            end = max_end_by_start.get(since)
            paths.append(self.folder(since, end) if end else self.folder(since))
            since = end or since + 1
        return paths


class KeyedTable:
    """A merge-on-read table in which each version upserts or deletes rows by key.

    A version stores only the changed keys, so its cost scales with the batch rather than the table.
    Every 16th version is a full snapshot, so readers can skip all older versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Sequence[str]
    ):
        self.columns, self.key = list(schema), list(key)
        changelog_schema = {**schema, "version": "bigint", "deleted": "boolean"}
        self._changes = _VersionStore(spark, path, changelog_schema, key)

    def next_version(self) -> int:
        """Return the number of committed versions."""
        return self._changes.next_version()

    def read(self, before: int | None = None, with_version: bool = False) -> DataFrame:
        """Read the current table, or its state just before version ``before``.

        Filters on the key are pushed down below the version merge. ``with_version`` adds a
        ``version`` column with the version in which each row last changed.
        """
        merged_df = self._merged(self.next_version() if before is None else before)
        return merged_df.select(*self.columns, *(["version"] if with_version else []))

    def read_for(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Inner-join the table with ``keys_df``, which must be unique on the key columns it contains.

        The join runs before the version merge, so only matching rows are merged.
        """
        return self._merged(before, keys_df).drop("version", "deleted")

    def changed_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        changes_df = self._changes.read(version + 1, since=version)
        upserted_df = changes_df.filter(
            (F.col("version") == version) & ~F.col("deleted")
        )
        return upserted_df.select(*self.columns)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert the given rows, replacing all stored rows with the same key."""
        self._commit(version, df.select(*self.columns, F.lit(False).alias("deleted")))

    def revise(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Commit the diff from the stored rows ``old_df`` to ``new_df``. Both must be unique by key."""
        value_columns = [name for name in self.columns if name not in self.key]
        before_df = old_df.select(*self.key, F.struct(*value_columns).alias("old"))
        after_df = new_df.select(*self.key, F.struct(*value_columns).alias("new"))
        diff_df = before_df.join(after_df, self.key, "full").filter(
            ~F.equal_null("old", "new")
        )
        changes_df = diff_df.select(
            *self.key, "new.*", F.isnull("new").alias("deleted")
        )
        self._commit(version, changes_df)

    def _commit(self, version: int, changes_df: DataFrame) -> None:
        changes_df = changes_df.withColumn("version", F.lit(version))
        if version == 0 or version % SNAPSHOT_INTERVAL:
            self._changes.append(version, changes_df)
            return
        stored_df = self.read(version, with_version=True).withColumn(
            "deleted", F.lit(False)
        )
        self._changes.append(version, self._current(stored_df.unionByName(changes_df)))
        # Retain the versions since the previous snapshot for active readers and for batch retries.
        self._changes.keep_only(
            self._changes.folders_for(version - SNAPSHOT_INTERVAL, version + 1)
        )

    def _merged(self, before: int, keys_df: DataFrame | None = None) -> DataFrame:
        snapshot_version = max(before - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL
        changes_df = self._changes.read(before, since=snapshot_version)
        if keys_df is not None:
            join_keys = [name for name in self.key if name in keys_df.columns]
            changes_df = prefilter_by_join_keys(changes_df, keys_df, join_keys[0]).join(
                keys_df, join_keys
            )
        return (
            self._current(changes_df) if before - snapshot_version > 1 else changes_df
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        latest_df = changes_df.withColumn("recency", version_rank).filter(
            F.col("recency") == 1
        )
        return latest_df.filter(~F.col("deleted")).drop("recency")
