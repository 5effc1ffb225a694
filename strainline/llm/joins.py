"""Joins that tolerate heavy skew (a third of all rows on one key), using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.session import get_shuffle_partitions

# Maximum number of eight-byte values in a broadcast table.
MAX_BROADCAST_VALUES = 4_000_000

# Keys with at least HOT_KEY_ROWS rows are salted, largest first. Any key outside the top
# MAX_HOT_KEYS has less than 1/2000 of all rows and is joined without salting.
HOT_KEY_ROWS = 500
MAX_HOT_KEYS = 2_000


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a materialized table with one integer id column. Nulls never match.

    A small ``ids`` table is broadcast. Otherwise, only rows that pass ``bloom_prefilter`` are
    shuffled.
    """
    if ids.count() <= MAX_BROADCAST_VALUES:
        return rows.join(F.broadcast(ids), ids.columns, "left_semi")
    # No hash join hint: the id table is unbounded, and only a sort-merge join can spill to disk.
    return bloom_prefilter(rows, ids).join(ids, ids.columns, "left_semi")


def bloom_prefilter(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all rows whose id is in ``ids``, plus false positives, without shuffling ``rows``.

    Each id sets two bits in one word of a Bloom filter. The filter has a fixed size so it can
    always be broadcast, which means the false positive rate grows with the number of ids.
    """
    (key,) = ids.columns

    def word_index(df: DataFrame) -> Column:
        return F.pmod(
            F.xxhash64(df[key].cast("long")), F.lit(MAX_BROADCAST_VALUES // 2)
        )

    def bit_mask(df: DataFrame) -> Column:
        bit_positions = (
            F.pmod(F.hash(F.lit(seed), df[key].cast("long")), 64) for seed in (1, 2)
        )
        first, second = (
            F.call_function("shiftleft", F.lit(1).cast("long"), n)
            for n in bit_positions
        )
        return first.bitwiseOR(second)

    bloom_df = ids.groupBy(word_index(ids).alias("word")).agg(
        F.bit_or(bit_mask(ids)).alias("bits")
    )
    might_contain = (word_index(rows) == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(bit_mask(rows)) == bit_mask(rows)
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized table with one row per key, salting hot keys across tasks.

    ``size`` names the ``lookup_df`` column holding each key's row count in ``rows``. The lookup
    table is the build side of the hash join, so wide rows are never sorted.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys_df = (
        lookup_df.filter(F.col(size) >= HOT_KEY_ROWS)
        .select(key_hash, size)
        .orderBy(F.desc(size))
    )
    hot_key_hashes = [row[0] for row in hot_keys_df.take(MAX_HOT_KEYS)]
    if not hot_key_hashes:
        return rows.join(lookup_df.hint("shuffle_hash"), list(keys), how)

    num_salts = F.when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows)
    ).otherwise(1)
    # Hashing the partition id spreads out fully duplicate rows and, unlike a random salt, is
    # deterministic across task retries.
    bigint_columns = [name for name, dtype in rows.dtypes if dtype == "bigint"]
    salt = F.coalesce(
        F.pmod(F.hash(F.spark_partition_id(), *bigint_columns), num_salts), F.lit(0)
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = rows.withColumn("salt", salt)
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*keys, "salt"], how
    ).drop("salt")
