"""Mix sources to target weights using capped water-filling and seeded resampling.

A source with 2.3 epochs emits every document twice, plus a third copy of a seeded sample holding
30% of its words. Documents are never split, so a source typically misses its target by a few
words, and at worst by half of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.corpus import row_struct, text_or_empty
from strainline.llm.joins import MAX_BROADCAST_VALUES, skew_join
from strainline.operators.ordering import add_global_rank
from strainline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source's documents are hashed into buckets ("lots") of about this size, or the square root of
# the document count if larger. No task sees more of a source than one bucket, or one total per
# bucket.
_LOT_DOCUMENTS = 1024
_VALUES_PER_SOURCE = 12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is evaluated on a table of each ``source``, its ``source_size`` and its ``place``
    (1-based rank in code point order, nulls last). Null and negative weights count as zero. The mix
    targets ``scale`` times the input word count, with each source capped at ``max_epochs`` epochs.
    """

    weight: Column
    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    names = [name for name in weights if name is not None]
    values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
    weight_map = F.map_from_arrays(F.lit(names).cast("array<string>"), values)
    source = F.col("source")
    return F.when(source.isNull(), weights.get(None)).otherwise(
        F.try_element_at(weight_map, source)
    )


def round_robin_weights(pattern: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return F.lit(list(map(float, pattern)))[index]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Plan how many copies of each row the mix contains.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, with sizes
    and targets in words. Null is treated as a regular source, and a source without words gets no
    copies. If the mix exceeds the combined caps, every source with positive weight ends at its cap.
    A row's copies depend on the seed, its id and its text, so duplicate rows get the same count.
    """
    doc_sizes = materialize(docs.select("doc_id", *_keys(config), _size()), "sizes")
    planned = _with_copy_counts(doc_sizes, _plan_sources(doc_sizes, config))
    return planned.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving its columns and id unchanged."""
    sources = _plan_sources(
        materialize(docs.select(*_keys(config), _size()), "sizes"), config
    )
    planned = _with_copy_counts(docs.select(row_struct(docs), *_keys(config)), sources)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _size() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )


def _keys(config: MixConfig) -> tuple[Column, Column]:
    """Return the source, wrapped in a struct as a null-safe join key, and the row's seeded hash."""
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty())
    return F.struct("source").alias("origin"), sample_hash.alias("draw")


def _sampling_bucket() -> Column:
    return F.pmod("draw", "lots")


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and the sample that makes up its fractional epoch.

    The sample is every document in the buckets before ``last_lot``, plus those in that boundary
    bucket whose hash is in ``chosen``.
    """
    doc_count = F.col("documents")
    source_size = F.col("source_size")
    target = F.col("target")
    totals = doc_sizes.groupBy("origin")
    totals = totals.agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    # There may be as many sources as hosts in a crawl, so avoid ranking them in a single task.
    sources = (
        add_global_rank(
            totals.select("*", "origin.source"), [F.asc_nulls_last("source")], "place"
        )
        .withColumn("weight", F.greatest(config.weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "lots", F.ceil(F.least(doc_count / _LOT_DOCUMENTS, F.sqrt(doc_count)))
        )
    )
    sources = materialize(sources, "sources")
    epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    sources = sources.withColumn(
        "target", _water_fill_targets(sources, config)
    ).withColumns({"epochs": epochs, "remainder": target - epochs * source_size})

    bucketed = _join_sources(doc_sizes, sources).withColumn("lot", _sampling_bucket())
    cumulative_size = F.sum("lot_size").over(
        Window.partitionBy("origin").orderBy("lot")
    )
    boundary_buckets = (
        bucketed.groupBy("origin", "lot")
        .agg(F.sum("size").alias("lot_size"), F.first("remainder").alias("remainder"))
        .withColumn(
            "wanted", F.col("remainder") - (cumulative_size - F.col("lot_size"))
        )
        .filter("wanted > 0 AND wanted <= lot_size")
        .select("origin", F.col("lot").alias("last_lot"), "wanted")
    )
    sources = materialize(sources.join(boundary_buckets, "origin", "left"), "sources")
    boundary_samples = (
        _join_sources(doc_sizes, sources)
        .filter(_sampling_bucket() == F.col("last_lot"))
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .applyInArrow(_sample_boundary_bucket, "source string, chosen array<long>")
        .select(F.struct("source").alias("origin"), "chosen")
    )
    return materialize(sources.join(boundary_samples, "origin", "left"), "sources")


def _water_fill_targets(sources: DataFrame, config: MixConfig) -> Column:
    """Return ``min(weight * level, cap)``, raising the level until all excess is redistributed."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        budget = F.sum("source_size") * float(config.scale) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        num_uncapped, next_level = sources.agg(
            F.count_if(~is_capped), F.try_divide(budget, uncapped_weight)
        ).first()
        if next_level is None or num_uncapped == prev_num_uncapped:
            return F.least(weight * level, cap)
        level = max(level, next_level)
        prev_num_uncapped = num_uncapped


def _sample_boundary_bucket(lot: pa.Table) -> pa.Table:
    """Sample documents from a bucket so that their total word count is close to ``wanted``.

    Each document is selected with probability words needed / words remaining, unless the outcome
    would put the target out of reach. The longest go first, so short ones can fine-tune the total.
    """
    lot = lot.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = lot["size"].to_pylist()
    hashes = lot["draw"].to_pylist()
    needed = lot["wanted"][0].as_py()
    remaining = sum(sizes)
    selected = []
    for size, sample_hash in zip(sizes, hashes):
        excess = max(size - needed, 0)
        shortfall = max(needed - (remaining - size), 0)
        is_sampled = (sample_hash / 2**64 + 0.5) * remaining < needed
        if excess < shortfall or (excess == shortfall and is_sampled):
            selected.append(sample_hash)
            needed -= size
        remaining -= size
    return pa.table(
        {"source": lot["source"][:1], "chosen": [np.array(selected, np.int64)]}
    )


def _with_copy_counts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    boundary_bucket = F.col("last_lot")
    is_sampled = (_sampling_bucket() == boundary_bucket) & F.array_contains(
        "chosen", F.col("draw")
    )
    extra_copy = F.when(
        (_sampling_bucket() < boundary_bucket) | is_sampled, 1
    ).otherwise(0)
    joined = _join_sources(rows, sources, F.coalesce(F.array_size("chosen"), F.lit(0)))
    return joined.withColumn("copies", (F.col("epochs") + extra_copy).cast("int"))


def _join_sources(
    rows: DataFrame, sources: DataFrame, extra_values: Column | int = 0
) -> DataFrame:
    num_values = (
        sources.agg(F.sum(F.lit(_VALUES_PER_SOURCE) + extra_values)).first()[0] or 0
    )
    if num_values <= MAX_BROADCAST_VALUES:
        return rows.join(F.broadcast(sources), "origin")
    return skew_join(rows, sources, ["origin"], "documents")
