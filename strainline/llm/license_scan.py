"""Detect license notices in documents using only built-in Spark functions.

Texts are split into overlapping windows sized to fit the templates. MinHash LSH finds candidate
templates for each window, and each candidate is verified by counting the shared shingles.

A shingle that is in no template cannot contribute to containment, so it is dropped before windows
are hashed. This can only raise a window's similarity to a template, and leaves most windows empty.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.functions.rows import explode_rows
from strainline.llm.arrays import bind_once, indices
from strainline.llm.corpus import text_or_empty
from strainline.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from strainline.sources.scratch import materialize

# The catalog is broadcast to every executor, so a larger one must be split across several scans.
MAX_TEMPLATE_SHINGLES = 100_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_HASHES_PER_WINDOW = 256


@dataclass(frozen=True)
class Banding:
    """LSH settings for windows of ``2 * stride`` shingles: ``bands`` keys of ``rows`` MinHashes."""

    stride: int
    fewest_shared: int
    bands: int
    rows: int

    @classmethod
    def for_templates(
        cls, stride: int, sizes: Sequence[int], containment: float, miss_chance: float
    ) -> "Banding":
        """Pick the most selective banding that meets ``miss_chance`` for the least similar match."""
        min_shared = {size: math.ceil(containment * size - 1e-9) for size in sizes}
        min_similarity = min(
            n / (2 * stride + size - n) for size, n in min_shared.items()
        )

        def required_bands(rows: int) -> int:
            return math.ceil(
                math.log(miss_chance) / math.log1p(-(min_similarity**rows))
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= _HASHES_PER_WINDOW:
            rows += 1
        return cls(stride, min(min_shared.values()), required_bands(rows), rows)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    shingle_words: int = 3,
    containment: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``licenses``, sorted by name; empty for null or empty text.

    A license matches if one window contains at least the fraction ``containment`` of the shingles
    of one of its templates, ignoring case and punctuation. Such a window is missed with probability
    at most ``miss_chance``. Each entry has the ``license``, its best ``containment``, and the
    zero-based word offsets of that match: ``first_word`` and ``end_word`` (exclusive). An inexact
    match that overlaps a better one is dropped, as it is a related license with similar wording.
    """
    if not (0 < containment <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "The containment and the miss chance are shares between 0 and 1"
        )
    catalog = _build_template_catalog(docs.sparkSession, templates, shingle_words)
    sizes_by_stride = defaultdict(list)
    vocabulary = []
    for template in catalog.collect():
        if not template.wanted:
            raise ValueError(
                f"A template of {template.license} is shorter than a shingle"
            )
        sizes_by_stride[template.stride].append(len(template.wanted))
        vocabulary += template.wanted
    if len(vocabulary) > MAX_TEMPLATE_SHINGLES:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_SHINGLES} shingles"
        )
    bandings = [
        Banding.for_templates(*group, containment, miss_chance)
        for group in sizes_by_stride.items()
    ]

    known_shingles = _filter_known_shingles(
        text_or_empty(), shingle_words, set(vocabulary)
    ).alias("known")
    indexed_docs = docs.select(
        F.monotonically_increasing_id().alias("number"), "doc_id", known_shingles
    )
    doc_shingles = materialize(indexed_docs, "shingles")
    matches = _verify_candidates(
        _find_candidates(_build_windows(doc_shingles, bandings), catalog, bandings),
        shingle_words,
    )
    best_matches = (
        matches.filter(F.col("match.containment") >= containment)
        .groupBy("number", "match.license")
        .agg(F.min_by("match", _match_sort_key(F.col("match"))).alias("match"))
        .groupBy("number")
        .agg(
            _drop_dominated_matches(F.sort_array(F.collect_list("match"))).alias(
                "licenses"
            )
        )
    )
    joined = doc_shingles.select("number", "doc_id").join(
        best_matches, "number", "left"
    )
    return joined.select("doc_id", F.coalesce("licenses", F.array()).alias("licenses"))


def _hash_shingles(text: Column, width: int) -> Column:
    """Return the hash of the shingle that starts at each word."""

    def hash_words(words: Column) -> Column:
        starts = indices(F.size(words) - (width - 1))
        return F.transform(
            starts, lambda start: F.xxhash64(*(words[start + n] for n in range(width)))
        )

    return bind_once(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), hash_words
    )


def _filter_known_shingles(text: Column, width: int, vocabulary: set[int]) -> Column:
    def to_hit_or_null(shingle: Column, position: Column) -> Column:
        hit = F.struct(position.alias("place"), shingle.alias("shingle"))
        return F.when(shingle.isin(sorted(vocabulary)), hit)

    return F.array_compact(F.transform(_hash_shingles(text, width), to_hit_or_null))


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], width: int
) -> DataFrame:
    """Return each template's distinct shingles and a stride that fits it with 25% headroom."""
    records = [
        {"template": template_id, **entry._asdict()}
        for template_id, entry in enumerate(templates)
    ]
    shingles = _hash_shingles(F.col("text"), width)
    stride = F.pow(
        2, F.ceil(F.log2(F.greatest(1.25 * F.size(shingles), F.lit(8))))
    ).cast("int")
    schema = "array<struct<template: int, license: string, text: string>>"
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(json.dumps(records)), schema)))
        .withColumns({"wanted": F.array_distinct(shingles), "stride": stride})
        .drop("text")
    )


def _build_windows(doc_shingles: DataFrame, bandings: Sequence[Banding]) -> DataFrame:
    """Return windows with enough known shingles to match. Each shingle is in two per stride."""
    block = F.floor(F.col("hit.place") / F.col("stride"))
    return (
        doc_shingles.select("number", F.explode("known").alias("hit"))
        .select("*", explode_rows(map(asdict, bandings)))
        .withColumn("window", F.explode(F.array(block - 1, block)))
        .groupBy("number", "window", *asdict(bandings[0]))
        .agg(F.collect_list("hit").alias("hits"))
        .withColumn("held", F.array_distinct("hits.shingle"))
        .filter(F.size("held") >= F.col("fewest_shared"))
    )


def _lsh_band_keys(shingles: Column) -> Column:
    def band_key(band: Column) -> Column:
        def minhash(row: Column) -> Column:
            return F.array_min(
                F.transform(shingles, lambda value: F.xxhash64(band, row, value))
            )

        return F.xxhash64("stride", band, F.transform(indices(F.col("rows")), minhash))

    return F.explode_outer(F.transform(indices(F.col("bands")), band_key)).alias(
        "band_key"
    )


def _find_candidates(
    windows: DataFrame, catalog: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Return one row with the window's ``hits`` per window and template that share a band key."""
    lsh_params = catalog.sparkSession.range(1).select(
        explode_rows(map(asdict, bandings))
    )
    template_bands = catalog.join(lsh_params, "stride").select(
        "template", _lsh_band_keys(F.col("wanted"))
    )
    return (
        windows.select("*", _lsh_band_keys(F.col("held")))
        .join(F.broadcast(template_bands), "band_key")
        .groupBy("number", "window", *lsh_params.columns, "template")
        .agg(F.first("hits").alias("hits"))
        .join(F.broadcast(catalog.drop("stride")), "template")
    )


def _verify_candidates(candidates: DataFrame, width: int) -> DataFrame:
    shared = F.filter("hits", lambda hit: F.array_contains("wanted", hit["shingle"]))
    match = F.struct(
        "license",
        (F.size(F.array_distinct("shared.shingle")) / F.size("wanted")).alias(
            "containment"
        ),
        F.array_min("shared.place").alias("first_word"),
        (F.array_max("shared.place") + width).alias("end_word"),
    )
    return candidates.withColumn("shared", shared).select(
        "number", match.alias("match")
    )


def _match_sort_key(match: Column) -> Column:
    """Order matches by highest containment, then shortest span, then earliest position."""
    length = match["end_word"] - match["first_word"]
    return F.struct(-match["containment"], length, match["first_word"])


def _drop_dominated_matches(matches: Column) -> Column:
    def is_dominated(match: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (other["containment"] > match["containment"])
            & (other["first_word"] < match["end_word"])
            & (match["first_word"] < other["end_word"]),
        )

    return F.filter(matches, lambda match: ~is_dominated(match))
