"""Queries that run each corpus operator over a full warehouse table with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm.bpe import BytePairCodec, encode_documents
from strainline.llm.corpus import in_fold, load
from strainline.llm.exact_dedup import find_exact_duplicates
from strainline.llm.language_id import identify_languages, train_language_model
from strainline.llm.license_scan import scan_licenses
from strainline.llm.mixing import MixConfig, plan_mix, round_robin_weights
from strainline.llm.neighbours import VectorIndex
from strainline.llm.ngram_model import train_trigram_model
from strainline.llm.quality import (
    classify_quality,
    measure_perplexity,
    select_trusted_documents,
)
from strainline.llm.secret_scan import BASE_RULES, scan_secrets
from strainline.llm.simhash import SimHash, find_near_duplicates
from strainline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

DEFAULT_SIMHASH = SimHash(shingle_words=4, max_distance=4, seed=42)


def load_default_codec(folder: str | None = None) -> BytePairCodec:
    """Load the lower-case BPE codec with end-of-word markers from ``folder`` or ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def build_default_mix() -> MixConfig:
    """Build a mix the size of its input, with round-robin weights 5, 2, 1 and at most three epochs."""
    return MixConfig(round_robin_weights([5, 2, 1]), scale=1.0, max_epochs=3.0)


def train_default_toxicity_model(spark: SparkSession, warehouse: str) -> ToxicityModel:
    """Train a toxicity model on the warehouse's labels, excluding the 20% holdout set."""
    labels = load(spark, warehouse, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity(load(spark, warehouse, "documents"), labels)


def _is_toxicity_holdout() -> Column:
    return in_fold(5, 0)


def token_digests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        load(spark, warehouse, "documents"), load_default_codec(), decode=True
    )
    token_ids_str = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the spans of the secrets in each document, with a count for each base rule kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(load(spark, warehouse, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score perplexity under a model of the trusted documents and flag the worst 10% per language."""
    docs = load(spark, warehouse, "documents")
    model = train_trigram_model(
        select_trusted_documents(docs, load(spark, warehouse, "labels"))
    )
    return classify_quality(measure_perplexity(docs, model))


def near_copy_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each document to its cluster of near-duplicates."""
    clusters = find_near_duplicates(
        load(spark, warehouse, "documents"), DEFAULT_SIMHASH
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_notices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's detected licenses, their word spans and the best containment score."""
    matches = F.col("licenses")
    spans = F.transform(
        matches, lambda m: F.concat_ws(":", m["first_word"], m["end_word"])
    )
    return scan_licenses(load(spark, warehouse, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_licenses"),
        F.array_join(matches["license"], ",").alias("licenses"),
        F.array_join(spans, ",").alias("word_spans"),
        F.array_max(matches["containment"]).alias("best_containment"),
    )


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contributed to it."""
    model = train_default_toxicity_model(spark, warehouse)
    return score_toxicity(load(spark, warehouse, "documents"), model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "hits",
        "misspelled_hits",
        "quoted_hits",
        F.array_join("terms", ",").alias("terms"),
    )


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the number of words that the default mix samples from each document."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_mix(load(spark, warehouse, "documents"), build_default_mix())
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_neighbours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors = load(spark, warehouse, "embeddings")
    return VectorIndex.of(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def exact_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return find_exact_duplicates(load(spark, warehouse, "documents"))


# DuckDB equivalent of ``exact_copies``, assuming that document ids are unique.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from training."""
    docs = load(spark, warehouse, "documents")
    is_holdout = in_fold(4, 2)
    shares = F.transform(
        "mixture", lambda m: F.format_string("%s:%.3f", m["language"], m["share"])
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        F.array_join(shares, ",").alias("mixture"),
    )
