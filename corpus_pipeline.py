"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the warehouse directory. All stages
except the last preserve the input schema, regardless of column names. Null texts are treated as
empty, null ids and sources are treated as regular values, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from strainline.llm import queries
from strainline.llm.bpe import encode_documents
from strainline.llm.corpus import load
from strainline.llm.exact_dedup import drop_exact_duplicates
from strainline.llm.mixing import apply_mix
from strainline.llm.simhash import drop_near_duplicates
from strainline.llm.toxicity import drop_toxic
from strainline.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labelled warehouse data. Keep empty texts."""
    return drop_toxic(docs, queries.train_default_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping exactly one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, queries.DEFAULT_SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each row zero to three times."""
    return apply_mix(docs, queries.build_default_mix())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``decoded`` and ``n_tokens``."""
    encoded = encode_documents(docs, queries.load_default_codec(), decode=True)
    return encoded.selectExpr("*", "CAST(size(token_ids) AS BIGINT) AS n_tokens")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse documents, materializing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
