"""Corpus table loading and column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.functions.rows import exactly_named
from strainline.sources.warehouse import table_path


def load(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all of its columns."""
    return spark.read.parquet(table_path(warehouse, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` deterministically hashes to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(exactly_named, docs.columns)).alias("row")


def row_tiebreaker(docs: DataFrame) -> Column:
    """Return a sort key that orders ``row_struct`` rows of equal id and text by their other columns."""
    non_text_columns = (
        F.col("row")[name].alias(name) for name in docs.columns if name != "text"
    )
    return F.to_json(F.struct(*non_text_columns))
