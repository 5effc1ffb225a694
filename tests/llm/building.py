"""Builders for small test corpora. All text, including insults and credentials, is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from strainline.session import unless_configured

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "salt",
        "hit",
        "copies",
        "content",
        "identity",
        "fingerprint",
        "root",
    ),
    *(
        "size",
        "draw",
        "origin",
        "target",
        "score",
        "found",
        "met",
        "number",
        "toxic",
        "a.b`c",
    ),
)

SYLLABLES = {
    "aa": "ka ko ki ta to ma mo na ra ri su shi".split(),
    "bb": "berg stein ung lich sch ach zu über keit ein".split(),
    "cc": "eau oi que ment ré è lle ou ier aux".split(),
}


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_counts = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank and long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n ", "aa", "web"),
        (None, generate_text("no id", 30), "aa", "web"),
        (None, None, None, None),
        (9004, generate_text("long", 40_000), "aa", "books"),
        (9005, "x" * 50_000, "aa", "books"),
        *[(9006, generate_text("repeated", 25), "aa", "web")] * 3,
        (9007, generate_text("one", 20), "aa", None),
        (9007, generate_text("other", 20), "aa", "web"),
        (-9008, "Ünïcödé 😀 ΟΔΟΣ İ\x00 漢字 end", "aa", "web"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build a table from ``(doc_id, text[, lang[, source]])`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def to_full_row_multiset(rows: list[tuple]) -> Counter:
    """Return the multiset of full rows expected from a filter that keeps exactly these rows."""
    return to_multiset(row.values() for row in make_documents_table(rows).to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_full_row_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each shuffle that moves a filter's full rows, including text."""
    spark = df.sparkSession
    with unless_configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_execution = df.select("*")._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    return re.findall(
        r"\) Exchange\nInput .*\b(?:row|valueWith\w+)#.*\nArguments: (.*)", plan
    )
