import random
from collections import defaultdict
from hashlib import sha256
from itertools import batched

import duckdb
import pytest
from pyspark.sql import functions as F

from strainline.llm import exact_dedup, queries
from strainline.llm.corpus import load, text_or_empty
from strainline.llm.cuckoo import CuckooFilter, DigestShard
from strainline.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    drop_already_indexed,
    find_exact_duplicates,
)
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_full_row_shuffle_keys,
    to_full_row_multiset,
)

ROWS = [
    *enumerate(["a", "A", "a ", "a", "é", "é", *["many"] * 30]),
    (None, "a"),
    *make_edge_case_rows(),
]


def group_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by text, with the row to keep (highest doc_id, nulls last) first in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups[row[1] or ""].append(row)
    return list(groups.values())


@pytest.fixture(params=["sound", "colliding"])
def digests(request, monkeypatch):
    if request.param == "colliding":
        colliding_digest = F.pmod(F.xxhash64(text_or_empty()), F.lit(7)).alias("digest")
        monkeypatch.setattr(exact_dedup, "text_digest", lambda: colliding_digest)


def test_shard_resizes_on_overflow_and_removes_deleted_digests():
    rng, shard = random.Random(0), DigestShard()
    live, deleted, unseen = batched(
        (rng.getrandbits(64) - 2**63 for _ in range(15_000)), 5000
    )
    for digest in [*live, *deleted, *live]:
        shard.change(digest, 1)
    for digest in [*live, *deleted, *unseen]:
        shard.change(digest, -1)
    reloaded = CuckooFilter(bytes(shard.filter))
    assert shard.copies == dict.fromkeys(live, 1) and reloaded.buckets == 4096
    assert all(digest in reloaded for digest in live)
    assert sum(digest in reloaded for digest in deleted + unseen) <= 3


def test_finds_duplicates_by_exact_text(spark, digests):
    assert to_multiset(
        find_exact_duplicates(make_documents_df(spark, ROWS))
    ) == to_multiset(
        (
            row[0],
            group[0][0],
            len(group),
            n == 0,
            sha256((row[1] or "").encode()).hexdigest(),
        )
        for group in group_duplicates(ROWS)
        for n, row in enumerate(group)
    )


def test_dedup_keeps_one_full_row_per_text(spark, digests):
    deduped_df = drop_exact_duplicates(make_documents_df(spark, ROWS))
    assert to_multiset(deduped_df) == to_full_row_multiset(
        [group[0] for group in group_duplicates(ROWS)]
    )
    all_rows_shuffle_keys, hits_shuffle_keys = get_full_row_shuffle_keys(deduped_df)
    assert "salt" in all_rows_shuffle_keys and "salt" not in hits_shuffle_keys


def test_saved_index_supports_inserts_and_deletes(spark, output, monkeypatch):
    def make_docs(*texts: str):
        return make_documents_df(spark, list(enumerate(texts)))

    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 1)
    extra_texts = [f"more {n}" for n in range(70)]
    DigestIndex.of(make_docs("once", "twice", "twice", "kept")).save(output)
    index = (
        DigestIndex.load(spark, output)
        .insert(make_docs(*extra_texts))
        .delete(make_docs("once", "twice", "?"))
    )
    assert index.shard_count == 128
    incoming_df = make_docs("once", "twice", "kept", "more 7", "new")
    assert index.probe(incoming_df).count() == 3
    new_df = drop_already_indexed(
        incoming_df, index, corpus=make_docs("twice", "kept", *extra_texts)
    )
    assert to_multiset(new_df) == to_full_row_multiset([(0, "once"), (4, "new")])


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample(spark, sample):
    connection = duckdb.connect()
    connection.register("documents", load(spark, sample, "documents").toArrow())
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(queries.exact_copies(spark, sample)) == to_multiset(expected)
