import pytest

from strainline.llm import joins
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    to_full_row_multiset,
)


@pytest.mark.parametrize("broadcast_values", [2, 20, 1000])
def test_semi_join_result_is_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast_values)
    rows = [*((n, f"text {n}") for n in range(300)), *make_edge_case_rows()]
    selected_ids = {*range(0, 400, 3), 9001, 9006, 9007, -9008}
    ids_df = spark.createDataFrame([(n,) for n in (*selected_ids, None)], "doc_id int")
    docs = make_documents_df(spark, rows).withColumnsRenamed(
        {"row": "word", "digest": "bits"}
    )
    assert to_multiset(joins.semi_join_ids(docs, ids_df)) == to_full_row_multiset(
        [row for row in rows if row[0] in selected_ids]
    )
    assert joins.semi_join_ids(docs.limit(0), ids_df).isEmpty()


def test_bloom_prefilter_drops_most_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 1000)
    candidates = joins.bloom_prefilter(spark.range(20_000), spark.range(0, 20_000, 10))
    candidates = {row.id for row in candidates.collect()}
    assert candidates >= set(range(0, 20_000, 10))
    assert len(candidates) < 2000 + 0.05 * 18_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_plain_join_on_hot_key(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "IF(id < 100, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = skewed_df.filter("key < 40").groupBy("key").count()
    joined_df = joins.skew_join(skewed_df, lookup_df, ["key"], "count", how)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
