import random
from collections import Counter

import pytest

from strainline.llm import mixing
from strainline.llm.mixing import (
    MixConfig,
    apply_mix,
    weights_by_name,
    plan_mix,
    round_robin_weights,
)
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    to_full_row_multiset,
)


def make_source_rows(**words_per_source: int) -> list[tuple]:
    sources = [
        source for source, size in words_per_source.items() for _ in range(size // 10)
    ]
    return [(n, "word " * 10, None, source) for n, source in enumerate(sources)]


def count_sampled_words(plan_rows: list) -> Counter:
    word_counts = Counter()
    for row in plan_rows:
        word_counts[row.source] += row.size * row.copies
    return word_counts


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        *make_source_rows(B=10, a=100, b=490, é=200),
        (-1, "word " * 200),
        (-2, None, None, "ü"),
    ]
    plan_rows = plan_mix(
        make_documents_df(spark, rows), MixConfig(round_robin_weights([5, 2, 1]))
    ).collect()
    # B is capped at 30 and the empty source ü at 0. The remaining 970 words are split 2 : 1 : 5 : 1.
    unit = 970 / 9
    targets = {"B": 30, "a": 2 * unit, "b": unit, "é": 5 * unit, "ü": 0, None: unit}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert count_sampled_words(plan_rows) == Counter(
        {"B": 30, "a": 220, "b": 110, "é": 540, None: 200}
    )


def test_round_robin_weights_follow_source_order_across_partitions(spark):
    rows = make_source_rows(**{f"host{n:03}": 80 for n in reversed(range(300))})
    plan_df = plan_mix(
        make_documents_df(spark, rows), MixConfig(round_robin_weights([5, 2, 1]))
    ).orderBy("source")
    assert [row.target for row in plan_df.collect()[::8]] == pytest.approx(
        [150, 60, 30] * 100
    )


def test_mix_exceeding_total_capacity_is_clamped_to_caps(spark):
    config = MixConfig(weights_by_name({"a": 100, "b": 1}), scale=1.5, max_epochs=2.5)
    plan_rows = plan_mix(
        make_documents_df(spark, make_source_rows(a=20, b=40, c=100)), config
    ).collect()
    assert count_sampled_words(plan_rows) == Counter(a=50, b=100)


def test_large_sources_approximate_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_LOT_DOCUMENTS", 40)
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.paretovariate(1) + 3), None, "aab"[n % 3])
        for n in range(900)
    ]
    rows += [
        (n, "w " * int(rng.expovariate(0.1) + 1), None, "even")
        for n in range(900, 1500)
    ]
    docs = make_documents_df(spark, rows)
    config = MixConfig(weights_by_name({"a": 1, "b": 1.7, "even": 1}))
    plan_rows = plan_mix(docs, config).collect()
    for source, word_count in count_sampled_words(plan_rows).items():
        longest = max(
            (row for row in plan_rows if row.source == source), key=lambda row: row.size
        )
        assert abs(word_count - longest.target) <= (
            2 if source == "even" else longest.size / 2
        )
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in plan_rows)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_VALUES", 0)
    assert to_multiset(plan_mix(docs.repartition(3), config)) == to_multiset(plan_rows)


def test_apply_mix_replicates_full_rows_as_planned_including_edge_cases(spark):
    rows = [*make_source_rows(web=300, news=50), *make_edge_case_rows()]
    docs = make_documents_df(spark, rows)
    config = MixConfig(round_robin_weights([5, 2, 1]))
    copies = {
        (row.doc_id, row.source): row.copies for row in plan_mix(docs, config).collect()
    }
    expected = [row for row in rows for _ in range(copies[row[0], row[3]])]
    assert to_multiset(apply_mix(docs, config)) == to_full_row_multiset(expected)
    assert max(copies.values()) == 3


def test_empty_input(spark):
    assert (
        plan_mix(
            make_documents_df(spark, []), MixConfig(round_robin_weights([1]))
        ).collect()
        == []
    )
