import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from strainline.llm import kneser_ney, quality
from strainline.llm.ngram_model import train_trigram_model
from strainline.llm.packing import pack, pack_sorted, unpack
from strainline.llm.quality import (
    classify_quality,
    measure_perplexity,
    select_trusted_documents,
)
from strainline.llm.record_packing import pack_records, unpack_records
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts: list[str]):
        word_counts = Counter(word for text in texts for word in text.split())
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.rare = len(word_counts) - len(self.known)
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for context_size in (2, 1, 0):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
            self.discounts[context_size] = [0, *discounts]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = (word.decode() for word in text.encode().split())
        padded = [
            "<s>",
            "<s>",
            *(w if w in self.known else "<unk>" for w in words),
            "</s>",
        ]
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.known) + 2)
        )
        if not (next_word_counts := self.following.get(context)):
            return lower_order_prob
        total, discount_mass = self.totals(context)
        count = next_word_counts.get(word, 0)
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    @cache
    def totals(self, context: tuple) -> tuple[int, float]:
        counts = self.following[context].values()
        return sum(counts), sum(
            self.discounts[len(context)][min(count, 3)] for count in counts
        )

    def perplexity(self, text: str | None) -> float | None:
        ngrams = self.trigrams(text or "")
        probs = (
            self.chance(g[:2], g[2]) / (1 + self.rare * (g[2] == "<unk>"))
            for g in ngrams
        )
        return (
            math.exp(-sum(map(math.log, probs)) / len(ngrams))
            if len(ngrams) > 1
            else None
        )


def make_training_texts() -> list[str]:
    """Generate texts with Zipf-distributed words, including word pairs that always co-occur."""
    words = [
        *generate_text(0, 400).split(),
        *(f"first{n} second{n}" for n in range(40)),
    ]
    rng = np.random.default_rng(0)
    ranks_per_text = (rng.zipf(1.4, 40) % len(words) for _ in range(150))
    return [" ".join(words[-rank] for rank in ranks) for ranks in ranks_per_text]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(make_training_texts())
    for context in (("<s>", "<s>"), ("first39", "second39"), ("never", "seen")):
        total = sum(
            model.chance(context, word) for word in [*model.known, "<unk>", "</s>"]
        )
        assert total == pytest.approx(1)


def test_sharded_perplexities_match_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "LOOKUPS_PER_TASK", 150)
    texts = make_training_texts()
    rows = [
        *enumerate([*texts[:15], *texts[-15:], texts[0], generate_text(1, 30, "bb")]),
        *make_edge_case_rows(),
    ]
    model = train_trigram_model(
        make_documents_df(spark, list(enumerate(texts[:-15]))), shard_words=4000
    )
    assert len(model.loads) > 2

    def sort_key(row: tuple) -> tuple:
        return row[0] or 0, row[1] or 0

    reference_model = ReferenceKneserNeyModel(texts[:-15])
    scored_df = measure_perplexity(make_documents_df(spark, rows), model, passes=2)
    actual = sorted(scored_df.select("doc_id", "perplexity").collect(), key=sort_key)
    expected = sorted(
        ((row[0], reference_model.perplexity(row[1])) for row in rows), key=sort_key
    )
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def assert_perplexities_match_reference(
    spark, texts: list[str], eval_texts: list[str]
) -> list[float]:
    model = train_trigram_model(make_documents_df(spark, list(enumerate(texts))))
    scored_df = measure_perplexity(
        make_documents_df(spark, list(enumerate(eval_texts))), model, passes=1
    )
    perplexities = [row.perplexity for row in sorted(scored_df.collect())]
    assert perplexities == pytest.approx(
        list(map(ReferenceKneserNeyModel(texts).perplexity, eval_texts))
    )
    return perplexities


def test_large_vocabulary_counts_each_repeated_word_separately(spark):
    # Synthetic data: 140,000 words that occur twice, and phrases that recur in new contexts.
    rng = np.random.default_rng(0)
    words = [f"w{n}" for n in range(140_000)]
    texts = [
        " ".join(chunk)
        for _ in range(2)
        for chunk in np.split(rng.permutation(words), 1400)
    ]
    texts += make_training_texts()
    oov_text = " ".join(f"junk{n}" for n in range(100))
    seen, unseen, _ = assert_perplexities_match_reference(
        spark, texts, [texts[0], oov_text, texts[-1]]
    )
    assert seen < unseen


def test_long_repeated_word_is_counted_separately(spark):
    texts = [*make_training_texts(), *["x" * 65] * 2]
    seen, unseen = assert_perplexities_match_reference(
        spark, texts, ["x" * 65, "y" * 65]
    )
    assert seen < unseen


def test_block_of_blank_texts_has_null_perplexities(spark):
    assert assert_perplexities_match_reference(
        spark, make_training_texts(), [" ", ""]
    ) == [None, None]


def test_trigrams_with_large_ids_do_not_collide():
    trigrams = np.random.default_rng(0).choice(
        [4, 5, 4 + 2**21, 4 + 2**31, 2**32 - 1], (3, 500)
    )
    trigram_counts = kneser_ney.sum_trigram_counts(
        np.vstack([trigrams, np.ones(500, np.int64)])
    )
    expected = sorted(Counter(map(tuple, trigrams.T.tolist())).items())
    assert trigram_counts.T.tolist() == [
        [*trigram, count] for trigram, count in expected
    ]


def test_threshold_is_per_language_and_keeps_ties(spark):
    rows = [
        ("aa", 1.0),
        ("aa", 2.0),
        ("aa", 2.0),
        ("aa", 9.0),
        ("aa", None),
        ("cc", None),
    ]
    rows += [("bb", 100.0), ("bb", 200.0), (None, 5.0)]
    scored_df = spark.createDataFrame(rows, "lang string, perplexity double")
    assert to_multiset(classify_quality(scored_df, keep_share=0.5)) == to_multiset(
        [
            *[("aa", 1.0, 2.0, True), ("aa", 2.0, 2.0, True), ("aa", 2.0, 2.0, True)],
            *[
                ("aa", 9.0, 2.0, False),
                ("aa", None, 2.0, False),
                ("cc", None, None, False),
            ],
            *[
                ("bb", 100.0, 150.0, True),
                ("bb", 200.0, 150.0, False),
                (None, 5.0, 5.0, True),
            ],
        ]
    )


def test_trusted_documents_exclude_conflicting_and_null_labels(spark):
    rows = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    docs = make_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert to_multiset(
        select_trusted_documents(docs, labels).select("text")
    ) == to_multiset([("a",)])


def test_empty_inputs(spark):
    model = train_trigram_model(make_documents_df(spark, []))
    (scored_row,) = measure_perplexity(
        make_documents_df(spark, [(1, "any words")]), model, passes=1
    ).collect()
    assert (scored_row.n_words, scored_row.perplexity) == (2, pytest.approx(2))
    assert classify_quality(
        measure_perplexity(make_documents_df(spark, []), model, passes=1)
    ).isEmpty()


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_column_packing_round_trip(rows):
    columns = np.random.default_rng(0).integers(
        0, [[1], [256], [257], [2**63 - 1]], (4, rows)
    )
    assert np.array_equal(unpack(pack(columns)), columns)


def make_trigram_records(trigrams: np.ndarray, count: int = 1) -> np.ndarray:
    trigram_counts = np.vstack([trigrams, np.full(trigrams.shape[1], count)])
    return kneser_ney.build_records(kneser_ney.sum_trigram_counts(trigram_counts))


def test_record_packing_round_trip():
    rng = np.random.default_rng(0)
    ids = [
        kneser_ney.UNKNOWN,
        kneser_ney.START,
        kneser_ney.END,
        4,
        5,
        300,
        2**31,
        2**32 - 1,
    ]
    for count in (1, 2**40):
        records = make_trigram_records(rng.choice(ids, (3, 600)), count)
        is_context = records[2] == kneser_ney.ANY
        draws = rng.random(records.shape[1])
        for mask in (is_context, ~is_context, draws < 0, draws < 0.2, draws < 1):
            assert np.array_equal(
                unpack_records(pack_records(records[:, mask])), records[:, mask]
            )


def test_stored_model_is_smaller_than_packed_columns(spark):
    # Synthetic data: Zipf-distributed numbers as words, so a few are frequent and most are rare.
    words = np.random.default_rng(0).zipf(1.3, (1000, 200)) % 5000
    texts = make_documents_df(
        spark, [(n, " ".join(map(str, text))) for n, text in enumerate(words)]
    )
    model = train_trigram_model(texts)
    blocks = model.vocabulary.encode(texts.select("text")).collect()
    trigrams = [
        kneser_ney.extract_trigrams(unpack(b.ids)[0], unpack(b.texts)[0])[0]
        for b in blocks
    ]
    (shard,) = model.shards.collect()
    assert len(shard.records) < 0.85 * len(
        pack_sorted(make_trigram_records(np.hstack(trigrams)))
    )
