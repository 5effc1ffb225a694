"""Tests for toxicity scoring. The insults are invented words and the surrounding text is synthetic."""

import random

import pyarrow as pa
import pytest

from strainline.llm import queries
from strainline.llm.corpus import load
from strainline.llm.lexicon import Lexicon, allowed_edits
from strainline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    to_full_row_multiset,
)

INSULTS = ["blorgnat", "fizzlewump", "grubnik", "zonk"]
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_text_with_phrases(seed, *phrases: str) -> str:
    return generate_text(seed, 20) + "".join(
        f" {p} {generate_text(f'{seed}{p}', 20)}" for p in phrases
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        make_text_with_phrases(n, *rng.sample(INSULTS, 3)) for n in range(40)
    ]
    toxic_texts += [make_text_with_phrases("copied", *INSULTS, "bystander")] * 30
    clean_texts = [
        make_text_with_phrases(n, *["grubnok"] * (n % 9 == 0)) for n in range(100, 400)
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    labels = spark.createDataFrame(
        [*labels, (0, 1), (1, None), (None, 1)], LABELS_SCHEMA
    )
    return train_toxicity(
        make_documents_df(
            spark, [*enumerate(toxic_texts + clean_texts), *make_edge_case_rows()]
        ),
        labels,
    )


def test_automata_find_term_with_min_edit_distance():
    rng = random.Random(0)
    terms, words = (
        sorted({"".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(n)})
        for n in (25, 400)
    )
    term_indices, edits = Lexicon(terms).nearest(pa.array(words))
    for word, term_index, distance in zip(words, term_indices, edits):
        distances = ((edit_distance(word, term), n) for n, term in enumerate(terms))
        candidates = [(d, n) for d, n in distances if d <= allowed_edits(terms[n])]
        assert (
            (distance, term_index) == min(candidates)
            if candidates
            else term_index == -1
        )
    assert set(edits) == {0, 1, 2, 3}


def test_training_learns_only_insults_despite_duplicate_documents(model):
    assert sorted(model.matcher.lexicon.terms) == INSULTS


def test_matches_misspellings_but_not_similar_benign_words(model):
    texts = [
        make_text_with_phrases(0, "bl0rgnat", "F*ZZLEWUMPP", "blorgnt!"),
        make_text_with_phrases(0, *["grubnok"] * 3, "zonc"),
    ]
    result = model.assess(pa.array(texts))
    assert result["misspelled_hits"].tolist() == [3, 0]
    assert result["score"][0] > 0.5 > result["score"][1]


def test_falls_back_to_longest_stem_only_when_no_term_matches():
    lexicon = Lexicon(["snarg-", "snargle-", "snarglet"])
    words = [
        "snarglet",
        "snarglit",
        "snargleworthy",
        "snargish",
        "snarg",
        "snar",
        "unsnargled",
    ]
    term_indices, edits = lexicon.nearest(pa.array(words))
    assert term_indices.tolist() == [2, 2, 1, 0, 0, -1, -1]
    assert edits[:5].tolist() == [0, 1, 0, 0, 0]


def test_learns_shared_stem_from_rare_word_forms(spark):
    word_forms = [f"snargle{a}{b}x" for a in "aeiou" for b in "bdglmn"]
    toxic_texts = [make_text_with_phrases(n, *word_forms[n::10]) for n in range(10)]
    clean_texts = [
        make_text_with_phrases(n, *["snarglesham"] * (n < 103)) for n in range(100, 200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 10)) for n in range(110)], LABELS_SCHEMA
    )
    model = train_toxicity(
        make_documents_df(spark, list(enumerate(toxic_texts + clean_texts))), labels_df
    )
    unseen_text = make_text_with_phrases(0, "snarglers", "snarglesome", "snargledom")
    result = model.assess(
        pa.array([unseen_text, make_text_with_phrases(0, *["snarglesham"] * 3)])
    )
    assert result["terms"].to_pylist() == [["snargle-"], []]
    assert result["score"][0] > 0.5 > result["score"][1]


def test_quoting_lowers_score_and_direct_abuse_raises_it(model):
    templates = (
        'she wrote "what a {}" there',
        "what a {}",
        "you are a {}",
        '"fine" {} "day"',
    )
    texts = [
        make_text_with_phrases(0, *map(template.format, INSULTS[:3]))
        for template in templates
    ]
    result = model.assess(pa.array(['an open " mark', *texts]))
    _, quoted, plain, abusive, between_quotes = result["score"]
    assert quoted < 0.5 < plain < abusive and between_quotes > 0.5
    assert result["quoted_hits"].tolist() == [0, 3, 0, 0, 0]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_rows = [
        (None, make_text_with_phrases(0, *INSULTS)),
        (9007, make_text_with_phrases(1, *INSULTS)),
    ]
    docs_df = make_documents_df(spark, [*toxic_rows, *make_edge_case_rows()])
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(toxic_rows + make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_full_row_multiset(
        make_edge_case_rows()
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_known_terms_work_without_training_data(spark):
    model = train_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA), INSULTS
    )
    scores = model.assess(
        pa.array(
            [make_text_with_phrases(0, *INSULTS[:3]), make_text_with_phrases(0), ""]
        )
    )["score"]
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_held_out_accuracy_on_sample_data(spark, sample):
    scored_df = queries.toxicity_scores(spark, sample).filter("held_out")
    labelled_df = scored_df.join(load(spark, sample, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )
