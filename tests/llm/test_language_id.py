import numpy as np
import pyarrow as pa
import pytest

from strainline.llm import queries
from strainline.llm.corpus import load
from strainline.llm.language_id import identify_languages, train_language_model
from strainline.llm.language_mixture import Spans, fit_proportions, select_languages
from tests.llm.building import (
    SYLLABLES,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, language), language)
        for n in range(10)
        for language in SYLLABLES
    ]
    rows += [
        (10, generate_text(0, 50, "bb"), None),
        (11, "123", "digits"),
        (12, None, "nothing"),
    ]
    return train_language_model(make_documents_df(spark, rows))


def test_em_proportions_match_grid_search():
    log_likelihoods = np.random.default_rng(0).normal(0, 4, (200, 2)) + [1, 0]
    proportions, _ = fit_proportions(
        Spans(log_likelihoods, np.array([200])), np.ones((1, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)
    totals = np.log(np.exp(log_likelihoods) @ [grid, 1 - grid]).sum(axis=0)
    assert proportions[0, 0] == pytest.approx(grid[totals.argmax()], abs=1e-3)


def test_extra_language_is_selected_only_if_gain_exceeds_penalty():
    spans = Spans(np.array([[0.0, -30, -30]] * 3 + [[-20, 0, -30]]), np.array([4]))
    assert select_languages(spans, penalty=10)[0] == pytest.approx([0.75, 0.25, 0])
    assert select_languages(spans, penalty=20)[0].tolist() == [1, 0, 0]


def test_estimates_language_proportions_of_mixed_text(model):
    parts = {
        "bb": generate_text(1, 300, "bb"),
        "aa": generate_text(2, 200, "aa"),
        "cc": generate_text(3, 60, "cc"),
    }
    predictions = model.identify(
        pa.array([" ".join(parts.values()), parts["cc"].upper()]), penalty=15
    )
    multilingual, monolingual = predictions["mixture"].to_pylist()
    expected_shares = [
        len(part) / sum(map(len, parts.values())) for part in parts.values()
    ]
    assert [part["language"] for part in multilingual] == list(parts)
    assert [part["share"] for part in multilingual] == pytest.approx(
        expected_shares, abs=0.02
    )
    assert predictions["score"] == pytest.approx([expected_shares[0], 1], abs=0.02)
    assert monolingual == [{"language": "cc", "share": 1.0}]


def test_score_is_independent_of_other_texts_in_batch(model):
    single_scores = model.identify(pa.array(["ou"]), penalty=15)["score"]
    batch_scores = model.identify(pa.array(["berg", "", "?ou", "ka"]), penalty=15)[
        "score"
    ]
    assert 0 < single_scores[0] == batch_scores[2] < 1


def test_edge_case_rows(spark, model):
    rows = [(1, "12 + 3 _ ½ 😀"), *make_edge_case_rows()]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == list(SYLLABLES)
    assert to_multiset(
        (row.doc_id, row.language == "und", row.score == 0) for row in predictions
    ) == to_multiset(
        (row[0], *[not any(map(str.isalpha, row[1] or ""))] * 2) for row in rows
    )


def test_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_documents_df(spark, []))
    (prediction,) = identify_languages(
        make_documents_df(spark, [(1, "text")]), empty_model
    ).collect()
    assert tuple(prediction) == (1, "und", 0.0, [])


def test_held_out_accuracy_on_sample(spark, sample):
    held_out_df = queries.document_languages(spark, sample).filter("held_out")
    label_pairs_df = held_out_df.join(
        load(spark, sample, "documents"), "doc_id"
    ).select("lang", "lang_pred")
    assert (
        np.mean([actual == predicted for actual, predicted in label_pairs_df.collect()])
        > 0.96
    )
