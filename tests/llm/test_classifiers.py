"""Test the language ID and toxicity classifiers on held-out documents. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tendershare.llm import language_id, ordinal_regression, queries, toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_words,
    collect_retained_docs,
)
from tests.samples import make_dataframe

NON_ENGLISH_TEXT = "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 5
GRADES_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def docs(spark, typical_dir):
    return queries.read_table(spark, typical_dir, "documents")


def test_language_id_has_high_accuracy_and_few_rejections_on_held_out_docs(
    spark, typical_dir, docs
):
    predictions = (
        queries.languages(spark, typical_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        200 < len(held_out) < 300
        and (held_out.lang_pred == held_out.lang).mean() > 0.98
    )
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.005


def test_language_id_rejects_unknown_languages_and_text_without_letters(spark, docs):
    model = language_id.fit_languages(docs)
    german_text = docs.where("lang = 'de' AND n_chars > 500").first().text
    assert model.languages.count("de") == 4
    test_docs = documents(
        spark,
        [
            (1, german_text * 200),
            (1, german_text * 200),
            (2, NON_ENGLISH_TEXT),
            (None, "12 + 3!"),
            (4, None),
            (5, ""),
        ],
    )
    predictions = {
        row.doc_id: row[1:]
        for row in language_id.identify_languages(test_docs, model).collect()
    }
    assert (
        predictions[1][::2] == ("de", False)
        and predictions[2][0] in model.languages
        and predictions[2][2]
    )
    assert predictions[None] == predictions[4] == predictions[5] == ("und", 0, True)
    assert collect_retained_docs(
        language_id.drop_unknown_languages(test_docs, model), test_docs
    ) == {(1, german_text * 200): 2}


def test_heavily_duplicated_short_text_does_not_affect_other_predictions(spark, docs):
    full_docs = docs.select("doc_id", "text", "lang")
    short_docs = full_docs.selectExpr(
        "-1 - doc_id AS doc_id", "substring(text, 1, 150) AS text", "lang"
    )
    base_docs = full_docs.union(short_docs)
    source_row = short_docs.where("lang = 'en'").first()
    duplicate_docs = documents(
        spark,
        [
            (10**9 + n, source_row.text, source_row.lang)
            for n in range(full_docs.count())
        ],
        "lang",
    )
    base_model, skewed_model = map(
        language_id.fit_languages,
        (base_docs, base_docs.union(duplicate_docs.select(base_docs.columns))),
    )
    assert skewed_model.floors == pytest.approx(base_model.floors)
    assert to_multiset(
        language_id.identify_languages(base_docs, skewed_model)
    ) == to_multiset(language_id.identify_languages(base_docs, base_model))


@pytest.mark.parametrize("lang", ["xx", None])
def test_language_id_trains_on_edge_case_rows(spark, lang):
    edge_case_docs = documents(spark, [(*row, lang) for row in EDGE_CASE_ROWS], "lang")
    predictions = language_id.identify_languages(
        edge_case_docs, language_id.fit_languages(edge_case_docs)
    )
    assert to_multiset(predictions.select("lang_pred", "rejected")) == {
        (lang or "und", False): 7,
        ("und", True): 4,
    }


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(6)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(20_000, 3))
    ranks = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    csr_arrays = (
        np.tile([0, 1, 2], len(features)),
        features.ravel(),
        np.arange(0, features.size + 1, 3),
    )
    fitted_params = ordinal_regression.fit(*csr_arrays, ranks, n_features=3, penalty=0)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_expected_severity_matches_held_out_grades(spark):
    rng = random.Random(7)
    insults_by_grade = [
        [],
        ["Dunderpate!"],
        ["snollygoster"],
        ["snollygoster", "FOPDOODLE"],
    ]
    rows = [
        (n, " ".join(random_words(rng, 40, 300) + insults_by_grade[n % 4]))
        for n in range(500)
    ]
    grades = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (None, 3),
        (4, None),
        (9001, 0),
        (9005, 0),
        (77_777, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    predictions = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_dataframe(spark, GRADES_SCHEMA, grades))
    ).collect()
    assert len(predictions) == len(rows + EDGE_CASE_ROWS)
    for row in predictions:
        grade = row.doc_id % 4 if row.doc_id in range(500) else 0
        assert (row.toxic, row.grade, row.expected_severity) == (
            grade > 0,
            grade,
            pytest.approx(grade, abs=0.2),
        )


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_docs(
    spark, data_root
):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    grades = labels.selectExpr("doc_id", "toxic AS grade")
    model = toxicity.fit_toxicity(docs, grades.where(~queries.held_out()))
    predictions = (
        toxicity.score_toxicity(docs.where(queries.held_out()), model)
        .drop("grade")
        .join(grades, "doc_id")
    )
    positive_rates = predictions.toPandas().groupby("grade").toxic.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (False, 0, 0, 0)), ([(9004, 2)], (True, 2, 1, 2))]
)
def test_toxicity_predictions_are_constant_with_fewer_than_two_grades(
    spark, grades, expected
):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_dataframe(spark, GRADES_SCHEMA, grades))
    )
    assert to_multiset(predictions.drop("doc_id")) == {expected: len(EDGE_CASE_ROWS)}
