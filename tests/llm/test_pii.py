"""Tests for PII patterns, semi-Markov inference and the trained model. All personal data here is synthetic."""

import random
import re
import sys
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendershare.llm import pii, semi_markov
from tendershare.llm.pii_examples import make_examples
from tendershare.llm.pii_patterns import find_patterns
from tendershare.llm.queries import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "+",
    " ",
    "-",
    "(",
    "1",
    "0255",
    "256",
    "1.2.",
    "4111111111111111",
    "555 0100",
    "é",
]


@pytest.fixture(scope="module")
def model(spark, typical_dir):
    return pii.fit_pii(make_examples(read_table(spark, typical_dir, "documents")))


def enumerate_segmentations(start: int, end: int, max_tokens: int, n_labels: int):
    if start == end:
        yield []
    for extent, label in product(range(min(max_tokens, end - start)), range(n_labels)):
        for rest in enumerate_segmentations(
            start + extent + 1, end, max_tokens, n_labels
        ):
            yield [(start + extent, extent, label), *rest]


def decode_every_token(model: pii.PiiModel, texts: list[str]):
    tokens = pii._Tokens(texts)
    for first, last, label in semi_markov.best_segments(
        lambda last_indices: model.scores(tokens.features(last_indices)),
        model.transitions,
        tokens.offsets,
        pii.MAX_ENTITY_TOKENS,
    ):
        yield tokens.text[first], model.labels[label], tokens.starts[
            first
        ], tokens.ends[last]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
def test_find_patterns_matches_reference_regexes(fragments):
    def extract_digits(text):
        return [int(digit) for digit in re.findall("[0-9]", text)]

    def is_card_number(text):
        luhn_sum = sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda text: max(map(int, text.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda text: 9 <= len(extract_digits(text)) <= 15,
        ),
    ]
    text = "".join(fragments)
    expected = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    assert find_patterns(text) == expected


def test_long_runs_take_linear_time():
    assert find_patterns("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1") == []


def test_tokenizer_matches_reference_regex_for_every_character():
    rng = random.Random(3)
    fragments = [
        *TEXT_FRAGMENTS,
        *"[]()",
        "at",
        "[at]",
        "(at]",
        "\x00",
        "\x1c",
        "\xa0",
        "\u0301",
        "²",
        "字",
        "\U0001f60a",
    ]
    texts = [
        "",
        "[a",
        "t]",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    texts.append(
        "".join(
            f"{chr(code_point)}a"
            for code_point in (*range(0xD800), *range(0xE000, sys.maxunicode + 1))
        )
    )
    tokens = pii._Tokens(texts)
    pattern = re.compile(r"[\[(]at[\])]|\w+|\S")
    expected = [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    assert np.array_equal(
        np.column_stack([tokens.text, tokens.starts, tokens.ends]), expected
    )


def test_token_features_for_mixed_words_numbers_and_symbols():
    features_by_token = {
        "née": ("née", "a", "a", 0, 0, 0, True, False),
        "59": ("9x2", "9x2", "9", 2, 10, 14, False, False),
        "Dr": ("dr", "Aa", "Aa", 0, 0, 0, False, True),
        "[at]": ("[at]", "[at]", "[at]", 0, 0, 0, False, False),
        "DOT": ("dot", "dot", "dot", 0, 0, 0, False, False),
        "X7": ("A1x2", "A1x2", "A1", 1, 7, 5, False, False),
        "字": ("字", "A", "A", 0, 0, 0, False, False),
    }
    expected = [
        [*(zlib.crc32(feature.encode()) for feature in row[:3]), *row[3:]]
        for row in features_by_token.values()
    ]
    assert (
        pii._token_features(np.array(list(features_by_token), object)).T.tolist()
        == expected
    )


def test_semi_markov_inference_matches_brute_force():
    rng = np.random.default_rng(5)
    offsets = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3, 3))
    transitions = rng.normal(size=(3, 3))
    best_segments = set()
    segment_counts = np.zeros(scores.shape)
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        paths = list(enumerate_segmentations(start, end, 3, 3))
        steps = [list(zip([0, *(label for *_, label in path)], path)) for path in paths]
        weights = np.exp(
            [
                sum(
                    scores[segment] + transitions[prev_label, segment[2]]
                    for prev_label, segment in path
                )
                for path in steps
            ]
        )
        best_segments |= {
            (last - extent, last, label)
            for last, extent, label in paths[weights.argmax()]
            if label
        }
        for path, probability in zip(steps, weights / weights.sum()):
            for prev_label, segment in path:
                segment_counts[segment] += probability
                transition_counts[prev_label, segment[2]] += probability
    assert (
        set(semi_markov.best_segments(scores.__getitem__, transitions, offsets, 3))
        == best_segments
    )
    actual = semi_markov.expected_counts(scores, transitions, offsets)
    assert actual[0] == pytest.approx(segment_counts, abs=1e-9) and actual[
        1
    ] == pytest.approx(transition_counts)


def test_model_detects_pii_missed_by_patterns(spark, model):
    cases = {
        "Please call {} after lunch.": ("phone", "(415) 555-0132", False),
        "She said to write to {} instead.": (
            "email",
            "jo [at] example [dot] com",
            False,
        ),
        "We met Dr. {} in the hall.": ("name", "Alma Quennell", False),
        "The parcel went to {} last week.": ("address", "42 Larkspur Street", False),
        "The form shows SSN {} in blue.": ("national_id", "000-12-3456", False),
        "They were born on {} near the sea.": ("birth_date", "1984-03-17", False),
        "Pay into {} by Friday.": (
            "bank_account",
            "DE00 1234 5678 9012 3456 78",
            False,
        ),
        "\U0001f60a é {} it is.": ("email", "a.b@example.org", True),
    }
    rows = [
        (doc_id, template.format(value))
        for doc_id, (template, (_, value, _)) in enumerate(cases.items())
    ]
    rows += [
        (
            100,
            "Version 2.0 came out in 2019, costs $19.99 and is 30% faster; see page 12.",
        ),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (
            101,
            "See the ACME Annual Trade Report, part 3, under the code X7KQ2MPL9ZRT4WNB8C.",
        )
    ]
    rows += [
        (102, "Section 3.\n" + "A Long Heading With Every Word In Title Case " * 3),
        (103, "4.0. " + "Here " * 40),
    ]
    actual = pii.find_personal_data(documents(spark, rows), model).collect()
    spans = [
        (s.kind, dict(rows)[row.doc_id][s.start : s.end], s.by_pattern)
        for row in actual
        for s in row.spans
    ]
    assert len(actual) == len(rows) and sorted(spans) == sorted(cases.values())


def test_detects_names_and_emails_without_digits_at_signs_or_capitalised_titles(
    spark, model
):
    cases = {
        "The letter was signed by {} last week.": ("name", "Maria Silva"),
        "It was written by {} in the spring.": ("name", "Alma Quennell"),
        "We saw that {} had left.": ("name", "Carlos Quennell"),
        "We met dr. {} in the hall.": ("name", "Silva"),
        "Ask for MR. {} when you come.": ("name", "SMITH"),
        "You can reach {} for more.": ("email", "jo at example dot com"),
    }
    texts = [template.format(value) for template, (_, value) in cases.items()]
    texts += [
        "We stayed at home and read the Annual Trade Report.",
        "Look at the dot on the map.",
    ]
    actual = pii.find_personal_data(documents(spark, enumerate(texts)), model).collect()
    spans = [
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in actual
        for span in row.spans
    ]
    assert sorted(spans) == sorted(cases.values())


def test_pruned_decoding_matches_full_decoding(spark, typical_dir, model):
    rng = random.Random(4)
    snippets = [
        row.text
        for row in make_examples(
            read_table(spark, typical_dir, "documents"), n_examples=600
        ).collect()
    ]
    fillers = ["plain", "Plain", "x" * 70, "\xa0", "a-b.c", "字"]
    snippets += [
        "Dear " + "Abc" + "d" * 70 + " Efg",
        "k" * 70 + " [at] example [dot] com",
    ] * 10
    texts = [
        " ".join(
            " ".join([*rng.choices(fillers, k=rng.randrange(70)), rng.choice(snippets)])
            for _ in range(6)
        )
        for _ in range(150)
    ]
    expected = {
        (doc_id, kind, start, end)
        for doc_id, kind, start, end in decode_every_token(model, texts)
        if not any(
            match_start <= start and end <= match_end
            for _, match_start, match_end in find_patterns(texts[doc_id])
        )
    }
    actual = pii.find_personal_data(documents(spark, enumerate(texts)), model).collect()
    assert len(expected) > 300
    assert {
        (row.doc_id, *span[:3])
        for row in actual
        for span in row.spans
        if not span.by_pattern
    } == expected


def test_score_bound_prunes_long_segments_of_plain_prose(model, monkeypatch):
    words = "the letter came late, and we read it. They will have more about that today".split()
    tokens = pii._Tokens([" ".join(random.Random(7).choices(words, k=20_000))])
    hashed_counts = []

    def spy_inner_features(*args):
        features = pii._Tokens.inner_features(tokens, *args)
        hashed_counts.append(features[0].size)
        return features

    monkeypatch.setattr(tokens, "inner_features", spy_inner_features)
    model._may_end_entity(tokens)
    assert sum(hashed_counts) < tokens.text.size


@pytest.mark.parametrize("n_tokens", range(1, pii.MAX_ENTITY_TOKENS + 1))
def test_score_bound_keeps_borderline_segment_scored_only_by_shape(n_tokens):
    entity = " ".join(["Abc"] * (n_tokens - 1) + ["123"])
    texts = [entity, "", f"{'plain ' * 30}{entity} plain", f"plain {entity}"]
    weights = np.zeros((1 << pii._FEATURE_BITS, 2), np.float32)
    for feature_indices in pii._Tokens([entity]).inner_features(
        np.array([n_tokens - 1])
    )[:3]:
        weights[feature_indices[0, n_tokens - 1], 1] = (n_tokens + 1.1) / 3
    shape_model = pii.PiiModel(
        [None, "code"], weights, np.array([[1.0, 0.0], [0.0, 0.0]])
    )
    actual = sorted(shape_model.entities(texts))
    assert actual == sorted(decode_every_token(shape_model, texts))
    assert [texts[i][start:end] for i, _, start, end in actual] == [entity] * 3


def test_preserves_rows_with_null_ids_duplicate_ids_or_empty_text(spark, model):
    text = "We met Dr. Alma Quennell in the hall."
    spans = (("name", 11, 24, False),)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, "nothing here"),
        (2, None),
        (3, ""),
        (None, None),
    ]
    actual = pii.find_personal_data(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id, *row.spans) for row in actual) == to_multiset(
        (row[0], *spans * (row[1] == text)) for row in rows
    )
    assert [list(model.entities(texts)) for texts in ([], [""], [" ", "\n"])] == [
        [],
        [],
        [],
    ]


def test_detects_entity_without_cue_in_long_text(spark):
    rng = random.Random(6)

    def make_example(n_words: int) -> tuple[str, list[tuple]]:
        words = rng.choices(
            "the letter came late and Nobody read it".split(), k=n_words
        )
        name = " ".join("".join(rng.choices("aeilmnor", k=6)).title() for _ in range(2))
        prefix = " ".join([*words, "signed by "])
        return f"{prefix}{name} today", [("name", len(prefix), len(prefix) + len(name))]

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    trained_model = pii.fit_pii(
        spark.createDataFrame(
            [make_example(rng.randrange(9)) for _ in range(400)], schema
        )
    )
    text, spans = make_example(2000)
    actual = pii.find_personal_data(
        documents(spark, [(1, text), (2, None), (3, " ")]), trained_model
    ).collect()
    assert {row.doc_id: [span[:3] for span in row.spans] for row in actual} == {
        1: spans,
        2: [],
        3: [],
    }


def test_detects_held_out_spans_with_exact_boundaries(spark, data_root, model):
    examples = make_examples(
        read_table(spark, str(data_root / "sf0.001"), "documents"), n_examples=5000
    ).tail(1000)
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    actual = set(model.entities([row.text for row in examples]))
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))
