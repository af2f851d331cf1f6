"""Tests for suffix-array and substring deduplication against brute force on synthetic texts, and for their indexes."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendershare.llm.arrays import lengths_to_offsets
from tendershare.llm.burrows_wheeler import (
    bounded_common_prefixes,
    sort_suffixes,
    substring_classes,
)
from tendershare.llm.substring_dedup import remove_repeated_words
from tendershare.llm.suffix_automaton import SuffixAutomaton
from tendershare.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
)

SMALL_ALPHABET_SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=30)


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(4)
    passages = [random_words(rng, size) for size in (19, 20, 21, 70, 400)] + [
        ["é"] * 500,
        ["ha", "ho"] * 150,
    ]
    texts = [random_words(rng, rng.randrange(150), vocabulary=2) for _ in range(30)]
    for _ in range(120):
        passage = apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
        texts.append(
            random_words(rng, rng.randrange(9), 2)
            + passage
            + random_words(rng, rng.randrange(9), 2)
        )
    rows = [
        (n, rng.choice([" ", " ", "\t\n"]).join(words))
        for n, words in enumerate(texts + texts[::9])
    ]
    rows += [rows[40], (None, rows[50][1]), *EDGE_CASE_ROWS]
    rng.shuffle(rows)
    return rows


def positions_to_spans(positions: set[int]) -> tuple:
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def collect_results(deduped_df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept)
        for row in deduped_df.collect()
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_SEQUENCES, st.integers(1, 12))
def test_common_prefixes_are_exact_up_to_the_bound(symbols, bound):
    text = np.array(symbols, np.uint8)
    suffix_array = sort_suffixes(text, bound)
    rotations = [bytes(symbols * 13)[start : start + bound] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert bounded_common_prefixes(text[suffix_array - 1], bound).tolist() == expected


def test_substring_classes_handles_text_too_long_for_packed_sort_keys():
    text = np.random.default_rng(0).integers(0, 256, 1 << 21, dtype=np.uint8)
    text[-8:] = text[100:108]
    classes = substring_classes(text, 8)
    assert np.flatnonzero(np.bincount(classes)[classes] > 1).tolist() == [
        100,
        text.size - 8,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_ALPHABET_SEQUENCES, min_size=1, max_size=4),
    SMALL_ALPHABET_SEQUENCES,
    st.integers(1, 5),
)
def test_automaton_returns_matching_statistics_and_first_occurrences(
    passages, query_symbols, width
):
    offsets = lengths_to_offsets(list(map(len, passages)))
    joined = b"|".join(map(bytes, passages))
    automaton = SuffixAutomaton.build(np.concatenate(passages), offsets)
    query = (np.array(query_symbols), np.array([0, len(query_symbols)]))
    text = bytes(query_symbols)
    match_lengths = [
        max(n for n in range(end + 1) if text[end - n : end] in joined)
        for end in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(*query)[0].tolist() == match_lengths
    match_starts = [
        joined.find(text[pos : pos + width]) if pos + width <= len(text) else -1
        for pos in range(len(text))
    ]
    expected = [pos - joined[: max(pos, 0)].count(b"|") for pos in match_starts]
    assert automaton.first_occurrences(*query, width).tolist() == expected


@pytest.mark.parametrize(
    ("length", "capacity"),
    [(400, 1000), (21, 12)],
    ids=["whole crowds", "divided crowds"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, capacity):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in make_repetitive_rows()]
    counts = Counter(
        text[pos : pos + length]
        for _, text in rows
        for pos in range(len(text) - length + 1)
    )
    expected = []
    for doc_id, text in rows:
        start_spans = positions_to_spans(
            {
                pos
                for pos in range(len(text) - length + 1)
                if counts[text[pos : pos + length]] > 1
            }
        )
        removed_positions = {
            pos for start, end in start_spans for pos in range(start, end + length - 1)
        }
        deduped_text = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(removed_positions),
                positions_to_spans(removed_positions),
                deduped_text,
            )
        )
    assert collect_results(
        remove_repeated_bytes(
            documents(spark, make_repetitive_rows()), length, capacity
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("width", "capacity", "n_broadcast"),
    [(20, 2000, 6), (20, 8, 0), (7, 8, 2)],
    ids=["mostly broadcast", "divided crowds alone", "both tiers"],
)
def test_remove_repeated_words_matches_brute_force(spark, width, capacity, n_broadcast):
    rows = make_repetitive_rows()
    seen = set()
    expected = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for pos in range(len(words) - width + 1):
            if (window := tuple(words[pos : pos + width])) in seen:
                removed_positions.update(range(pos, pos + width))
            seen.add(window)
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        expected[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            positions_to_spans(removed_positions),
            deduped_text,
        )
    deduped_df = remove_repeated_words(
        documents(spark, rows), width, capacity, n_broadcast
    )
    assert collect_results(deduped_df) == to_multiset(expected[row] for row in rows)


def test_passage_shared_by_texts_with_same_id_is_kept_once(spark):
    deduped_df = remove_repeated_words(
        documents(spark, [(1, "x a b c"), (1, "a b c y")]), min_words=3
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 3]
