"""Test SimHash and the Hamming index against brute force, and benchmark contamination detection on synthetic data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from tendershare.llm.arrays import members
from tendershare.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tendershare.llm.simhash import HammingIndex, RollingSimHash
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
    collect_retained_docs,
)
from tests.samples import make_dataframe

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("length", [1, 14, 255, 600])
def test_rolling_simhash_equals_bitwise_majority_of_window(length):
    hashes = np.random.default_rng(8).integers(0, 2**64, 900, dtype=np.uint64)
    bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, length)
    expected = [
        bit_masks[2 * (window[:, None] & bit_masks > 0).sum(axis=0) > length].sum()
        for window in windows
    ]
    assert RollingSimHash(hashes, length).sliding(length).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    queries = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(14)))
        for fp in fingerprints * 60
    ]
    actual = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    expected = {
        (q, i)
        for q, a in enumerate(queries)
        for i, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*actual)) == expected


def test_search_skips_posting_lists_for_distant_queries(monkeypatch):
    fingerprints = np.random.default_rng(13).integers(0, 2**64, 10_000, dtype=np.uint64)
    read_counts = []

    def members_spy(
        offsets: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parent_indices, entries = members(offsets, list_ids)
        read_counts.append(entries.size)
        return parent_indices, entries

    monkeypatch.setattr("tendershare.llm.simhash.members", members_spy)
    actual = HammingIndex(fingerprints[:30], 11).search(fingerprints)
    assert set(zip(*actual)) == {(i, i) for i in range(30)}
    assert sum(read_counts) < fingerprints.size / 10


@pytest.mark.parametrize("n_indexed, n_queries", [(0, 0), (0, 3), (3, 0)])
def test_search_returns_no_pairs_for_empty_index_or_queries(n_indexed, n_queries):
    actual = HammingIndex(np.zeros(n_indexed, np.uint64), 11).search(
        np.zeros(n_queries, np.uint64)
    )
    assert [indices.tolist() for indices in actual] == [[], []]


def test_preserves_rows_with_null_ids_duplicate_ids_or_empty_text(spark):
    item = " ".join(random_words(random.Random(14), 20))
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (1, "nothing here"),
        (2, None),
        (3, ""),
        (None, None),
    ]
    benchmark = make_dataframe(
        spark, ITEMS_SCHEMA, [(7, item), (7, item), (8, item), (9, None)]
    )
    result_df = find_contamination(documents(spark, rows), benchmark).selectExpr(
        "doc_id", "size(matches)"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, 2 * (text == item)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(size_step=1, block_bytes=2500)],
    ids=["default", "blocks"],
)
def test_detects_copied_items_regardless_of_position_case_or_punctuation(
    spark, matching
):
    rng = random.Random(9)
    items = [random_words(rng, size) for size in (2, 5, 14, 15, 16, 37, 59, 300)]
    rows = [(1, f"{LONG_TEXT} {' '.join(items[2])}")]
    expected = {(1, 2, 40_000, 40_014, 1.0)}
    for doc_id in range(10, 90):
        item_id = doc_id % len(items)
        prefix = random_words(rng, rng.choice([0, 3, 700]))
        item_text = rng.choice([" ", "!\n", " — "]).join(items[item_id]).upper()
        rows.append(
            (
                doc_id,
                " ".join([*prefix, item_text, *random_words(rng, rng.choice([0, 50]))]),
            )
        )
        expected.add(
            (doc_id, item_id, len(prefix), len(prefix) + len(items[item_id]), 1.0)
        )
    clean_rows = [
        (100, " ".join(items[5][:20])),
        (101, " ".join(items[5][20:])),
        (102, " ".join(items[6][::-1])),
        *EDGE_CASE_ROWS,
    ]
    item_rows = [(i, " ".join(words)) for i, words in enumerate(items)]
    benchmark = make_dataframe(
        spark,
        ITEMS_SCHEMA,
        [*item_rows, item_rows[3], (50, None), (None, ""), (52, "?!")],
    )
    docs = documents(spark, rows + clean_rows)

    results = find_contamination(docs, benchmark, matching).collect()
    assert {
        (row.doc_id, *match) for row in results for match in row.matches
    } == expected
    assert to_multiset(row[:2] for row in results) == to_multiset(
        (row[0], row in rows) for row in rows + clean_rows
    )
    assert collect_retained_docs(
        drop_contaminated(docs, benchmark, matching), docs
    ) == to_multiset(clean_rows)


def test_blocks_are_indexed_on_executors_without_unions_in_query_plan(
    spark, monkeypatch
):
    rng = random.Random(12)
    rows = [(doc_id, " ".join(random_words(rng, 20))) for doc_id in range(12)]

    def build_index_on_executor(fingerprints: np.ndarray, radius: int) -> HammingIndex:
        if TaskContext.get() is None:
            raise AssertionError("an index was built outside a task")
        return HammingIndex(fingerprints, radius)

    monkeypatch.setattr(
        "tendershare.llm.decontamination.HammingIndex", build_index_on_executor
    )
    result_df = find_contamination(
        documents(spark, rows),
        make_dataframe(spark, ITEMS_SCHEMA, rows),
        MatchConfig(block_bytes=500),
    )
    assert "Union" not in result_df._jdf.queryExecution().analyzed().toString()
    assert to_multiset(
        result_df.select("doc_id", result_df.matches[0].item_id)
    ) == to_multiset((doc_id, doc_id) for doc_id, _ in rows)


def test_detects_edited_items_with_high_recall_against_brute_force(spark):
    rng = random.Random(11)
    items = [random_words(rng, rng.randrange(15, 120)) for _ in range(100)]
    texts = [
        [
            *random_words(rng, 10),
            *apply_random_edits(rng, items[n % 100], rng.randint(1, 3)),
            *random_words(rng, 10),
        ]
        for n in range(1500)
    ]

    def compute_max_similarity(item: list[str], text: list[str]) -> float:
        item_shingles, doc_shingles = (
            list(zip(*(words[i:] for i in range(5)))) for words in (item, text)
        )
        n_shared = max(
            (
                Counter(item_shingles)
                & Counter(doc_shingles[i : i + len(item_shingles)])
            ).total()
            for i in range(25)
        )
        return n_shared / (2 * len(item_shingles) - n_shared)

    similarities = {
        (n, n % 100): compute_max_similarity(items[n % 100], text)
        for n, text in enumerate(texts)
    }
    expected = {pair for pair, similarity in similarities.items() if similarity >= 0.8}
    borderline = {pair for pair in expected if similarities[pair] < 0.85}
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    rows = find_contamination(
        documents(spark, docs), make_dataframe(spark, ITEMS_SCHEMA, benchmark)
    ).collect()
    actual = {(row.doc_id, match.item_id) for row in rows for match in row.matches}
    assert actual <= expected and len(borderline) > 200
    assert len(actual) >= 0.97 * len(expected) and len(
        actual & borderline
    ) >= 0.9 * len(borderline)


def test_partial_match_similarity_downweights_shared_template(spark):
    rng = random.Random(10)
    template = random_words(rng, 14)
    items = [template + random_words(rng, 90) for _ in range(20)]
    rows = [(n, " ".join(words[10:])) for n, words in enumerate(items)] + [
        (99, " ".join(template))
    ]
    benchmark = make_dataframe(
        spark, ITEMS_SCHEMA, [(n, " ".join(words)) for n, words in enumerate(items)]
    )
    results = (
        find_contamination(documents(spark, rows), benchmark)
        .filter("contaminated")
        .collect()
    )
    similarity = pytest.approx(90 / (90 + 10 / (1 + math.log(20))))
    assert sorted((row.doc_id, *row.matches[0]) for row in results) == [
        (n, n, 0, 94, similarity) for n in range(20)
    ]
