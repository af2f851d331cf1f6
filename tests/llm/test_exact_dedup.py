"""Test exact deduplication against a dict-based reference, and the quotient filter against a Counter."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendershare.llm import corpus, exact_dedup
from tendershare.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tendershare.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    collect_retained_docs,
)

TEXTS = ["Hot", "hot", "É", "é", "hot ", *map(str, range(60))]
ROWS = EDGE_CASE_ROWS + list(enumerate(random.Random(1).choices(TEXTS, k=150)))


def expected_duplicate_groups() -> dict[bytes, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        groups[(row[1] or "").encode().lower()].append(row)
    return groups


@settings(deadline=None, database=None)
@given(
    st.sampled_from([1, 6, 63]),
    st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1),
)
def test_quotient_filters_of_any_size_merge_losslessly(bits, partitions):
    partitions = [
        np.sort(np.array(part, np.uint64) % np.uint64(1 << bits)) for part in partitions
    ]
    serialized = (
        QuotientFilter.build(part, np.ones_like(part), bits).to_bytes()
        for part in partitions
    )
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized), bits
    ).entries()
    assert list(zip(fingerprints, counts)) == sorted(
        Counter(np.concatenate(partitions)).items()
    )


@pytest.mark.parametrize(
    "bits", [63, 3], ids=["wide fingerprints", "colliding fingerprints"]
)
def test_duplicate_groups_match_reference(spark, monkeypatch, bits):
    monkeypatch.setattr(exact_dedup, "_BYTES_PER_MERGE", 1)
    expected = [
        (doc_id, group[0][0], len(group), rank == 0, hashlib.sha256(text).hexdigest())
        for text, group in expected_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, ROWS), bits)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "limit", [corpus.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffle"]
)
def test_keeps_one_complete_row_per_duplicate_group(spark, monkeypatch, limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", limit)
    docs = documents(spark, ROWS)
    assert collect_retained_docs(drop_exact_duplicates(docs), docs) == to_multiset(
        group[0] for group in expected_duplicate_groups().values()
    )
