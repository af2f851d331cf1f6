"""Test the Jaccard join against brute force, using synthetic text clusters near the similarity threshold."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tendershare.llm import jaccard_join
from tendershare.llm.jaccard_join import (
    choose_boundary,
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
    collect_retained_docs,
)


def make_near_duplicate_rows() -> list[tuple]:
    rng, texts = random.Random(2), []
    for size in [1, 2, 3, 6, 9, 12, 20, 30, 45, 60, 80, 150, 300] * 2:
        cluster = [random_words(rng, size, rng.choice([3, 8, 5000]))]
        for _ in range(14):
            source = rng.choice(cluster)
            suffix = source[rng.randrange(1 + size // 12) :]
            cluster.append(
                apply_random_edits(
                    rng, rng.choice([source, suffix]), rng.randrange(2 + size // 40)
                )
            )
        texts += [rng.choice([" ", "\n "]).join(words) for words in cluster]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, texts[0].upper()),
        (501, LONG_TEXT[5000:]),
        *EDGE_CASE_ROWS,
    ]


def brute_force_components(
    rows: list[tuple], width: int, threshold: Fraction
) -> tuple[list[set], list[set]]:
    """Return each row's shingle set and the row indices in its connected component."""
    words = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (n_shared := len(sets[a] & sets[b])) and n_shared >= threshold * (
            len(sets[a]) + len(sets[b]) - n_shared
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return sets, components


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, "0.9", None), (3, "0.9", 10**6 // 2000), (2, "0.6", 25)],
    ids=["chosen by cost", "nearly all light", "mixed"],
)
def test_connected_components_match_brute_force(spark, width, threshold, boundary):
    rows = make_near_duplicate_rows()
    expected = [
        (
            doc_id,
            len(shingles),
            min({rows[n][0] for n in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), shingles, component in zip(
            rows, *brute_force_components(rows, width, Fraction(threshold))
        )
    ]
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), width, float(threshold), boundary)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(3, "0.9", None), (2, "0.6", 25)]
)
def test_similarity_join_matches_brute_force(spark, width, threshold, boundary):
    rows = make_near_duplicate_rows()
    min_similarity = Fraction(threshold)
    sets = [
        frozenset(shingles)
        for shingles in brute_force_components(rows, width, min_similarity)[0]
    ]
    class_sizes = Counter(filter(None, sets))
    class_ids = {
        shingles: min(
            {
                row[0]
                for row, row_shingles in zip(rows, sets)
                if row_shingles == shingles
            }
            - {None},
            default=None,
        )
        for shingles in class_sizes
    }
    n_links = {shingles: n - 1 for shingles, n in class_sizes.items()}
    expected_links = []
    for a, b in combinations(class_sizes, 2):
        if (n_shared := len(a & b)) >= min_similarity * (
            union_size := len(a) + len(b) - n_shared
        ):
            expected_links.append(
                (*sorted([class_ids[a], class_ids[b]]), n_shared, n_shared / union_size)
            )
            n_links[a] += class_sizes[b]
            n_links[b] += class_sizes[a]

    result = join_similar(documents(spark, rows), width, float(threshold), boundary)
    members = result.members.collect()
    actual_links = result.links.collect()
    assert len(expected_links) > 100
    assert to_multiset(
        (link.class_id, link.other_class_id, link.n_shared, link.similarity)
        for link in actual_links
    ) == to_multiset(expected_links)
    assert to_multiset(
        (row.doc_id, row.n_shingles, row.class_id, row.n_links) for row in members
    ) == to_multiset(
        (
            doc_id,
            len(row_shingles),
            class_ids.get(row_shingles, doc_id),
            n_links.get(row_shingles, 0),
        )
        for (doc_id, _), row_shingles in zip(rows, sets)
    )
    classes = {(row.class_id, row.class_digest) for row in members if row.class_digest}
    assert len(classes) == len(class_sizes) and classes >= {
        endpoint for link in actual_links for endpoint in (link[:2], link[2:4])
    }


def test_empty_input_returns_empty_results(spark):
    assert all(df.isEmpty() for df in join_similar(documents(spark, [])))


def test_keeps_one_complete_row_per_component(spark):
    rows = make_near_duplicate_rows()
    retained_indices = {
        min(component)
        for component in brute_force_components(rows, 5, Fraction("0.8"))[1]
    }
    docs = documents(spark, rows)
    assert collect_retained_docs(drop_near_duplicates(docs), docs) == to_multiset(
        rows[i] for i in retained_indices
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_words(random.Random(3), 200)
    pair_counts = []
    original_verify = jaccard_join._verified
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(1500)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), 3, 0.9).select("component_id")
    ) == {(0,): 1500}
    assert sum(pair_counts) < 3 * 1500


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length):
        prefix_expr = (
            f"array_repeat(struct({list_length}L AS count), int(id / 10) + 2) AS prefix"
        )
        return choose_boundary(spark.range(2, 3000).selectExpr("id AS n", prefix_expr))

    assert 0 < compute_boundary(2) < 40 < compute_boundary(5000) < 3000


def test_threshold_must_exceed_one_half(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), threshold=0.5)
