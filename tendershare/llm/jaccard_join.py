"""Near-duplicate detection with an exact, size-aware Jaccard join on word shingles (Deng, Tao and Li, SIGMOD 2018).

With shingles sorted by ascending frequency, two similar sets share at least two shingles in their short prefixes. A
light (small) set enumerates the two-element subsets of its prefix and joins on them. A heavy (large) set scans the
posting list of each prefix shingle and counts overlaps. The size boundary between the two minimises the estimated cost.
Candidates are verified against the full sets; shingles are compared by their 64-bit hashes.

Three exact optimisations keep the join near linear while preserving connectivity:

- Identical sets are deduplicated before the join.
- A set is pruned as soon as it is known to have too many unshared shingles to reach the threshold with any other set.
- When only connected components are needed, each set is first compared with the most central set in its posting lists.
  Sets assigned to the same centre are already connected and are never paired with each other, so a large cluster of
  near duplicates costs one comparison per member. ``join_similar`` skips this step and returns every link.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tendershare.llm import arrays, corpus
from tendershare.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tendershare.operators.components import connected_components
from tendershare.operators.joins import skew_safe_join

# Scanning this many posting list entries costs about as much as creating and shuffling one.
_SCANS_PER_ENTRY = 256
_SIZE_CLASSES_PER_DOUBLING = 4
# The fraction of a set's shingles probed for uniqueness exceeds the pruning cutoff (1 - threshold) by this margin.
_PROBE_MARGIN = Fraction(15, 100)
_EDGES_PER_TASK = 500_000


class SimilarSets(NamedTuple):
    """Full similarity join result. Rows with identical sets form a class, so duplicates are never expanded into pairs.

    ``members`` has ``doc_id, n_shingles, class_id, class_digest, n_links`` for every row. ``class_id`` is the smallest
    id in the class, and ``class_digest`` identifies the class even when ids are null or duplicated. ``n_links`` counts
    the other rows that are similar to this one, including duplicates.

    ``links`` has one row per pair of similar classes, smaller id first: ``class_id, class_digest, other_class_id,
    other_class_digest``, the shared shingle count ``n_shared`` and the Jaccard ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def join_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> SimilarSets:
    """Return all links in the ``find_near_duplicates`` graph. A text without words has no class digest and no links.

    n distinct near duplicates can produce O(n^2) links; ``find_near_duplicates`` is cheaper if only groups are needed.
    """
    similarity = _as_fraction(threshold)
    rows, sets, candidate_sets = _build_set_classes(docs, shingle_words, similarity)
    pairs = corpus.checkpoint(
        _find_all_edges(candidate_sets, similarity, boundary), "similar-pairs"
    )

    vertices = sets.selectExpr(
        "id", "first", "lower(hex(set_digest)) AS class_digest", "copies"
    )
    other_vertices = vertices.toDF(
        "other", "other_first", "other_class_digest", "other_copies"
    )
    symmetric_edges = pairs.selectExpr(
        "stack(2, id, other, other, id) AS (id, other)", "n_shared", "similarity"
    )
    neighbours = skew_safe_join(symmetric_edges, other_vertices, "other")
    links = skew_safe_join(neighbours, vertices, "id").filter("first < other_first")
    links = links.withColumns(
        {"class_id": col("first.doc_id"), "other_class_id": col("other_first.doc_id")}
    )

    set_stats = sets.drop("n").join(
        neighbours.groupBy("id").agg(F.sum("other_copies").alias("n_reached")),
        "id",
        "left",
    )
    members = skew_safe_join(rows, set_stats, "set_digest", "left").selectExpr(
        "doc_id",
        "n AS n_shingles",
        "IF(n > 0, first.doc_id, doc_id) AS class_id",
        "IF(n > 0, lower(hex(set_digest)), NULL) AS class_digest",
        "coalesce(copies - 1, 0) + coalesce(n_reached, 0) AS n_links",
    )
    return SimilarSets(
        members,
        links.select(
            "class_id",
            "class_digest",
            "other_class_id",
            "other_class_digest",
            "n_shared",
            "similarity",
        ),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row.

    Each text becomes a set of ``shingle_words``-word shingles, with A-Z lower-cased; a shorter text is one shingle.
    Two rows are linked if their Jaccard similarity is at least ``threshold``, which must be greater than 0.5.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. A text
    without words is never linked, even to its duplicates. ``boundary`` overrides the minimum size of a heavy set.
    """
    components = _assign_components(docs, shingle_words, threshold, boundary)
    return components.selectExpr(
        "doc_id", "n AS n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` component, preserving all columns."""
    duplicates = _assign_components(docs, shingle_words, threshold, None).filter(
        "component_size > 1"
    )
    members = corpus.checkpoint(
        duplicates.select(*KEY_COLUMNS, col("first.row") == col("row")).toDF(
            *KEY_COLUMNS, "stays"
        ),
        "near-copies",
    )
    representatives = corpus.join_keys(
        corpus.pack_rows(docs), members.filter("stays").select(KEY_COLUMNS), "left_semi"
    )
    return corpus.anti_join_keys(docs, members).union(
        representatives.dropDuplicates(KEY_COLUMNS).select("row.*")
    )


def _as_fraction(threshold: float) -> Fraction:
    similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0.5 < similarity <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    return similarity


def _row_identity() -> Column:
    """Return a struct that uniquely identifies a row and sorts by document id."""
    return struct(*KEY_COLUMNS, "row", "doc_id")


def _build_set_classes(
    docs: DataFrame, width: int, similarity: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set digests, the distinct sets, and the shingles of the candidate sets."""
    texts = corpus.texts(docs, *corpus.key_columns())
    schema = f"doc_id long, {KEY_SCHEMA}, n long, set_digest binary, probes array<long>"
    sketches = corpus.map_texts(
        texts, partial(_sketch_sets, width, 1 - similarity + _PROBE_MARGIN), schema
    )
    rows = corpus.checkpoint(
        sketches.withColumn("row", monotonically_increasing_id()), "shingle-sketches"
    )

    by_set = rows.filter("n > 0").groupBy("set_digest", "n")
    sets = by_set.agg(
        F.min(_row_identity()).alias("first"), F.count("*").alias("copies")
    )
    sets = corpus.checkpoint(sets.withColumn("id", col("first.row")), "distinct-sets")
    return (
        rows.drop("probes"),
        sets,
        _build_shingle_sets(texts, _find_candidate_sets(rows, sets, similarity), width),
    )


def _assign_components(
    docs: DataFrame, width: int, threshold: float, boundary: int | None
) -> DataFrame:
    """Return each row's key, ``row`` number and set size ``n``, with its component's size and ``first`` row."""
    similarity = _as_fraction(threshold)
    rows, sets, candidate_sets = _build_set_classes(docs, width, similarity)
    links = corpus.checkpoint(
        _find_spanning_edges(candidate_sets, similarity, boundary), "links"
    )

    edges = links.selectExpr("string(id)", "string(other)").coalesce(
        1 + links.count() // _EDGES_PER_TASK
    )
    components = connected_components(edges).selectExpr(
        "bigint(node) AS id", "bigint(component) AS component"
    )
    labelled = skew_safe_join(sets, components, "id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    set_components = skew_safe_join(
        labelled.select("set_digest", "component"), component_stats, "component"
    )
    return skew_safe_join(rows, set_components, "set_digest", "left").withColumns(
        {
            "first": coalesce("first", _row_identity()),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _shingle_hashes(width: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, offsets = arrays.flatten(batch["text"])
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    words = arrays.split_words(data, offsets)
    # Pad each text so that one shorter than a shingle still fills a window and needs no special case.
    padded = np.insert(
        arrays.hash_spans(data, words.starts, words.ends),
        np.repeat(words.offsets[1:], width - 1),
        1,
    )
    shingles = arrays.mix64(arrays.hash_windows(padded, width)).view(np.int64)
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(n_words.size)
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[arrays.changes(hashes)] for hashes in sorted_hashes]


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return arrays.list_array(
        np.concatenate(sets),
        arrays.lengths_to_offsets([hashes.size for hashes in sets]),
    )


def _sketch_sets(width: int, share: Fraction, batch: pa.RecordBatch) -> dict:
    """Return each set's size, digest and ``probes``: its shingles in the lowest ``share`` of the hash space."""
    sets = _shingle_hashes(width, batch)
    hash_cutoff = int(share * 2**64) - 2**63
    return {
        "n": [hashes.size for hashes in sets],
        "set_digest": [hashlib.sha256(hashes).digest()[:16] for hashes in sets],
        "probes": _to_list_array(
            [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets]
        ),
    }


def _max_unshared_shingles(similarity: Fraction) -> Column:
    """Return the maximum number of a set's ``n`` shingles that can be missing from a similar set."""
    return expr(
        f"n * {similarity.denominator - similarity.numerator} DIV {similarity.denominator}"
    )


def _meets_threshold(overlap: Column, similarity: Fraction) -> Column:
    """Check whether sets of size ``n`` and ``other_n`` with the given overlap meet the Jaccard threshold."""
    numerator, denominator = similarity.as_integer_ratio()
    return (
        overlap * (numerator + denominator) >= (col("n") + col("other_n")) * numerator
    )


def _find_candidate_sets(
    rows: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``id, n`` and the key of sets that may match. All sets probe the same hash range, so counts are exact."""
    duplicates = skew_safe_join(
        rows.select("set_digest", "row"), sets.filter("copies > 1"), "set_digest"
    ).filter("row != id")
    distinct_rows = corpus.join_keys(
        rows,
        corpus.checkpoint(duplicates.select("row"), "equal-sets"),
        "left_anti",
        on=["row"],
    )
    by_shingle = distinct_rows.select(
        "row", explode("probes").alias("shingle")
    ).groupBy("shingle")
    unshared_counts = (
        by_shingle.agg(F.min("row").alias("id"), F.count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("id")
        .count()
    )
    candidate_sets = sets.join(unshared_counts, "id", "left").filter(
        coalesce("count", lit(0)) <= _max_unshared_shingles(similarity)
    )
    return corpus.checkpoint(
        candidate_sets.select("id", "n", *(f"first.{name}" for name in KEY_COLUMNS)),
        "possible-partners",
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_sets: DataFrame, width: int
) -> DataFrame:
    candidate_texts = (
        corpus.join_keys(texts, candidate_sets, "inner")
        .select("id", "n", "text")
        .dropDuplicates(["id"])
    )

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {"shingles": _to_list_array(_shingle_hashes(width, batch))}

    return corpus.checkpoint(
        corpus.map_texts(
            candidate_texts, shingle_batch, "id long, n long, shingles array<long>"
        ),
        "shingle-sets",
    )


def _find_all_edges(
    sets: DataFrame, similarity: Fraction, boundary: int | None
) -> DataFrame:
    """Return every similar pair once. Each set is its own centre, so no pair is skipped."""
    prefixes = corpus.checkpoint(_build_prefixes(sets, similarity), "prefixes")
    boundary = choose_boundary(prefixes) if boundary is None else boundary
    postings = _build_postings(
        prefixes.withColumn("centre", col("id")), boundary, similarity
    )
    return _verified(
        _find_cross_centre_candidates(postings.drop("n_own"), similarity),
        sets,
        similarity,
    )


def _find_spanning_edges(
    sets: DataFrame, similarity: Fraction, boundary: int | None
) -> DataFrame:
    """Return verified ``id, other`` edges with the same connected components as the full similarity graph."""
    prefixes = corpus.checkpoint(_build_prefixes(sets, similarity), "prefixes")
    boundary = choose_boundary(prefixes) if boundary is None else boundary
    candidates = _find_centre_candidates(
        _build_postings(prefixes, boundary, similarity), similarity
    )
    centre_edges = corpus.checkpoint(
        _verified(candidates, sets, similarity).select("id", "other"), "centres"
    )
    with_centres = (
        prefixes.join(centre_edges, "id", "left")
        .withColumn("centre", coalesce("other", "id"))
        .drop("other")
    )
    candidates = _find_cross_centre_candidates(
        _build_postings(with_centres, boundary, similarity).drop("n_own"), similarity
    )
    return centre_edges.union(
        _verified(candidates, sets, similarity).select("id", "other")
    )


def _build_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set's rarest shingles and their counts. Its ``n_own`` unshared shingles rank first but are omitted."""
    postings = sets.select("id", "n", explode("shingles").alias("shingle"))
    # Both join inputs are materialized, so Spark can split partitions skewed by a frequent shingle.
    shared_postings = postings.join(
        corpus.checkpoint(
            postings.groupBy("shingle").count().filter("count > 1"), "counts"
        ),
        "shingle",
    )
    ranked = shared_postings.groupBy("id", "n").agg(
        collect_list(struct("count", "shingle")).alias("shared")
    )
    ranked = ranked.withColumn("n_own", col("n") - size("shared")).filter(
        col("n_own") <= _max_unshared_shingles(similarity)
    )
    prefix_length = (_max_unshared_shingles(similarity) + 2 - col("n_own")).cast("int")
    return ranked.select(
        "id",
        "n",
        "n_own",
        F.slice(sort_array("shared"), 1, prefix_length).alias("prefix"),
    )


def choose_boundary(prefixes: DataFrame) -> int:
    """Return the set size at which switching from subset enumeration to posting list scans minimises the total cost.

    A shingle's count bounds the length of its posting list. A subset's list length is estimated as the geometric mean
    of two extremes: one entry if the shingles are independent, and a shingle's full list if they always co-occur.
    """
    prefix_length = size("prefix").cast("double")
    avg_list_length = (
        aggregate("prefix.count", lit(0.0), lambda acc, count: acc + count)
        / prefix_length
    )
    heavy_cost = prefix_length * (1 + avg_list_length / _SCANS_PER_ENTRY)
    light_cost = (
        prefix_length
        * (prefix_length - 1)
        / 2
        * (1 + sqrt(avg_list_length) / _SCANS_PER_ENTRY)
    )
    size_class = floor(log2("n") * _SIZE_CLASSES_PER_DOUBLING)
    class_costs = sorted(
        prefixes.groupBy(size_class).agg(F.sum(light_cost - heavy_cost)).collect()
    )
    boundaries = [
        math.ceil(2 ** ((class_idx + 1) / _SIZE_CLASSES_PER_DOUBLING))
        for class_idx, _ in class_costs
    ]
    return min(
        [
            (0.0, 0),
            *zip(accumulate(extra_cost for _, extra_cost in class_costs), boundaries),
        ]
    )[1]


def _build_postings(
    prefixes: DataFrame, boundary: int, similarity: Fraction
) -> DataFrame:
    """Build each set's inverted index postings. A shared subset counts as two ``votes``, and a shared shingle as one.

    ``room`` is an upper bound on the overlap with a set that shares at most one shingle before the posting's last
    shingle. Light sets that are large enough to match a heavy set get both subset and shingle postings.
    """
    shingles = col("shingles")

    def make_posting(key: Column, position: Column, votes: int) -> Column:
        max_overlap = least(col("n"), col("n") - col("n_own") - position + 1)
        return struct(
            key.alias("list"), max_overlap.alias("room"), lit(votes).alias("votes")
        )

    def make_subset_postings(last: Column, position: Column) -> Column:
        return transform(
            F.slice(shingles, 1, position),
            lambda first: make_posting(xxhash64(first, last), position, 2),
        )

    subset_postings = when(
        col("n") < boundary, flatten(transform(shingles, make_subset_postings))
    ).otherwise(array())
    shingle_postings = transform(
        shingles, lambda shingle, position: make_posting(shingle, position, 1)
    )
    shingle_postings = when(
        col("n") >= math.ceil(similarity * boundary), shingle_postings
    ).otherwise(array())
    return prefixes.withColumn("shingles", col("prefix.shingle")).select(
        *(name for name in prefixes.columns if name != "prefix"),
        inline(concat(subset_postings, shingle_postings)),
    )


def _find_centre_candidates(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Pick at most one candidate per set: of its posting lists' centres, the one with the lowest unshared fraction."""
    centre_rank = expr(
        "struct(n_own / n AS oddness, id AS other, n AS other_n, room AS other_room)"
    )
    list_centres = (
        postings.groupBy("list")
        .agg(F.min(centre_rank).alias("leader"))
        .select("list", "leader.*")
    )
    pairs = skew_safe_join(postings, list_centres, "list").filter("id != other")
    candidates = pairs.filter(_meets_threshold(least("room", "other_room"), similarity))
    return candidates.groupBy("id").agg(
        F.min(struct("oddness", "other")).other.alias("other")
    )


def _find_cross_centre_candidates(
    postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the candidate pairs whose sets have different centres.

    Only sets outside a posting list's largest group scan that list, and only if their overlap bound meets the threshold.
    """
    groups = postings.groupBy("list", "centre").agg(
        F.count("*").alias("size"), F.min("n").alias("n")
    )
    list_stats = groups.groupBy("list").agg(
        F.max(struct("size", "centre")).centre.alias("largest"),
        F.min("n").alias("other_n"),
        F.count("*").alias("n_groups"),
    )
    eligible_postings = skew_safe_join(
        postings, list_stats.filter("n_groups > 1"), "list"
    ).filter(_meets_threshold(col("room"), similarity))
    eligible_postings = corpus.checkpoint(
        eligible_postings.select(*postings.columns, expr("centre != largest AS scans")),
        "mixed-lists",
    )
    other_postings = eligible_postings.selectExpr(
        "list",
        "id AS other",
        "n AS other_n",
        "room AS other_room",
        "centre AS other_centre",
        "scans AS other_scans",
    )
    pairs = skew_safe_join(
        eligible_postings.filter("scans"), other_postings, "list"
    ).filter("centre != other_centre")
    pairs = pairs.filter("NOT other_scans OR id < other").filter(
        _meets_threshold(least("room", "other_room"), similarity)
    )
    pair_votes = (
        pairs.groupBy(least("id", "other"), greatest("id", "other"))
        .sum("votes")
        .toDF("id", "other", "votes")
    )
    return pair_votes.filter("votes >= 2").drop("votes")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``id, other, n_shared, similarity`` for the pairs whose full shingle sets meet the threshold."""
    joined = skew_safe_join(
        skew_safe_join(pairs, sets, "id"),
        sets.toDF("other", "other_n", "other_shingles"),
        "other",
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    similar_pairs = joined.withColumn("n_shared", overlap).filter(
        _meets_threshold(col("n_shared"), similarity)
    )
    return similar_pairs.selectExpr(
        "id", "other", "n_shared", "n_shared / (n + other_n - n_shared) AS similarity"
    )
