"""Nearest-centroid language identification, with multiple centroids per language and outlier rejection.

Each text is an L2-normalized TF-IDF vector of hashed letter 1- to 3-grams, with square-root term frequencies. Document
frequencies and rejection thresholds are fitted on all labelled texts; only clustering uses a bounded sample. Training
texts are deduplicated, so duplicates cannot bias the model. Prediction requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tendershare.llm import arrays, characters, corpus
from tendershare.llm.corpus import KEY_SCHEMA

UNDETERMINED = "und"

_BUCKET_BITS, _LONGEST_GRAM = 15, 3
_N_BUCKETS = 1 << _BUCKET_BITS
# Limit the model size: each centroid takes 128 KB, and the model is sent to every executor.
_MAX_CENTROIDS = 1024
# Short texts are far from every centroid, so thresholds are fitted per size class (binned count of distinct n-grams).
_SIZE_CLASSES = 2 * _BUCKET_BITS + 1
_MIN_CLASS_ROWS = 10
# The rejection threshold is this many standard deviations below the mean score, clipped to these fractions of the mean.
_DEVIATIONS, _FLOOR_SHARES = 6, (0.25, 0.7)


class SparseVectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities by vector and ``centroids`` column. Both inputs must be L2-normalized."""
        bounds = zip(self.offsets, self.offsets[1:])
        return np.array(
            [
                self.values[a:b] @ centroids.take(self.buckets[a:b], axis=0)
                for a, b in bounds
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Column ``i`` of ``centroids`` belongs to ``languages[i]``. ``floors`` holds the minimum accepted cosine similarity
    for each size class.
    """

    is_letter: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def predict(self, batch: pa.RecordBatch) -> dict:
        """Return the prediction columns of ``identify_languages``, plus each text's ``size_class``."""
        vectors = _compute_tfidf_vectors(self.is_letter, self.idf, batch)
        ngram_counts = np.diff(vectors.offsets)
        size_class = (2 * np.log2(np.maximum(ngram_counts, 1))).astype(int)
        cosines = np.column_stack(
            [vectors.cosines(self.centroids), np.zeros(ngram_counts.size)]
        )
        nearest = np.where(ngram_counts > 0, cosines.argmax(axis=1), -1)
        score = cosines.max(axis=1).clip(0, 1)
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[nearest],
            "score": score.round(6),
            "rejected": (ngram_counts == 0) | (score < self.floors[size_class]),
            "size_class": size_class,
        }


def fit_languages(
    labelled: DataFrame, centroids_per_language: int = 4, sample_rows: int = 1000
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``lang``, clustering at most ``sample_rows`` per language."""
    valid_rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    deduplicated = _deduplicate_texts(valid_rows)
    rows = deduplicated.select("text", explode("langs").alias("lang"))
    texts = deduplicated.select("text")
    is_letter = characters.letters()
    idf = _inverse_document_frequencies(texts, is_letter)

    def vectorize(batch: pa.RecordBatch) -> dict:
        buckets, values, offsets = _compute_tfidf_vectors(is_letter, idf, batch)
        return {
            "buckets": arrays.list_array(buckets, offsets),
            "values": arrays.list_array(values, offsets),
        }

    sample = _sample_per_language(
        rows, sample_rows, _MAX_CENTROIDS // centroids_per_language
    )
    vectors = corpus.map_texts(
        sample,
        vectorize,
        "lang string, draw double, buckets array<int>, values array<float>",
    )

    def fit_kmeans(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw").slice(0, sample_rows)
        buckets, values = (
            group[name].combine_chunks() for name in ("buckets", "values")
        )
        offsets = arrays.lengths_to_offsets(buckets.value_lengths().to_numpy())
        lang_vectors = SparseVectors(
            buckets.flatten().to_numpy(), values.flatten().to_numpy(), offsets
        )
        serialized = [
            centroid.tobytes()
            for centroid in _spherical_k_means(lang_vectors, centroids_per_language).T
        ]
        return pa.table(
            {"lang": group["lang"].take([0] * len(serialized)), "centroid": serialized}
        )

    fitted = (
        vectors.filter("size(buckets) > 0")
        .groupBy("lang")
        .applyInArrow(fit_kmeans, "lang string, centroid binary")
    )
    fitted = sorted(fitted.collect())
    centroids = (
        np.frombuffer(b"".join(row.centroid for row in fitted), np.float32)
        .reshape(-1, _N_BUCKETS)
        .T.copy()
    )
    model = LanguageModel(
        is_letter, idf, centroids, [row.lang for row in fitted], np.zeros(_SIZE_CLASSES)
    )
    return replace(model, floors=_fit_rejection_thresholds(texts, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id, lang_pred, score, rejected``.

    ``score`` is the cosine similarity to the nearest centroid; ties between languages are broken alphabetically. A text
    is ``rejected`` if it scores far below labelled texts of similar size, but is still assigned the nearest language.
    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. A model fitted on no labelled
    text predicts ``und`` for every text, and rejects only null texts and texts without letters.
    """
    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return corpus.map_texts(corpus.texts(docs), model.predict, schema)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    texts = corpus.texts(docs, *corpus.key_columns())
    predictions = corpus.map_texts(
        texts, model.predict, f"{KEY_SCHEMA}, rejected boolean"
    )
    return corpus.anti_join_keys(
        docs, corpus.checkpoint(predictions.filter("rejected"), "rejected")
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its labels in ``langs``. Only texts with a repeated hash are grouped."""
    rows = labelled.select(
        corpus.text_bytes(), col("lang").cast("string").alias("lang")
    )
    hashed = rows.withColumn("text_hash", xxhash64("text"))
    keys = ["text_hash"]
    repeated_hashes = corpus.checkpoint(
        hashed.groupBy(keys).count().filter("count > 1").select(keys), "repeated-hashes"
    )
    unique, duplicates = (
        corpus.join_keys(hashed, repeated_hashes, how, keys)
        for how in ("left_anti", "inner")
    )
    merged = corpus.checkpoint(
        duplicates.groupBy("text").agg(collect_set("lang").alias("langs")),
        "repeated-texts",
    )
    return unique.select("text", array("lang").alias("langs")).union(merged)


def _count_ngrams(is_letter: np.ndarray, batch: pa.RecordBatch) -> SparseVectors:
    """Count hashed n-grams per text. Runs of non-letters act as a single space, and n-grams never span two words."""
    code_points, offsets = characters.code_points(
        [f" {text.casefold()} " for text in corpus.decode_texts(batch)]
    )
    is_alpha = np.append(is_letter.take(code_points), [False] * _LONGEST_GRAM)
    code_points = np.append(code_points, np.zeros(_LONGEST_GRAM, np.uint32)) * is_alpha
    size = offsets[-1]
    key_type = np.min_scalar_type(max(batch.num_rows, 2) << _BUCKET_BITS)
    row_prefixes = np.repeat(
        np.arange(batch.num_rows, dtype=key_type) << _BUCKET_BITS, np.diff(offsets)
    )
    keys, hashes = [], np.zeros(size, np.uint32)
    for shift, mask in enumerate(
        (
            is_alpha[:size],
            is_alpha[:size] | is_alpha[1 : size + 1],
            is_alpha[1 : size + 1],
        )
    ):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[shift : size + shift] + 1
        ) * np.uint32(0x9E3779B1)
        keys.append((row_prefixes | hashes >> (32 - _BUCKET_BITS)).compress(mask))
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(arrays.changes(keys))
    unique_keys = keys[run_starts].astype(np.int64)
    offsets = np.searchsorted(
        unique_keys >> _BUCKET_BITS, np.arange(batch.num_rows + 1)
    )
    return SparseVectors(
        unique_keys & (_N_BUCKETS - 1), np.diff(run_starts, append=keys.size), offsets
    )


def _compute_tfidf_vectors(
    is_letter: np.ndarray, idf: np.ndarray, batch: pa.RecordBatch
) -> SparseVectors:
    buckets, counts, offsets = _count_ngrams(is_letter, batch)
    values = np.sqrt(counts) * idf[buckets]
    rows = arrays.parent_indices(offsets)
    return SparseVectors(
        buckets,
        (values / np.sqrt(np.bincount(rows, values**2))[rows]).astype(np.float32),
        offsets,
    )


def _inverse_document_frequencies(
    texts: DataFrame, is_letter: np.ndarray
) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition counts. An extra bucket holds the total document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(_N_BUCKETS + 1, np.int64)
        for batch in corpus.slice_batches(batches):
            counts += np.bincount(
                _count_ngrams(is_letter, batch).buckets, minlength=counts.size
            )
            counts[-1] += batch.num_rows
        yield {"bucket": np.flatnonzero(counts), "n_texts": counts[counts > 0]}

    totals = (
        corpus.map_batches(texts, count_partition, "bucket long, n_texts long")
        .groupBy("bucket")
        .sum("n_texts")
    )
    counts = np.ones(_N_BUCKETS + 1)
    for bucket, n_texts in totals.collect():
        counts[bucket] += n_texts
    return 1 + np.log(counts[-1] / counts[:-1])


def _sample_per_language(
    rows: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    """Sample slightly more than ``sample_rows`` distinct texts per language, adding the sampling key as ``draw``."""
    counts = rows.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; use fewer centroids per language"
        )
    fractions = create_map(
        *(
            lit(value)
            for lang, count in counts
            for value in (lang, 1.2 * sample_rows / count)
        )
    )
    hashed = rows.withColumn("draw", pmod(xxhash64("text"), lit(2**52)) / 2**52)
    fraction = fractions.cast("map<string, double>")[col("lang")]
    return hashed.filter(col("draw") < fraction).dropDuplicates(["lang", "draw"])


def _spherical_k_means(vectors: SparseVectors, k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as columns, iterating from a round-robin assignment to convergence."""
    rows = arrays.parent_indices(vectors.offsets)
    assignments = np.arange(vectors.offsets.size - 1) % k
    best_score = -math.inf
    while True:
        sums = np.bincount(
            vectors.buckets * k + assignments[rows], vectors.values, _N_BUCKETS * k
        ).reshape(-1, k)
        sums = sums[:, sums.any(axis=0)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cosines = vectors.cosines(centroids)
        if cosines.max(axis=1).mean() <= best_score + 1e-5:
            return centroids
        assignments = cosines.argmax(axis=1)
        best_score = cosines.max(axis=1).mean()


def _fit_rejection_thresholds(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the minimum accepted cosine similarity for each size class.

    A class with too few texts inherits the threshold of the next smaller class. Below the smallest class with enough
    texts, that class's lower bound is scaled down with the square root of the size, as cosine similarity is.
    """
    scored = corpus.map_texts(texts, model.predict, "size_class int, score double")
    class_stats = scored.groupBy("size_class").agg(
        F.count("*"), F.mean("score"), stddev_pop("score")
    )
    thresholds = np.zeros(_SIZE_CLASSES)
    for size_class, n_rows, mean, stddev in sorted(class_stats.collect()):
        if n_rows >= _MIN_CLASS_ROWS:
            lower_bound, upper_bound = (fraction * mean for fraction in _FLOOR_SHARES)
            if not thresholds.any():
                thresholds[:size_class] = lower_bound * 2 ** (
                    np.arange(-size_class, 0) / 4
                )
            thresholds[size_class:] = np.clip(
                mean - _DEVIATIONS * stddev, lower_bound, upper_bound
            )
    return thresholds
