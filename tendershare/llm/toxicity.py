"""Scores toxicity with cumulative-link ordinal regression on the hashed words and stems of the whole text.

Spark draws a bounded sample of the labeled documents, counts their words per grade, and selects those associated with
the grade as features. A single task fits the regression on the resulting sparse rows. Scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
)

from tendershare.llm import arrays, characters, corpus, ordinal_regression

_FEATURE_BITS, _STEM_LENGTH = 24, 5
# Minimum effect size: in a large sample, even a negligible association is significant for a common word.
_MIN_DEVIANCE_PER_TEXT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model: a weight for each of the sorted ``features``, and thresholds between ascending ``grades``."""

    in_word: np.ndarray
    grades: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def rows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize texts in CSR format: indices of known features, log-scaled counts, and row offsets."""
        features, counts, offsets = _count_words(self.in_word, batch)
        indices = self.features.searchsorted(features)
        known = np.flatnonzero(np.append(self.features, -1)[indices] == features)
        return indices[known], 1 + np.log(counts[known]), known.searchsorted(offsets)

    def predict(self, batch: pa.RecordBatch) -> dict:
        """Compute the prediction columns of ``score_toxicity`` for a batch."""
        indices, values, offsets = self.rows(batch)
        scores = np.bincount(
            arrays.parent_indices(offsets),
            values * self.weights[indices],
            batch.num_rows,
        )
        cdf = ordinal_regression.cumulative_probabilities(scores, self.thresholds)
        probabilities = np.diff(cdf)
        median = self.grades[(cdf[:, 1:] >= 0.5).argmax(axis=1)]
        return {
            "toxic": median > 0,
            "grade": median,
            "toxic_probability": (probabilities @ (self.grades > 0)).round(6),
            "expected_severity": (probabilities @ self.grades).round(6),
        }


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    sample_rows: int = 50_000,
    min_deviance: float = 10.83,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents with a ``grade``: 0 is harmless, and higher is more toxic.

    Rows of ``grades`` with a null id or grade are ignored, and a document with several grades uses the highest.
    ``min_deviance`` is the G statistic required to select a word as a feature (p = 0.001 by default), and ``penalty``
    is the regularization strength. Given a single grade, the model always predicts it; given none, it predicts 0.
    """
    doc_grades = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(expr("int(max(grade)) AS grade"))
    )
    sampled_grades = corpus.bounded_sample(doc_grades, sample_rows, "doc_id")
    labeled_docs = corpus.texts(docs).join(broadcast(sampled_grades), "doc_id")
    sample = corpus.checkpoint(
        labeled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text")),
        "graded-sample",
    )
    grade_counts = dict(sample.groupBy("grade").count().collect())
    model = ToxicityModel(
        characters.word_character_mask(),
        np.array(sorted(grade_counts) or [0]),
        *np.zeros((3, 0), int),
    )
    if len(grade_counts) < 2:
        return model
    model = replace(
        model,
        features=_select_features(sample, model.in_word, grade_counts, min_deviance),
    )

    def vectorize(batch: pa.RecordBatch) -> dict:
        indices, values, offsets = model.rows(batch)
        return {
            "numbers": arrays.list_array(indices, offsets),
            "values": arrays.list_array(values, offsets),
        }

    def fit_regression(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        indices, values = (
            table[name].combine_chunks() for name in ("numbers", "values")
        )
        offsets = arrays.lengths_to_offsets(indices.value_lengths())
        ranks = model.grades.searchsorted(table["grade"])
        flat_arrays = indices.flatten().to_numpy(), values.flatten().to_numpy()
        weights, thresholds = ordinal_regression.fit(
            *flat_arrays, offsets, ranks, model.features.size, penalty
        )
        return pa.table({"weights": [weights], "thresholds": [thresholds]})

    training = corpus.map_texts(
        sample,
        vectorize,
        "doc_id long, grade int, numbers array<int>, values array<float>",
    )
    fitted = (
        training.groupBy()
        .applyInArrow(fit_regression, "weights array<double>, thresholds array<double>")
        .first()
    )
    return replace(
        model, weights=np.array(fitted.weights), thresholds=np.array(fitted.thresholds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, toxic, grade, toxic_probability, expected_severity`` for every row.

    ``expected_severity`` is the mean and ``grade`` the median of the predicted distribution; ties take the lower grade.
    A text is ``toxic`` if that grade is above 0. Null and empty texts are scored as texts with no known words.
    """
    schema = "doc_id long, toxic boolean, grade int, toxic_probability double, expected_severity double"
    return corpus.map_texts(corpus.texts(docs), model.predict, schema)


def _count_words(
    word_char_mask: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed features, their counts, and the row offsets into both arrays."""
    hashes, offsets = characters.hash_normalized_words(
        corpus.decode_texts(batch), word_char_mask, _STEM_LENGTH
    )
    features = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    keys, counts = np.unique(
        arrays.parent_indices(offsets) << _FEATURE_BITS | features, return_counts=True
    )
    rows, features = np.divmod(keys, 1 << _FEATURE_BITS)
    return features, counts, rows.searchsorted(np.arange(offsets.size))


def _select_features(
    sample: DataFrame,
    word_char_mask: np.ndarray,
    grade_counts: dict[int, int],
    min_deviance: float,
) -> np.ndarray:
    """Select the features whose grade distribution differs significantly from the overall distribution (G-test)."""

    def build_postings(batch: pa.RecordBatch) -> dict:
        features, _, offsets = _count_words(word_char_mask, batch)
        return {
            "feature": features,
            "grade": batch["grade"].take(arrays.parent_indices(offsets)),
        }

    deviance = lit(0.0)
    for grade, n_docs in grade_counts.items():
        observed = count_if(col("grade") == grade)
        expected = count("*") * n_docs / sum(grade_counts.values())
        deviance += coalesce(2 * observed * log(observed / expected), lit(0.0))
    by_feature = corpus.map_texts(
        sample, build_postings, "feature int, grade int"
    ).groupBy("feature")
    threshold = greatest(lit(min_deviance), _MIN_DEVIANCE_PER_TEXT * count("*"))
    selected = by_feature.agg((deviance >= threshold).alias("tells")).filter("tells")
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())
