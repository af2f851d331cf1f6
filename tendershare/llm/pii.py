"""Detect PII with fixed patterns and a semi-Markov conditional random field (CRF).

The CRF scores whole candidate segments on their shape, digits, checksum, boundary tokens and context. Viterbi decoding
then jointly selects all entity boundaries and labels in a text. No shuffle is required.

Candidates are pruned before decoding. Each segment is compared with the non-entity baseline, first using an upper bound
over all labels and then, if that is inconclusive, per label. A segment that scores below the baseline in every context
cannot be part of an optimal segmentation, so decoding runs only on regions with remaining candidates.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tendershare.llm import arrays, characters, corpus, semi_markov
from tendershare.llm.pii_patterns import KINDS, extract_digits, find_patterns, luhn_sum

MAX_ENTITY_TOKENS = 16

_BRACKETED_AT = re.compile(r"[\[(]at[\])]")
_TITLES = frozenset("mr mrs ms dr prof sr sra herr frau mme dear name".split())
# Words that replace symbols in a spelled-out address. Like symbols, each has its own token shape.
_SPELLED_SIGNS = ("at", "dot")
_TOKENS_PER_BLOCK = 1 << 14
# Segments up to this length have few distinct forms, so their scores are cheap to reuse. Does not affect results.
_SHORT_TOKENS = 6
# Pruning tolerance, well above the rounding error of float32 weight sums.
_ROUNDING = 0.01
_FEATURE_BITS = 17
_EPOCHS = 2
_EXAMPLES_PER_STEP = 100
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Semi-Markov CRF with weights per hashed feature and label, and per label transition. Label 0 is non-entity."""

    labels: list[str | None]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterator[np.ndarray]) -> np.ndarray:
        """Score each segment under each label. Non-entity segments are limited to a single token."""
        scores = sum(self.weights.take(feature, axis=0) for feature in features)
        scores[:, 1:, 0] = semi_markov.IMPOSSIBLE_SCORE
        return scores

    def entities(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield the text index, kind, start and end of each predicted entity."""
        tokens = _Tokens(texts)
        end_idx = np.flatnonzero(self._may_end_entity(tokens))
        decode_mask = np.zeros(tokens.text.size, bool)
        # Include the token after each segment so that the outgoing transition is scored.
        for shift in range(1 - MAX_ENTITY_TOKENS, 2):
            decode_mask[(end_idx + shift).clip(0, decode_mask.size - 1)] = True
        token_idx = np.flatnonzero(decode_mask)
        regions = arrays.runs(decode_mask, tokens.offsets)
        offsets = arrays.lengths_to_offsets(regions.ends - regions.starts)

        def score_segments(positions: np.ndarray) -> np.ndarray:
            return self.scores(tokens.features(token_idx[positions]))

        for *bounds, label in semi_markov.best_segments(
            score_segments, self.transitions, offsets, MAX_ENTITY_TOKENS
        ):
            first, last = token_idx[bounds]
            yield tokens.text[first], self.labels[label], tokens.starts[
                first
            ], tokens.ends[last]

    def _may_end_entity(self, tokens: "_Tokens") -> np.ndarray:
        """Flag tokens ending a segment that could beat the non-entity baseline, given best-case adjacent labels."""
        trans = self.transitions.astype(np.float32)
        n_tokens = tokens.text.size
        lookback = MAX_ENTITY_TOKENS - 1
        trans_bound = (
            (trans - trans[:, :1]).max(axis=0)
            + (trans - trans[0]).max(axis=1).clip(min=0)
            + trans[0, 0]
        )
        # Upper bound on a segment's inner score: assume every inner feature has the maximum weight.
        inner_bound = len(tokens.inner_features(np.arange(0))) * self.weights.max()
        is_candidate = np.zeros(n_tokens, bool)
        for start in range(0, n_tokens, _TOKENS_PER_BLOCK):
            block = np.arange(
                start - lookback, min(start + _TOKENS_PER_BLOCK, n_tokens)
            ).clip(min=0)
            opening, closing = (
                self._total(feat[block] for feat in side)
                for side in (tokens.opening, tokens.closing)
            )
            short_scores, form_ids = self._inner_scores(tokens, block, _SHORT_TOKENS)
            baseline = (
                short_scores[0, 0].take(form_ids)
                + opening[0]
                + closing[0]
                + trans[0, 0]
            )
            opening = opening[1:]
            closing = closing[1:] + trans_bound[1:, None]

            # Compute an upper bound by maximising each score component over the labels independently.
            best_short = short_scores[1:].max(axis=0)
            best_opening = opening.max(axis=0)
            upper_bound = np.float32(-np.inf)
            for extent in range(lookback, -1, -1):
                start_slice = slice(lookback - extent, block.size - extent)
                best_inner = (
                    best_short[extent].take(form_ids[lookback:])
                    if extent < _SHORT_TOKENS
                    else inner_bound
                )
                upper_bound = (
                    np.maximum(upper_bound, best_inner + best_opening[start_slice])
                    - baseline[start_slice]
                )
            end_idx = lookback + np.flatnonzero(
                upper_bound + closing[:, lookback:].max(axis=0) > -_ROUNDING
            )

            inner_scores, form_ids = self._inner_scores(
                tokens, block[end_idx], MAX_ENTITY_TOKENS
            )
            gain = np.float32(-np.inf)
            for extent in range(lookback, -1, -1):
                partial_scores = inner_scores[1:, extent].take(
                    form_ids, axis=1
                ) + opening.take(end_idx - extent, axis=1)
                gain = np.maximum(gain, partial_scores) - baseline[end_idx - extent]
            is_candidate[block[end_idx]] = (gain + closing[:, end_idx]).max(
                axis=0
            ) > -_ROUNDING
        return is_candidate

    def _inner_scores(
        self, tokens: "_Tokens", end_idx: np.ndarray, max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return inner feature scores indexed by label, extent and form, and the form ID of each end token."""
        forms = pa.array(tokens.forms[max_tokens][end_idx]).dictionary_encode()
        form_ids = forms.indices.to_numpy().astype(np.intp)
        representatives = np.empty(len(forms.dictionary), np.intp)
        representatives[form_ids] = end_idx
        return self._total(tokens.inner_features(representatives, max_tokens)), form_ids

    def _total(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return np.ascontiguousarray(
            sum(self.weights.take(feature, axis=0) for feature in features).T
        )


def fit_pii(examples: DataFrame, sample_rows: int = 4000) -> PiiModel:
    """Train on at most ``sample_rows`` short annotated texts, maximising the conditional likelihood with AdaGrad.

    Each example has a ``text`` and ``spans`` of ``kind, start, end``; ``pii_examples`` can generate them. Null texts
    are skipped and null ``spans`` are treated as empty. Spans that are too long or overlap an earlier one are ignored.
    """
    valid_examples = examples.select("text", "spans").filter("text IS NOT NULL")
    sample = corpus.bounded_sample(valid_examples, sample_rows, "text").collect()
    labels = [
        None,
        *KINDS,
        *sorted(
            {span.kind for row in sample for span in row.spans or ()}.difference(KINDS)
        ),
    ]
    batch_starts = range(0, len(sample), _EXAMPLES_PER_STEP)
    batches = [
        _encode_examples(sample[start : start + _EXAMPLES_PER_STEP], labels)
        for start in batch_starts
    ]
    weights = np.zeros((1 << _FEATURE_BITS, len(labels)), np.float32)
    model = PiiModel(labels, weights, np.zeros((len(labels),) * 2))
    accumulators = np.full(model.weights.shape, 0.1, np.float32), np.full(
        model.transitions.shape, 0.1
    )
    for tokens, gold_segments, gold_transitions in batches * _EPOCHS:
        features = list(tokens.features(np.arange(tokens.offsets[-1])))
        segments, transitions = semi_markov.expected_counts(
            model.scores(features), model.transitions, tokens.offsets
        )
        segments[gold_segments] -= 1
        last, extent, label = np.nonzero(abs(segments) > 1e-4)
        indices = np.concatenate(
            [
                np.broadcast_to(feature, segments.shape[:2])[last, extent]
                for feature in features
            ]
        )
        indices, inverse = np.unique(
            indices * len(labels) + np.tile(label, len(features)), return_inverse=True
        )
        gradient = np.bincount(
            inverse, np.tile(segments[last, extent, label], len(features))
        )
        _apply_adagrad_update(
            model.weights.ravel(), accumulators[0].ravel(), indices, gradient
        )
        _apply_adagrad_update(
            model.transitions,
            accumulators[1],
            slice(None),
            transitions - gold_transitions,
        )
    return model


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag for pattern
    matches. Model predictions are included unless they are contained in a pattern match. Spans are sorted by start,
    then by kind in model label order. Null or empty texts have no spans.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict:
        return {"spans": list(_detect_spans(corpus.decode_texts(batch), model))}

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return corpus.map_texts(corpus.texts(docs), detect_batch, schema, size=1 << 20)


def _detect_spans(texts: Sequence[str], model: PiiModel) -> Iterator[list[tuple]]:
    predictions = [[] for _ in texts]
    for text_idx, *span in model.entities(texts):
        predictions[text_idx].append(span)
    for text, entities in zip(texts, predictions):
        pattern_spans = sorted(find_patterns(text), key=lambda span: span[1])
        starts = np.array([start for _, start, _ in pattern_spans])
        max_ends = list(
            accumulate((end for _, _, end in pattern_spans), max, initial=0)
        )
        model_spans = [
            span
            for span in entities
            if max_ends[starts.searchsorted(span[1], "right")] < span[2]
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in model_spans
        ]
        yield sorted(
            spans, key=lambda span: (span[1], model.labels.index(span[0]), span[2])
        )


class _Tokens:
    """Word, number and symbol tokens of a batch of texts, with prefix sums for computing segment features."""

    def __init__(self, texts: Sequence[str]):
        starts, ends, tokens = _tokenize(" ".join(texts))
        text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = starts.searchsorted(text_starts)
        self.text = arrays.parent_indices(self.offsets)
        self.starts, self.ends = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )
        features = _token_features(
            tokens.dictionary.to_numpy(zero_copy_only=False)
        ).take(tokens.indices, axis=1)
        (
            self._word,
            self._shape,
            self._outline,
            n_digits,
            even_luhn,
            odd_luhn,
            is_lower,
            self._title,
        ) = features
        self._spaced = np.append(self.starts != np.roll(self.ends, 1), True)
        self._spaced[self.offsets] = True
        self._spaces = self._spaced.cumsum()
        self._digits = arrays.lengths_to_offsets(n_digits)
        self._plain = arrays.lengths_to_offsets(is_lower)
        # Which digits the Luhn check doubles depends on where a segment ends, so keep a prefix sum for each parity.
        luhn_sums = (
            np.where(self._digits[1:] % 2 == parity, even_luhn, odd_luhn)
            for parity in (0, 1)
        )
        self._luhn = np.stack([arrays.lengths_to_offsets(sums) for sums in luhn_sums])
        self.opening, self.closing = self._edge_features()
        # Segments of up to ``n`` tokens have identical inner features if their end tokens have the same ``forms[n]``.
        keys = _hash(
            0,
            (
                self._shape,
                self._outline,
                n_digits,
                even_luhn,
                odd_luhn,
                self._spaced[:-1],
            ),
        )
        self.forms = {
            n: arrays.hash_windows(np.pad(keys, (n - 1, 0)), n)
            for n in (_SHORT_TOKENS, MAX_ENTITY_TOKENS)
        }

    def features(self, end_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each hashed feature for all segments ending at ``end_idx``, indexed by end token and extent."""
        first = np.maximum(end_idx[:, None] - np.arange(MAX_ENTITY_TOKENS), 0)
        yield from self.inner_features(end_idx)
        yield from (feature[first] for feature in self.opening)
        yield from (feature[end_idx, None] for feature in self.closing)

    def inner_features(
        self, end_idx: np.ndarray, max_tokens: int = MAX_ENTITY_TOKENS
    ) -> list[np.ndarray]:
        """Return the subset of ``features`` that depends on all tokens in a segment."""
        last = end_idx[:, None]
        first = np.maximum(last - np.arange(max_tokens), 0)
        extent = last - first
        gap = self._spaced[first + 1] & (first < last)

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return arrays.mix64(
                ((2 * values[first] + gap) * MAX_ENTITY_TOKENS + extent).view(np.uint64)
            ).cumsum(axis=1)

        n_digits = self._digits[last + 1] - self._digits[first]
        parity = self._digits[last + 1] % 2
        passes_luhn = n_digits >= 12
        if passes_luhn.any():
            passes_luhn &= (
                self._luhn[parity, last + 1] - self._luhn[parity, first]
            ) % 10 == 0
        coarse_shape = hash_sequence(self._outline)
        templates = [
            (hash_sequence(self._shape),),
            (coarse_shape,),
            (2 * coarse_shape + passes_luhn,),
            (2 * n_digits.clip(max=30) + passes_luhn,),
            (2 * extent + (n_digits > 0),),
            (self._spaces[last] - self._spaces[first],),
            (
                2 * (self._plain[last + 1] - self._plain[first]).clip(max=6)
                + (n_digits > 0),
            ),
        ]
        return _feature_indices(templates, 0)

    def _edge_features(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the segment-start and segment-end features of each token."""
        idx = np.arange(self.text.size)
        start = self.offsets[self.text]
        end = self.offsets[self.text + 1]

        def get_neighbour(values: np.ndarray, shift: int) -> np.ndarray:
            return np.roll(values, -shift) * (
                idx + shift < end if shift > 0 else idx + shift >= start
            )

        prev_word = get_neighbour(self._word, -1)
        space_before = self._spaced[:-1]
        space_after = self._spaced[1:]
        opening = [
            (self._word,),
            (self._shape, space_before),
            (prev_word,),
            (
                self._outline,
                get_neighbour(self._title, -1) | get_neighbour(self._title, -2),
            ),
            (prev_word, get_neighbour(self._word, -2)),
            (get_neighbour(self._outline, -1), space_before, self._outline),
        ]
        closing = [
            (self._word,),
            (self._shape, space_after),
            (
                self._outline,
                space_after,
                get_neighbour(self._outline, 1),
                get_neighbour(space_before, 2),
            ),
        ]
        return _feature_indices(opening, 100), _feature_indices(closing, 200)


def _hash(seed: int, parts: Iterable[np.ndarray]) -> np.ndarray:
    key = np.uint64(seed << 48)
    for part in parts:
        key = arrays.mix64(key + part.astype(np.uint64, copy=False))
    return key


def _feature_indices(templates: list[tuple], first_seed: int) -> list[np.ndarray]:
    """Hash each feature template's values to row indices in the weight matrix."""
    shift = np.uint64(64 - _FEATURE_BITS)
    return [
        (_hash(seed, parts) >> shift).view(np.int64)
        for seed, parts in enumerate(templates, first_seed)
    ]


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start, end and text of each token.

    A token is a bracketed "at", a run of word characters, or any other non-whitespace character.
    """
    code_points, _ = characters.code_points([text])
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    is_word_char = (np.strings.isalnum(alphabet) | (alphabet == "_")).take(code_points)
    non_space = ~np.strings.isspace(alphabet).take(code_points)
    splits = np.ones(code_points.size + 1, bool)
    splits[1:-1] = ~(is_word_char[:-1] & is_word_char[1:])
    for match in _BRACKETED_AT.finditer(text):
        splits[match.start() + 1 : match.end()] = False
    starts = np.flatnonzero(non_space & splits[:-1])
    ends = np.flatnonzero(non_space & splits[1:]) + 1
    utf8 = np.frombuffer(text.encode(), np.uint8)
    offsets = characters.character_offsets(utf8)
    return (
        starts,
        ends,
        arrays.slice_bytes(utf8, offsets[starts], offsets[ends])
        .cast(pa.string())
        .dictionary_encode(),
    )


def _token_features(tokens: np.ndarray) -> np.ndarray:
    """Return a feature matrix with one column per token.

    The rows are the word, shape and coarse shape hashes, the digit count, both Luhn sums, and flags for lowercase
    words and honorifics.
    """
    is_word = np.fromiter(map(str.isalpha, tokens), bool)
    features = np.empty((8, tokens.size), np.int64)
    features[:, is_word] = _word_features(tokens[is_word].tolist())
    features[:, ~is_word] = np.array(
        [_non_word_features(token) for token in tokens[~is_word]], np.int64
    ).T
    return features


def _word_features(words: list[str]) -> tuple[np.ndarray, ...]:
    def hash_strings(strings: list[str]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, map(str.encode, strings)), np.int64)

    lowercased = list(map(str.lower, words))
    shapes = [
        (
            lower
            if lower in _SPELLED_SIGNS
            else "a" if word.islower() else "Aa" if word.istitle() else "A"
        )
        for word, lower in zip(words, lowercased)
    ]
    shape = hash_strings(shapes)
    is_title = np.array([lower in _TITLES for lower in lowercased], bool)
    return np.broadcast_arrays(
        hash_strings(lowercased),
        shape,
        shape,
        0,
        0,
        0,
        shape == hash_strings(["a"]),
        is_title,
    )


def _non_word_features(token: str) -> tuple[int, ...]:
    digits = extract_digits(token)
    if token == digits:
        shape, coarse_shape = f"9x{min(len(token), 20)}", "9"
    elif len(token) > 1 and token[0] not in "[(":
        coarse_shape = (
            f"{'A' if token.isupper() else 'a'}{min(len(token) - len(digits), 3)}"
        )
        shape = f"{coarse_shape}x{len(token).bit_length()}"
    else:
        shape = coarse_shape = token
    hashes = (
        zlib.crc32(value.encode())
        for value in (shape if digits else token.lower(), shape, coarse_shape)
    )
    return *hashes, len(digits), luhn_sum(digits), luhn_sum(digits + "0"), False, False


def _encode_examples(
    examples: Sequence[Row], labels: list[str | None]
) -> tuple[_Tokens, tuple, np.ndarray]:
    """Return the examples' tokens, gold segment indices and gold transition counts."""
    tokens = _Tokens([row.text for row in examples])
    segments = []
    transition_counts = np.zeros((len(labels),) * 2)
    for row, start, end in zip(examples, tokens.offsets, tokens.offsets[1:]):
        entities = {}
        for span in row.spans or ():
            span_start, span_end = start + tokens.starts[start:end].searchsorted(
                [span.start, span.end]
            )
            if 0 < span_end - span_start <= MAX_ENTITY_TOKENS:
                entities.setdefault(
                    span_start, (span_end - span_start - 1, labels.index(span.kind))
                )
        prev_label = 0
        while start < end:
            extent, label = entities.get(start, (0, 0))
            segments.append((start + extent, extent, label))
            transition_counts[prev_label, label] += 1
            start, prev_label = start + extent + 1, label
    return tokens, tuple(np.array(segments, int).reshape(-1, 3).T), transition_counts


def _apply_adagrad_update(
    weights: np.ndarray, accumulator: np.ndarray, indices, gradient: np.ndarray
) -> None:
    accumulator[indices] += gradient**2
    weights[indices] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[indices])
