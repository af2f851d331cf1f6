"""Code point arrays and Unicode character class lookup tables. Build each table once and pass it to the tasks."""

import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendershare.llm.arrays import binary_array, hash_spans, lengths_to_offsets, runs


def letters() -> np.ndarray:
    """Return a mask of letters, indexed by code point."""
    return _build_lookup_table(pc.utf8_is_alpha)


def numbers() -> np.ndarray:
    """Return a mask of digits and other numeric characters, indexed by code point."""
    return _build_lookup_table(pc.utf8_is_numeric)


def white_space() -> np.ndarray:
    """Return a mask of characters with the Unicode White_Space property, indexed by code point."""
    return _build_lookup_table(
        partial(pc.match_substring_regex, pattern=r"[\t-\r\x85\pZ]")
    )


def word_character_mask() -> np.ndarray:
    """Return a mask of letters, combining marks and numeric characters, indexed by code point."""
    return (
        letters()
        | numbers()
        | _build_lookup_table(partial(pc.match_substring_regex, pattern=r"\pM"))
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of code points and per-text offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each character, followed by the total byte length."""
    return np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), utf8.size)


def hash_normalized_words(
    texts: Sequence[str], word_char_mask: np.ndarray, stem_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, ignoring case and surrounding punctuation, and return the hashes with per-text offsets.

    If ``stem_length`` is set, each longer word's hash is preceded by the hash of its first ``stem_length`` characters.
    """
    codepoints, offsets = code_points([text.casefold() for text in texts])
    starts, ends, word_offsets = runs(word_char_mask.take(codepoints), offsets)
    if stem_length:
        long_idx = np.flatnonzero(ends - starts > stem_length)
        starts, ends = np.insert(starts, long_idx, starts[long_idx]), np.insert(
            ends, long_idx, starts[long_idx] + stem_length
        )
        word_offsets = starts.searchsorted(offsets)
    return hash_spans(codepoints.view(np.uint8), 4 * starts, 4 * ends), word_offsets


def _build_lookup_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[0xD800:0xE000] = (
        0  # Surrogates cannot be encoded as UTF-8 and belong to none of these classes.
    )
    utf8 = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    return predicate(
        binary_array(utf8, character_offsets(utf8)).cast(pa.string())
    ).to_numpy(zero_copy_only=False)
