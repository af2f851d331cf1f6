"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compression encodings.

Each document seeds a work queue of layers. Each layer is scanned and its encoded spans are decoded into new layers,
until no new layers are produced. Layers map every character to its source offsets, so nested matches are reported
at their position in the original document. No shuffle is required.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tendershare.llm import corpus
from tendershare.llm.characters import character_offsets

KINDS = ("assign", "access", "hex")

# Secret patterns: credential assignments, cloud access key IDs and long hexadecimal strings.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_VALUE_LENGTH = 12

# A percent-encoded character: a two-byte sequence, a three-byte sequence or a single byte.
_URL_ESCAPE = re.compile(
    r"%(?ai:[cd][0-9a-f]%[89ab][0-9a-f]|e[0-9a-f](?:%[89ab][0-9a-f]){2}|[0-9a-f]{2})"
)
# String escape sequences, HTML entities, full-width ASCII and zero-width characters.
_UNICODE_ESCAPE = re.compile(
    r"""[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\["'/\\]"""
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|quot|apos|amp|equals|colon);|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
)
# Standard or URL-safe base64, line-wrapped (PEM, MIME) or single-line. The shortest secret encodes to 22 characters.
_BASE64 = (
    re.compile(
        r"(?<![\w+/-])(?:(?:[\w+/-]{64}|[\w+/-]{76})\r?\n)+[\w+/-]+={0,2}", re.A
    ),
    re.compile(r"(?<![\w+/-])[\w+/-]{22,}={0,2}", re.A),
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")
# Magic bytes of gzip, zlib, bzip2 and xz streams.
_COMPRESSED = re.compile(
    r"(?P<deflate>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
)
# Percent-encoded streams in the same compression formats.
_COMPRESSED_IN_URL = re.compile(
    r"(?:%1[Ff]%8[Bb]%08|x%(?:01|5[Ee]|9[Cc]|[Dd][Aa])|BZh[1-9]1AY%26SY|%[Ff][Dd]7zXZ%00)[\w%.~/+!*'()-]+",
    re.A,
)
_DECOMPRESSORS = {
    "deflate": partial(zlib.decompressobj, zlib.MAX_WBITS | 32),
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
}
# Decoded bytes are treated as noise unless they contain a printable run at least as long as the shortest secret.
_PRINTABLE_RUN = re.compile(rb"(?:[\x20-\x7e]|[\xe2\xef][\x80-\xbf]{2}){16}")
# Base decoding budget and length multiplier, which keep task memory proportional to the longest document.
_ROOM_OF_ANY_TEXT = 64 << 20
_COPIES_OF_A_LONG_TEXT = 32
# Streams that exceed this compression ratio are treated as potential decompression bombs.
_MAX_NORMAL_COMPRESSION_RATIO = 50


class Layer(NamedTuple):
    """Decoded ``text`` with source offsets: character ``i`` maps to ``[starts[i], ends[i])`` in the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]


def scan_secrets(docs: DataFrame, max_expansion: int = 2000) -> DataFrame:
    """Scan documents for secrets and return ``doc_id``, ``secrets`` and ``complete`` for every row.

    Each secret has a ``kind`` from ``KINDS``, ``start`` and exclusive ``end`` code point offsets into the original
    text, and its ``encodings``, outermost first (empty for plaintext). Secrets are sorted by start and kind.
    Null or empty text yields no secrets.

    Nesting depth is unlimited. To guard against decompression bombs, the total size of a document's layers is limited
    to ``max_expansion`` times its length (the default exceeds the maximum ratio of one deflate pass), capped at 64 MB
    plus 32 times its length. If this budget is exceeded, the row has partial results and ``complete`` is false.
    Streams with unusually high compression ratios are processed last, so that a bomb cannot mask other secrets.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        secrets, complete = zip(
            *(find_secrets(text, max_expansion) for text in corpus.decode_texts(batch))
        )
        return {"secrets": secrets, "complete": complete}

    secret_type = (
        "struct<kind: string, start: long, end: long, encodings: array<string>>"
    )
    return corpus.map_texts(
        corpus.texts(docs),
        scan_batch,
        f"doc_id long, secrets array<{secret_type}>, complete boolean",
    )


def find_secrets(text: str, max_expansion: int) -> tuple[list[tuple], bool]:
    """Return the secrets in ``text`` and whether all layers were decoded within the budget."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    queue = deque([Layer(text, offsets[:-1], offsets[1:], ())])
    deferred = deque()
    seen = set()
    secrets = {}
    budget = min(
        max_expansion * len(text),
        _ROOM_OF_ANY_TEXT + _COPIES_OF_A_LONG_TEXT * len(text),
    )
    while queue or deferred:
        layer = (queue or deferred).popleft()
        for kind, start, end in _find_matches(layer.text):
            secrets.setdefault(
                (int(layer.starts[start]), KINDS.index(kind), int(layer.ends[end - 1])),
                layer.encodings,
            )
        for child in _decode_layer(layer, lambda: budget):
            # Deduplicate by content and source span to skip cycles and layers reached via different decoding orders.
            dedup_key = (
                hashlib.sha256(child.text.encode(errors="replace")).digest(),
                child.starts[0],
                child.ends[-1],
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                (deferred if _may_be_decompression_bomb(child) else queue).append(child)
                budget -= len(child.text)
    return [
        (KINDS[kind], start, end, secrets[start, kind, end])
        for start, kind, end in sorted(secrets)
    ], budget >= 0


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    yield from (("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _decode_layer(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Yield the non-empty child layers produced by one decoding step, stopping once the budget is exceeded."""
    decoders = (
        _unescape(layer, "url", _URL_ESCAPE, _decode_url_escape),
        _unescape(layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape),
        _decode_url_streams(layer),
        _decode_base64(layer),
        _decompress(layer, get_budget),
    )
    for decoder in decoders:
        while get_budget() >= 0 and (child := next(decoder, None)):
            if child.text:
                yield child


def _decode_url_escape(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode(errors="replace")


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    return escape[1] if len(escape) == 2 else chr(int(escape[2:], 16))


def _unescape(
    layer: Layer,
    encoding: str,
    pattern: re.Pattern,
    decode_escape: Callable[[str], str],
) -> Iterator[Layer]:
    """Decode escape sequences within their surrounding text, because a secret may be only partially escaped."""
    escapes = [
        (*match.span(), decode_escape(match[0])[:1])
        for match in pattern.finditer(layer.text)
    ]
    if not escapes:
        return
    parts, cursor = [], 0
    keep = np.ones(len(layer.text), bool)
    ends = layer.ends.copy()
    for start, end, decoded in escapes:
        parts += layer.text[cursor:start], decoded
        keep[start + len(decoded) : end], ends[start], cursor = (
            False,
            ends[end - 1],
            end,
        )
    yield Layer(
        "".join(parts) + layer.text[cursor:],
        layer.starts[keep],
        ends[keep],
        (*layer.encodings, encoding),
    )


def _decode_url_streams(layer: Layer) -> Iterator[Layer]:
    """Decode percent-encoded compressed streams as raw bytes, since UTF-8 decoding would corrupt them."""
    if "%" not in layer.text:
        return
    for match in _COMPRESSED_IN_URL.finditer(layer.text):
        data = unquote_to_bytes(match[0].replace("+", " "))
        yield _layer_from_span(data.decode("latin-1"), layer, *match.span(), "url")


def _layer_from_span(
    text: str, parent: Layer, start: int, end: int, encoding: str
) -> Layer:
    """Create a layer in which every character maps to the entire ``[start, end)`` span of ``parent``."""
    starts, ends = (
        np.broadcast_to(offset, len(text))
        for offset in (parent.starts[start], parent.ends[end - 1])
    )
    return Layer(text, starts, ends, (*parent.encodings, encoding))


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 candidate at all four alignments, because it may be prefixed by other letters or a path."""
    wrapped_pattern, single_line_pattern = _BASE64
    matches = list(single_line_pattern.finditer(layer.text))
    if any(len(match[0]) in (64, 76) for match in matches):
        matches += wrapped_pattern.finditer(layer.text)
    encodings = (*layer.encodings, "base64")
    for match in matches:
        encoded = match[0].translate(_TO_STANDARD_BASE64)
        positions = match.start() + np.flatnonzero(
            np.frombuffer(match[0].encode(), np.uint8) > 0x20
        )
        for shift in range(4):
            end = len(encoded) - ((len(encoded) - shift) % 4 == 1)
            data = binascii.a2b_base64(encoded[shift:end] + "==")
            if _PRINTABLE_RUN.search(data) or _is_compressed(data):
                text = _decode_text(data)
                multibyte = len(text) < len(data)
                offsets = (
                    character_offsets(np.frombuffer(data, np.uint8))
                    if multibyte
                    else np.arange(len(data) + 1)
                )
                first = positions[shift + offsets[:-1] * 4 // 3]
                last = positions[shift + (offsets[1:] * 4 - 1) // 3]
                yield Layer(text, layer.starts[first], layer.ends[last], encodings)


def _decompress(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Decompress a layer holding a possibly truncated stream. Every output character maps to the whole stream."""
    if not (magic := _COMPRESSED.match(layer.text)):
        return
    decompressor = _DECOMPRESSORS[magic.lastgroup]()
    try:
        data = decompressor.decompress(
            layer.text.encode("latin-1", "replace"), get_budget() + 1
        )
    except (OSError, zlib.error, lzma.LZMAError):
        return
    text = data.decode("latin-1") if len(data) > get_budget() else _decode_text(data)
    yield _layer_from_span(text, layer, 0, len(layer.text), magic.lastgroup)
    if n_unused := len(decompressor.unused_data):
        yield Layer(
            layer.text[-n_unused:],
            layer.starts[-n_unused:],
            layer.ends[-n_unused:],
            layer.encodings,
        )


def _may_be_decompression_bomb(layer: Layer) -> bool:
    limit = _MAX_NORMAL_COMPRESSION_RATIO * len(layer.text)
    return any(len(child.text) > limit for child in _decompress(layer, lambda: limit))


def _is_compressed(data: bytes) -> bool:
    return bool(_COMPRESSED.match(data[:8].decode("latin-1")))


def _decode_text(data: bytes) -> str:
    """Decode as UTF-8, falling back to Latin-1 (one character per byte) for compressed data or invalid UTF-8."""
    try:
        return data.decode("latin-1" if _is_compressed(data) else "utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")
