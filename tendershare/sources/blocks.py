"""Encoding and record boundary detection for a byte range of a ``;``-separated file. Spark parses the records.

A double quote opens a quoted field only at the start of the field. Quoted separators and line breaks are treated as
data. Records end in LF or CRLF. All operations are vectorized over byte arrays.
"""

import codecs

import numpy as np
import pyarrow as pa

UTF_8 = "UTF-8"
_BYTE_ORDER_MARKS = {
    "UTF-16LE": codecs.BOM_UTF16_LE,
    "UTF-16BE": codecs.BOM_UTF16_BE,
    UTF_8: codecs.BOM_UTF8,
}
_UTF16_DTYPES = {"UTF-16LE": "<u2", "UTF-16BE": ">u2"}
_QUOTE, _SEPARATOR, _LF, _CR = b'";\n\r'
_LOOKAHEAD_BYTES = 1 << 16
_MAX_RECORD_BYTES = 1 << 29


def detect_utf16_encoding(file: pa.NativeFile) -> str | None:
    """Return the UTF-16 variant indicated by the file's byte-order mark (BOM), or None if it has no UTF-16 BOM."""
    prefix = file.read_at(2, 0)
    return next(
        (
            encoding
            for encoding in _UTF16_DTYPES
            if prefix == _BYTE_ORDER_MARKS[encoding]
        ),
        None,
    )


def try_decode(data: bytes, encoding: str) -> str | None:
    """Decode ``data``, or return None if it is not valid in the given encoding."""
    try:
        return data.decode(encoding)
    except UnicodeDecodeError:
        return None


def strip_bom(data: bytes, encoding: str, start: int) -> bytes:
    """Strip the byte-order mark if ``data`` was read from the start of the file."""
    return data if start else data.removeprefix(_BYTE_ORDER_MARKS.get(encoding, b""))


def read_lines(file: pa.NativeFile, start: int, end: int, encoding: str) -> bytes:
    """Read the complete lines that start in the byte range. Adjacent ranges never duplicate or drop a line."""
    dtype = np.dtype(_UTF16_DTYPES.get(encoding, "u1"))
    size = file.size()

    def find_line_start(offset: int, limit: int) -> int:
        for position in range(offset - dtype.itemsize, limit, _LOOKAHEAD_BYTES):
            chunk = file.read_at(_LOOKAHEAD_BYTES, position)
            newlines = np.flatnonzero(
                np.frombuffer(chunk, dtype, len(chunk) // dtype.itemsize) == _LF
            )
            if newlines.size:
                return position + (int(newlines[0]) + 1) * dtype.itemsize
        return size

    end = min(end, size)
    read_start = find_line_start(start, end) if start else 0
    return (
        file.read_at(
            (find_line_start(end, size) if end < size else size) - read_start,
            read_start,
        )
        if read_start < end
        else b""
    )


def read_text(file: pa.NativeFile, start: int, end: int, encoding: str) -> np.ndarray:
    """Read the lines that start in the byte range as a UTF-8 byte array."""
    data = strip_bom(read_lines(file, start, end, encoding), encoding, start)
    return np.frombuffer(data.decode(encoding, "replace").encode(), np.uint8)


def compute_quote_states(text: np.ndarray, starts_quoted: bool) -> np.ndarray:
    """Return an in-quotes mask for a block of complete lines, with one entry per byte plus one for the end state.

    Only odd-length runs of quotes affect the state. A run that follows a separator or line ending toggles it;
    any other resets it to unquoted, whether it closes a field or is a stray quote in the middle of one.
    """
    quote_offsets = np.flatnonzero(text == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) != 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=quote_offsets.size) & 1 == 1]
    ]
    prev_bytes = text[odd_run_offsets - 1]
    is_toggle = (
        (prev_bytes == _SEPARATOR) | (prev_bytes == _LF) | (odd_run_offsets == 0)
    )
    run_numbers = np.arange(1, odd_run_offsets.size + 1)
    consecutive_toggles = run_numbers - np.maximum.accumulate(
        np.where(is_toggle, -int(starts_quoted), run_numbers)
    )
    states = np.append(starts_quoted, consecutive_toggles & 1 == 1)
    return np.repeat(states, np.diff(odd_run_offsets, prepend=0, append=text.size + 1))


def summarize_block(text: np.ndarray, starts_quoted: bool, is_last_block: bool) -> dict:
    """Summarize the record structure of a block of complete lines, given its initial quote state.

    ``head`` and ``tail`` count the separators in the records continued from the previous block and into the next one;
    both are null if no record ends in this block. ``widths`` is a histogram of field counts for the records in between.
    """
    in_quotes = compute_quote_states(text, starts_quoted)
    starts, ends, separator_counts = _find_record_bounds(text, in_quotes)
    has_open_record = bool(in_quotes[-1]) and not is_last_block
    complete_records = slice(int(starts_quoted), starts.size - has_open_record)
    has_record_end = starts.size > has_open_record
    histogram = np.unique(
        separator_counts[complete_records][(ends > starts)[complete_records]] + 1,
        return_counts=True,
    )
    return {
        "stays_open": has_open_record,
        "separators": separator_counts.sum(),
        "head": separator_counts[0] if starts_quoted and has_record_end else None,
        "tail": separator_counts[-1] if has_record_end else None,
        "widths": list(zip(*histogram)),
    }


def read_records(
    file: pa.NativeFile, start: int, end: int, encoding: str, starts_quoted: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the records that start in the byte range and their field counts.

    Reads past the end of the range if needed to complete the last record. Empty lines are skipped.
    """
    text = read_text(file, start, end, encoding)
    if starts_quoted:
        text = text[_find_open_record_end(text) or text.size :]
    in_quotes = compute_quote_states(text, False)
    chunks = [text]
    read_size = _LOOKAHEAD_BYTES
    has_open_record = in_quotes[-1]
    while has_open_record and end < file.size():
        if read_size > _MAX_RECORD_BYTES:
            raise ValueError(
                f"A quote opened after byte {start} is still not closed at byte {end}"
            )
        chunk = read_text(file, end, end + read_size, encoding)
        record_end = _find_open_record_end(chunk)
        chunks.append(chunk[:record_end])
        has_open_record = record_end is None
        end = end + read_size
        read_size = read_size * 2
    if len(chunks) > 1:
        text = np.concatenate(chunks)
        in_quotes = compute_quote_states(text, False)
    starts, ends, separator_counts = _find_record_bounds(text, in_quotes)
    offsets = np.column_stack([starts, ends]).astype(np.int32)
    non_empty = np.flatnonzero(ends > starts)
    records_and_line_ends = pa.StringArray.from_buffers(
        offsets.size - 1, pa.py_buffer(offsets), pa.py_buffer(text)
    )
    return records_and_line_ends.take(2 * non_empty), separator_counts[non_empty] + 1


def _find_open_record_end(text: np.ndarray) -> int | None:
    ends = np.flatnonzero((text == _LF) & ~compute_quote_states(text, True)[:-1])
    return int(ends[0]) + 1 if ends.size else None


def _find_record_bounds(
    text: np.ndarray, in_quotes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on unquoted line endings and return each segment's start, end and unquoted separator count."""
    newlines, separators = (
        np.flatnonzero((text == byte) > in_quotes[:-1]) for byte in (_LF, _SEPARATOR)
    )
    starts = np.append(0, newlines + 1)
    ends = np.append(newlines, text.size)
    non_empty = ends > starts
    ends[non_empty] -= text[ends[non_empty] - 1] == _CR
    return starts, ends, np.diff(separators.searchsorted(ends), prepend=0)
