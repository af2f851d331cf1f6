"""Sequential registry file reader built on the standard ``csv`` module, used as a reference for the parallel reader."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq

from tendershare.sources.schemas import ShardKind

csv.field_size_limit(1 << 30)


def detect_encoding(content: bytes) -> str:
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16LE" if content[0] == 0xFF else "UTF-16BE"
    is_utf8 = content.decode("utf-8", "ignore").encode() == content
    return "UTF-8" if is_utf8 and not content.isascii() else "ISO-8859-1"


def decode_content(content: bytes, encoding: str | None = None) -> str:
    return content.decode(encoding or detect_encoding(content)).removeprefix("\ufeff")


def parse_records(
    content: bytes, encoding: str | None = None
) -> tuple[list[list[str]], int | None]:
    """Return all non-empty records and the most common field count, preferring the larger count on ties."""
    records = [
        row
        for row in csv.reader(
            io.StringIO(decode_content(content, encoding), newline=""), delimiter=";"
        )
        if row
    ]
    width_counts = Counter(map(len, records))
    return records, max(
        width_counts, key=lambda width: (width_counts[width], width), default=None
    )


def parse_table_rows(files: dict[str, bytes], kind: ShardKind) -> list[dict]:
    """Parse the files of one shard kind into table rows, skipping records with an unexpected field count."""
    rows = []
    for name in filter(kind.matches, files):
        records, width = parse_records(files[name], kind.encoding)
        for fields in (
            dict(enumerate(record)) for record in records if len(record) == width
        ):
            rows.append(
                {
                    "file_name": name,
                    **{
                        column: fields.get(n) or None
                        for n, column in kind.layout.items()
                    },
                }
            )
    return rows


def read_packed_files(data_dir: str, table: str = "registry_files") -> dict[str, bytes]:
    return dict(zip(*pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()))
