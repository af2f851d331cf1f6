"""Parallel reader for headerless registry files of any size.

Spark's CSV source requires one encoding and one column count per scan, and cannot split files with quoted line
breaks or UTF-16 text across tasks. Registry shards vary in all three respects and can be gigabytes in size. This
module splits files into byte ranges (blocks), distributes them across the cluster, and reads each file in two passes:

1. Profile each block. Window functions over a file's blocks then determine its encoding, whether each block starts
   inside a quoted field, and its width (the most frequent field count).
2. Decode each block and split it into records, then split and unquote their fields with Spark's CSV parser.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, from_csv, lit, replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendershare.errors import MissingInputError
from tendershare.sources import blocks
from tendershare.sources.landing import LandedFile, list_files, resolve_filesystem
from tendershare.sources.schemas import LATIN_1, build_string_schema

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 32

_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}
# The CSV parser treats NUL and U+FFFF as end of input, so they are escaped before parsing.
_ESCAPES = [("%", "%25"), ("\x00", "%00"), ("\uffff", "%FF")]
_BLOCK_SUMMARY_TYPE = (
    "struct<stays_open: boolean, separators: bigint, head: bigint, tail: bigint, "
    "widths: array<struct<n_fields: bigint, n_records: bigint>>>"
)


def read_positional_csv(
    spark: SparkSession,
    folder: str,
    pattern: str,
    width: int | None = None,
    encoding: str | None = LATIN_1,
) -> DataFrame:
    """Read the well-formed records from all files matching the glob pattern, as ``file_name, _c0, _c1, ...``.

    ``width`` is the number of columns to return and defaults to that of the widest file. Narrower files are
    padded with nulls. With ``encoding=None``, the encoding is detected per file.
    """
    files = [
        file
        for file in list_files(spark, folder)
        if fnmatchcase(file.file_name, pattern)
    ]
    if not files:
        raise MissingInputError(f"No file matching {pattern} in {folder}")
    if width is None:
        width = (
            _plan_blocks(spark, files, encoding, BLOCK_BYTES)
            .agg(F.max("width"))
            .first()[0]
            or 0
        )
    return accepted(scan_records(spark, files, range(width), encoding))


def apply_layout(records: DataFrame, layout: Mapping[int, str]) -> DataFrame:
    """Select ``file_name`` and the positional columns in ``layout``, renamed accordingly."""
    return records.selectExpr(
        "file_name", *(f"_c{position} AS `{name}`" for position, name in layout.items())
    )


def accepted(records: DataFrame) -> DataFrame:
    """Keep the scanned records whose field count matches their file's width."""
    return records.where("n_fields = width").drop("width", "n_fields", "rejected_text")


def scan_records(
    spark: SparkSession,
    files: Sequence[LandedFile],
    positions: Iterable[int],
    encoding: str | None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read every record in ``files`` as ``file_name, width, n_fields, rejected_text`` and one ``_c<n>`` per position.

    ``rejected_text`` holds the raw record if its field count differs from the file's width, and is null otherwise.
    """

    def read_block_records(file: pa.NativeFile, block: dict) -> list:
        read_args = (
            block[name] for name in ("start", "end", "encoding", "starts_quoted")
        )
        records, n_fields = blocks.read_records(file, *read_args)
        return [
            pa.repeat(block["file_name"], len(records)),
            np.full_like(n_fields, block["width"]),
            n_fields,
            records,
        ]

    plan, positions = _plan_blocks(spark, files, encoding, block_bytes), sorted(
        positions
    )
    records = _map_blocks(
        plan,
        files,
        block_bytes,
        read_block_records,
        "file_name string, width int, n_fields int, record string",
    )
    rejected_expr = "IF(n_fields = width, NULL, record) AS rejected_text"
    columns = (
        "file_name",
        "width",
        "n_fields",
        rejected_expr,
        *(f"_c{position}" for position in positions),
    )
    return _with_parsed_fields(records, positions).selectExpr(*columns)


def detect_encodings(
    spark: SparkSession, files: Sequence[LandedFile], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Scan each file in full and return its ``path, file_name, encoding, n_bytes, n_chars, n_non_ascii``.

    UTF-16 is detected by its byte-order mark (BOM). Other files are UTF-8 if they are valid UTF-8 and not plain ASCII,
    and Latin-1 otherwise. Character counts are null for a file that has a UTF-16 BOM but fails to decode.
    """
    return _aggregate_file_encodings(_inspect_blocks(spark, files, None, block_bytes))


def _with_parsed_fields(records: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Parse each ``record`` as CSV and add a column for each of the given positions.

    The parser misreads a record's first field if it ends in a doubled quote, so an empty field is prepended.
    """

    def apply_replacements(
        text: Column, replacements: Iterable[tuple[str, str]]
    ) -> Column:
        replaced = reduce(
            lambda column, pair: replace(column, *map(lit, pair)), replacements, text
        )
        return when(col("needs_escapes"), replaced).otherwise(text)

    schema = build_string_schema(
        ["lead", *map("_c{}".format, range(max(positions, default=0) + 1))]
    )
    fields = from_csv(
        concat(lit(";"), apply_replacements(col("record"), _ESCAPES)),
        schema,
        _CSV_OPTIONS,
    )
    parsed = records.withColumn(
        "needs_escapes", col("record").rlike(r"[\x00\uFFFF]")
    ).withColumn("fields", fields)
    unescapes = [pair[::-1] for pair in reversed(_ESCAPES)]
    return parsed.select(
        "*",
        *(
            apply_replacements(col(f"fields._c{n}"), unescapes).alias(f"_c{n}")
            for n in positions
        ),
    )


def _plan_blocks(
    spark: SparkSession,
    files: Sequence[LandedFile],
    encoding: str | None,
    block_bytes: int,
) -> DataFrame:
    """Return each block with its encoding, initial quote state and file width, skipping files with no records."""
    file_window = "OVER (PARTITION BY path)"
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # A block either resets the quote state to a fixed value, preserves it, or toggles it. A block's initial state is
    # therefore the state at the last reset, inverted once for each toggling block since then.
    toggle_count = f"zeroifnull(sum(int(unquoted.stays_open AND NOT quoted.stays_open)) {preceding_window})"
    last_reset_state = f"last(IF(unquoted.stays_open = quoted.stays_open, int(quoted.stays_open) + flips, NULL), true) {preceding_window}"
    # For a record that spans blocks, count the separators between the end of the previous record and its own end.
    spanning_field_count = f"before + head - zeroifnull(last(before + separators - tail, true) {preceding_window}) + 1"
    detected_encoding = f"IF({_is_latin1_expr(file_window)}, '{LATIN_1}', candidate)"
    return (
        _inspect_blocks(spark, files, encoding, block_bytes)
        .selectExpr(
            "*",
            f"{toggle_count} AS flips",
            f"{'candidate' if encoding else detected_encoding} AS encoding",
        )
        .selectExpr(
            "*", f"(zeroifnull({last_reset_state}) + flips) % 2 = 1 AS starts_quoted"
        )
        .selectExpr(
            "* EXCEPT (quoted, unquoted)",
            "inline(array(IF(starts_quoted, quoted, unquoted)))",
        )
        .selectExpr("*", f"zeroifnull(sum(separators) {preceding_window}) AS before")
        .selectExpr(
            "*",
            f"struct({spanning_field_count} AS n_fields, bigint(head IS NOT NULL) AS n_records) AS spanning",
        )
        .selectExpr(
            "*", "posexplode(array_append(widths, spanning)) AS (number, counted)"
        )
        .selectExpr(
            "*",
            "sum(counted.n_records) OVER (PARTITION BY path, counted.n_fields) AS n_records",
        )
        .selectExpr(
            "*", f"max(struct(n_records, counted.n_fields)) {file_window} AS commonest"
        )
        .where("number = 0 AND commonest.n_records > 0")
        .selectExpr(
            "path",
            "file_name",
            "start",
            "end",
            "encoding",
            "starts_quoted",
            "commonest.n_fields AS width",
        )
    )


def _inspect_blocks(
    spark: SparkSession,
    files: Sequence[LandedFile],
    encoding: str | None,
    block_bytes: int,
) -> DataFrame:
    """Compute each block's encoding statistics and a summary for each possible initial quote state."""

    def inspect_block(file: pa.NativeFile, block: dict) -> list:
        start, end = block["start"], block["end"]
        candidate_encoding = (
            encoding or blocks.detect_utf16_encoding(file) or blocks.UTF_8
        )
        raw_bytes = blocks.read_lines(file, start, end, candidate_encoding)
        content = blocks.strip_bom(raw_bytes, candidate_encoding, start)
        decoded = blocks.try_decode(content, candidate_encoding)
        utf8_bytes = np.frombuffer(
            (decoded or content.decode(candidate_encoding, "replace")).encode(),
            np.uint8,
        )
        row = (
            *(block[name] for name in ("path", "file_name", "start", "end")),
            candidate_encoding,
            decoded is not None,
            len(decoded or ""),
            np.count_nonzero(utf8_bytes >= 0xC0),
            np.count_nonzero(np.frombuffer(raw_bytes, np.uint8) >= 0x80),
            *(
                blocks.summarize_block(utf8_bytes, quoted, end == file.size())
                for quoted in (False, True)
            ),
        )
        return [[value] for value in row]

    schema = (
        "path string, file_name string, start bigint, end bigint, candidate string, decodes boolean, n_chars bigint, "
        f"n_non_ascii bigint, n_high_bytes bigint, unquoted {_BLOCK_SUMMARY_TYPE}, quoted {_BLOCK_SUMMARY_TYPE}"
    )
    return _map_blocks(
        _split_into_blocks(spark, files, block_bytes),
        files,
        block_bytes,
        inspect_block,
        schema,
    )


def _is_latin1_expr(window: str = "") -> str:
    """Build a SQL predicate over a file's block statistics: no UTF-16 BOM, and either plain ASCII or invalid UTF-8."""
    return f"candidate = '{blocks.UTF_8}' AND NOT (every(decodes) {window} AND sum(n_high_bytes) {window} > 0)"


def _aggregate_file_encodings(block_stats: DataFrame) -> DataFrame:
    is_latin1 = _is_latin1_expr()
    return (
        block_stats.groupBy("path", "file_name", "candidate")
        .agg(
            expr(f"IF({is_latin1}, '{LATIN_1}', candidate) AS encoding"),
            expr("max(end) AS n_bytes"),
            expr(
                f"CASE WHEN {is_latin1} THEN max(end) WHEN every(decodes) THEN sum(n_chars) END AS n_chars"
            ),
            expr(
                f"CASE WHEN {is_latin1} THEN sum(n_high_bytes) WHEN every(decodes) THEN sum(n_non_ascii) END "
                "AS n_non_ascii"
            ),
        )
        .drop("candidate")
    )


def _split_into_blocks(
    spark: SparkSession, files: Sequence[LandedFile], block_bytes: int
) -> DataFrame:
    if block_bytes % 2:
        raise ValueError(
            "block_bytes must be even, so that blocks start on a whole UTF-16 unit"
        )
    listing = pa.table(
        {
            name: [getattr(file, name) for file in files]
            for name in ("path", "file_name", "size")
        }
    )
    return (
        spark.createDataFrame(listing, "path string, file_name string, size bigint")
        .selectExpr(
            "*", f"explode(sequence(0, greatest(size - 1, 0), {block_bytes})) AS start"
        )
        .selectExpr(
            "path", "file_name", "start", f"least(start + {block_bytes}, size) AS end"
        )
    )


def _map_blocks(
    plan: DataFrame,
    files: Sequence[LandedFile],
    block_bytes: int,
    read_block: Callable[[pa.NativeFile, dict], list],
    schema: str,
) -> DataFrame:
    """Distribute blocks evenly across tasks and map each one to the columns returned by ``read_block``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache, buffer = {}, []
        for block in (block for batch in batches for block in batch.to_pylist()):
            folder, _, name = block["path"].rpartition("/")
            fs, root = fs_cache[folder] = fs_cache.get(folder) or resolve_filesystem(
                folder
            )
            with fs.open_input_file(f"{root}/{name}") as file:
                buffer.append(pa.record_batch(read_block(file, block), arrow_schema))
            # Buffer small files so that several are emitted in one Arrow batch.
            if (
                len(buffer) == BLOCKS_PER_TASK
                or buffer[-1].nbytes * BLOCKS_PER_TASK > BLOCK_BYTES
            ):
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    # Opening a file costs about as much as reading a small fraction of a block.
    cost_in_blocks = math.ceil(sum(file.size / block_bytes + 1 / 32 for file in files))
    n_partitions = max(
        1,
        min(cost_in_blocks, plan.sparkSession.sparkContext.defaultParallelism),
        cost_in_blocks // BLOCKS_PER_TASK,
    )
    return plan.repartition(n_partitions).mapInArrow(process_partition, spark_schema)
