"""Byte-level I/O for raw files in landing folders.

Spark has no sink for named binary files and no ZIP reader, so tasks access shared storage through Arrow's
file systems. File names derived from data are percent-encoded on disk to prevent path traversal.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, replace

from tendershare.sources.folders import Folder

# Separates a text file's name from its part number on disk. The suffix is not part of the original file name.
PART_SEPARATOR = "@@"
# Names too long for one path segment are split across subfolders with this marker.
CONTINUATION, _SEGMENT_LENGTH = "@-/-", 200


class LandedFile(NamedTuple):
    """A landed file's full path, original name, size in bytes and modification time."""

    path: str
    file_name: str
    size: int
    modified: int = 0


def encode_file_name(file_name: str) -> str:
    """Encode ``file_name`` as a relative path that cannot escape its folder and that Spark does not treat as hidden."""
    encoded = quote(file_name, safe="") or PART_SEPARATOR
    safe_name = (
        f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded
    )
    return CONTINUATION.join(
        safe_name[i : i + _SEGMENT_LENGTH]
        for i in range(0, len(safe_name), _SEGMENT_LENGTH)
    )


def decode_file_name(path: str) -> str:
    """Return the original name of the landed file at ``path``."""
    return unquote(
        path.replace(CONTINUATION, "").rpartition("/")[2].partition(PART_SEPARATOR)[0]
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Spark path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def make_temp_path(storage: fs.FileSystem, path: str) -> str:
    """Return a hidden temporary path in the same folder, to be renamed to ``path`` once the write completes."""
    folder = path.rpartition("/")[0]
    if CONTINUATION in path:
        storage.create_dir(folder)
    return f"{folder}/.{uuid.uuid4().hex}.draft"


def list_files(spark: SparkSession, folder: str) -> list[LandedFile]:
    """Recursively list non-hidden files under ``folder``, sorted by path. Includes empty files, which Spark skips."""
    uri = Folder(spark, folder).uri
    storage, root = resolve_filesystem(uri)
    file_infos = storage.get_file_info([root])
    if not file_infos[0].is_file:
        file_infos = storage.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        )
    entries = ((info.path[len(root) :], info) for info in file_infos if info.is_file)
    return sorted(
        LandedFile(
            uri + relative_path,
            decode_file_name(info.path),
            info.size,
            info.mtime_ns or 0,
        )
        for relative_path, info in entries
        if "/." not in relative_path and "/_" not in relative_path
    )


def land_files(files_df: DataFrame, folder: str) -> str:
    """Write each row (``file_name``, ``content``) as a file in ``folder``, and return the folder's URI."""
    uri = _create_folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = resolve_filesystem(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with _open_atomic_writer(
                    storage, f"{root}/{encode_file_name(name)}"
                ) as out:
                    out.write(content.as_buffer())
        yield from ()

    files_df.select("file_name", "content").mapInArrow(
        write_partition, "done boolean"
    ).collect()
    return uri


def land_lines(lines_df: DataFrame, folder: str) -> str:
    """Write rows (``file_name``, ``line_id``, ``json_text``) as JSON Lines files in ``folder``, and return its URI.

    Each task writes its lines to numbered part files, so no file has to be written by a single task.
    """
    uri = _create_folder(lines_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = resolve_filesystem(uri)
        part_suffix = f"{PART_SEPARATOR}{TaskContext.get().partitionId():06d}"
        for name, runs in groupby(
            chain.from_iterable(map(_group_lines_by_file, batches)),
            key=lambda run: run[0],
        ):
            with _open_atomic_writer(
                storage, f"{root}/{encode_file_name(name)}{part_suffix}"
            ) as out:
                out.writelines(text for _, text in runs)
        yield from ()

    # Replace embedded LF with CR: JSON treats them identically, but only LF would end the line.
    line = concat(replace("json_text", lit("\n"), lit("\r")), lit("\n")).cast("binary")
    sorted_df = lines_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", line.alias("line")
    )
    sorted_df.mapInArrow(write_partition, "done boolean").collect()
    return uri


def _group_lines_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Yield the file name and concatenated bytes for each run of consecutive lines from the same file."""
    runs = pc.run_end_encode(batch["file_name"])
    for name, (start, end) in zip(
        runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
    ):
        yield name, b"".join(batch["line"][start:end].to_numpy(zero_copy_only=False))


def _create_folder(spark: SparkSession, folder: str) -> str:
    uri = Folder(spark, folder).uri
    storage, root = resolve_filesystem(uri)
    storage.create_dir(root)
    return uri


@contextmanager
def _open_atomic_writer(storage: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    temp_path = make_temp_path(storage, path)
    out = storage.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with out:
            yield out
    except BaseException:
        storage.delete_file(temp_path)
        raise
    storage.move(temp_path, path)
