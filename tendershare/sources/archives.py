"""ZIP archive extraction on the executors.

Compressed members are not splittable, so the unit of work is the archive. Members are streamed in
small chunks and never fully loaded into memory.
"""

import hashlib
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendershare.sources.folders import Folder
from tendershare.sources.landing import (
    LandedFile,
    encode_file_name,
    make_temp_path,
    resolve_filesystem,
)

EXPANDED, FAILED = "expanded", "failed"

_SCHEMA = "archive_name string, member_name string, status string, n_bytes bigint, sha256 string, error string"
_BYTES_PER_TASK, _PIECE_BYTES = 32 << 20, 1 << 20
# Errors raised by corrupt, encrypted or unsupported archives. Storage errors are excluded so that they fail the
# task and Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
)


def extract_archives(
    spark: SparkSession, archives: Sequence[LandedFile], landing_dir: str
) -> DataFrame:
    """Lazily extract each archive into its own folder under ``landing_dir``.

    A valid archive produces one ``expanded`` row per file, with its size and SHA-256. An invalid one produces a single
    ``failed`` row and no files. Members are moved to their final paths only after the whole archive has passed
    checksum validation, so a retried or interrupted task never publishes a partial file.
    """
    uri = Folder(spark, landing_dir).uri
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage, root = resolve_filesystem(uri)
        for batch in batches:
            rows = [
                {"archive_name": archive["name"], **result}
                for archive in batch.to_pylist()
                for result in _extract_archive(
                    archive["path"],
                    storage,
                    f"{root}/{encode_file_name(archive['name'])}",
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return partition_archives_by_size(spark, archives).mapInArrow(
        extract_partition, schema
    )


def partition_archives_by_size(
    spark: SparkSession, archives: Sequence[LandedFile]
) -> DataFrame:
    """Bin-pack archives (``path``, ``name``) by size: large ones get their own partition and small ones are grouped."""
    by_size = sorted(archives, key=lambda file: -file.size)
    target_bytes = min(
        sum(file.size for file in by_size) / spark.sparkContext.defaultParallelism,
        _BYTES_PER_TASK,
    )
    task_ids, task_id, task_bytes = [], 0, 0
    for file in by_size:
        task_ids.append(task_id)
        task_id, task_bytes = (
            (task_id + 1, 0)
            if task_bytes + file.size >= target_bytes
            else (task_id, task_bytes + file.size)
        )
    assignments = pa.table(
        {
            "path": [f.path for f in by_size],
            "name": [f.file_name for f in by_size],
            "task": task_ids,
        }
    )
    archives_df = spark.createDataFrame(
        assignments, "path string, name string, task int"
    )
    return archives_df.repartitionById(max(task_ids, default=0) + 1, "task")


class _SeekCheckedFile:
    """Arrow file wrapper that raises ``OSError`` on a seek before the start of the file, as ``zipfile`` expects."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.read = file.read
        self.tell = file.tell
        self.seekable = file.seekable

    def seek(self, offset: int, whence: int = 0) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error


def _extract_archive(
    archive_uri: str, storage: fs.FileSystem, output_dir: str
) -> list[dict]:
    source_storage, path = resolve_filesystem(archive_uri)
    results, temp_paths = {}, {}
    storage.create_dir(output_dir)
    with source_storage.open_input_file(path) as file:
        try:
            archive = zipfile.ZipFile(_SeekCheckedFile(file))
            for member in archive.infolist():
                name = member.filename
                if member.is_dir():
                    continue
                if not 0 <= member.header_offset < file.size():
                    raise zipfile.BadZipFile(f"{name} lies outside the archive")
                # If member names are duplicated, the last member overwrites the earlier ones.
                target_path = f"{output_dir}/{encode_file_name(name)}"
                temp_path = temp_paths.setdefault(
                    target_path, make_temp_path(storage, target_path)
                )
                with storage.open_output_stream(temp_path, compression=None) as out:
                    results[name] = {
                        "member_name": name,
                        "status": EXPANDED,
                        **_copy_member(archive, member, out),
                    }
        except _CORRUPT_ARCHIVE_ERRORS as error:
            for temp_path in temp_paths.values():
                storage.delete_file(temp_path)
            return [{"status": FAILED, "error": repr(error)}]
    for target_path, temp_path in temp_paths.items():
        storage.move(temp_path, target_path)
    return list(results.values())


def _copy_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, out: pa.NativeFile
) -> dict:
    digest = hashlib.sha256()
    with archive.open(member) as stream:
        try:
            while chunk := stream.read(_PIECE_BYTES):
                digest.update(chunk)
                out.write(chunk)
        except OSError as error:
            # Unlike the other decompressors, bzip2 raises OSError for corrupt data, which looks like a storage error.
            if str(error) == "Invalid data stream":
                raise zipfile.BadZipFile(str(error)) from error
            raise
    return {"n_bytes": out.tell(), "sha256": digest.hexdigest()}
