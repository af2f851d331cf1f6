"""Read and write small metadata files using Spark's Hadoop file systems and credentials."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system the session can access. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._at(path))

    def names(self, path: str) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(path))
        )

    def read_json(self, path: str) -> dict:
        stream = self._fs.open(self._at(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Create a JSON file atomically."""
        temp_path = self._at(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._at(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{path} was written by another job")

    def _at(self, path: str):
        return self._path_type(f"{self.uri}/{path}")


class Journal:
    """An append-only, single-writer log of JSON entries, stored in a subfolder and numbered from 1."""

    def __init__(self, folder: Folder, path: str):
        self._folder = folder
        self._path = path
        self._known = 0

    def __len__(self) -> int:
        stride = 1
        while stride:
            if self._folder.exists(self._file(self._known + stride)):
                self._known, stride = self._known + stride, stride * 2
            else:
                stride //= 2
        return self._known

    def entry(self, sequence_number: int) -> dict:
        return self._folder.read_json(self._file(sequence_number))

    def add(self, sequence_number: int, entry: dict) -> None:
        """Append an entry. Raise ``FileExistsError`` if another writer has already used the sequence number."""
        self._folder.create_json(self._file(sequence_number), entry)

    def _file(self, sequence_number: int) -> str:
        return f"{self._path}/{sequence_number:08d}.json"
