"""Batch and streaming readers for Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from tendershare.errors import MissingTableError
from tendershare.sources.schemas import TABLES
from tendershare.sources.warehouse import Warehouse

# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class Dataset:
    """A folder with one ``<table>.parquet`` file or folder per input table.

    Schemas are declared rather than inferred, so opening a table does not trigger a Spark job. The folder may also be
    a warehouse, which lets every query run on the tables written by a refresh.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._stored = Warehouse(spark, path)
        self._folder = self._stored.folder

    def require(self, *names: str) -> None:
        """Raise ``MissingTableError`` listing any of the given tables that do not exist."""
        missing = [
            name
            for name in names
            if not (self._is_delivered(name) or self.is_stored(name))
        ]
        if missing:
            raise MissingTableError(missing, self._folder.uri)

    def is_stored(self, name: str) -> bool:
        """Return whether the folder is a warehouse that contains this table."""
        return self._stored.version(name) > 0

    def location(self, name: str) -> str:
        """Return the path of a Parquet input table."""
        if not self._is_delivered(name):
            raise MissingTableError([name], self._folder.uri)
        return f"{self._folder.uri}/{name}.parquet"

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet input table, falling back to the warehouse. Raise ``MissingTableError`` if not found."""
        if self._is_delivered(name):
            return self.spark.read.schema(TABLES[name]).parquet(self.location(name))
        return self._stored.read_table(name).drop("file_name")

    def stream_table(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input table's existing and newly arriving files as a stream.

        By default, a micro-batch includes all available files, so a backlog is processed in a single merge.
        """
        reader = self.spark.readStream.schema(TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob pattern. Using a glob also supports single-file tables.
        escaped_prefix = re.sub(
            r"[\\*?\[\]{}]", r"\\\g<0>", self.location(name).removesuffix("parquet")
        )
        return reader.option("maxFileAge", MAX_FILE_AGE).parquet(
            escaped_prefix + "{parquet}"
        )

    def _is_delivered(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")
