"""Versioned table storage with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails, and the job cannot read the rows it is
overwriting. Instead, each write goes to a new folder, and a small commit file, written last, lists the folders
that now make up the table::

    <root>/<table>/data-<id>/...           ordinary Spark output
    <root>/<table>/_commits/00000002.json  the highest number is the current version

Readers never see uncommitted writes. This module deletes nothing; ``stale_folders`` lists what can be cleaned up.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tendershare.errors import MissingTableError, TenderShareError
from tendershare.session import run_concurrently
from tendershare.sources.folders import Folder, Journal

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
# An append compacts this many small folders of one generation into one of the next. Larger folders are not rewritten.
_FOLDED_TOGETHER = 8
_SMALL_FOLDER_ROWS = 1_000_000


class Warehouse:
    """Read and write the tables under a root folder. Each table supports one writer at a time.

    Writes return the number of rows written. They accept an optional ``position``, the source offset that
    the table has reached. It is committed atomically with the rows, so a restarted job can tell which input
    it has already applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def version(self, table: str) -> int:
        """Return the table's number of commits, or 0 if it does not exist."""
        return len(self._commits(table))

    def position(self, table: str, default: int = -1) -> int:
        """Return the source offset in the table's latest commit, or ``default`` if there is none."""
        version = self.version(table)
        position = self._commits(table).entry(version)["position"] if version else None
        return default if position is None else position

    def require(self, *tables: str) -> None:
        """Raise ``MissingTableError`` listing any of the given tables that do not exist."""
        missing = [table for table in tables if not self.version(table)]
        if missing:
            raise MissingTableError(missing, self.folder.uri)

    def locations(self, table: str) -> list[str]:
        """Return the data folders of the table's current version, for external readers."""
        return [
            f"{self.folder.uri}/{part['path']}"
            for part in self._current(table)["parts"]
        ]

    def stale_folders(self, table: str) -> list[str]:
        """List data folders left by old versions and failed writes. Delete them only while no job uses the table."""
        active_folders = {
            part["path"].split("/")[1] for part in self._current(table)["parts"]
        }
        folders = (
            folder for folder in self.folder.names(table) if folder.startswith("data-")
        )
        return [
            f"{self.folder.uri}/{table}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def read_table(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or to folders written after a version."""
        commit = self._current(table)
        parts = (
            part
            for part in commit["parts"]
            if partitions is None or part["partition"] in partitions
        )
        return self._read(
            commit, [part for part in parts if part["version"] > after_version]
        )

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        partition_expr: Column | None = None,
        position: int | None = None,
        file_format: str = "parquet",
    ) -> int:
        """Overwrite the table with ``df``. ``partition_expr`` must yield a path-safe, non-null value for each row."""
        return self._write(
            df, table, lambda part: False, partition_expr, position, file_format
        )

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> int:
        """Overwrite several independent tables concurrently."""
        writes = {
            table: partial(self.replace_table, df, table)
            for table, df in tables.items()
        }
        return sum(run_concurrently(self.spark, writes).values())

    def append_table(
        self, df: DataFrame, table: str, position: int | None = None
    ) -> int:
        """Append ``df`` by column position, without deduplication. Creates the table if it does not exist.

        Appends periodically compact the most recent small folders together with the new rows, so the folder count
        scales with data volume rather than with the number of appends.
        """
        parts_to_compact = []
        if self.version(table):
            commit = self._current(table)
            schema, parts_to_compact = StructType.fromJson(
                commit["schema"]
            ), _select_parts_to_compact(commit["parts"])
            df = df.toDF(*schema.names).to(schema)
        return self._write(
            df,
            table,
            lambda part: part not in parts_to_compact,
            None,
            position,
            "parquet",
            parts_to_compact,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_expr: Column,
        partitions: Collection[str],
        position: int | None = None,
    ) -> int:
        """Atomically drop the given ``partitions`` and add ``df``. Other partitions are not rewritten."""
        return self._write(
            df,
            table,
            lambda part: part["partition"] not in partitions,
            partition_expr,
            position,
        )

    def compact(self, table: str) -> int:
        """Compact the table's small files into fewer, larger ones, preserving its rows and source offset."""
        commit = self._current(table)
        if any(part["partition"] for part in commit["parts"]):
            raise TenderShareError(
                f"{table} is partitioned; replace its partitions instead"
            )
        df = self.read_table(table).hint("rebalance")
        return self.replace_table(
            df, table, position=commit["position"], file_format=commit["format"]
        )

    def _write(
        self,
        df: DataFrame,
        table: str,
        should_retain: Callable[[dict], bool],
        partition_expr: Column | None,
        position: int | None,
        file_format: str = "parquet",
        parts_to_compact: Sequence[dict] = (),
    ) -> int:
        commits = self._commits(table)
        version = len(commits) + 1
        parts = (
            list(filter(should_retain, commits.entry(version - 1)["parts"]))
            if version > 1
            else []
        )
        path = f"{table}/data-{uuid.uuid4().hex}"
        observation = Observation()
        output_df = df.observe(observation, expr("count(*) AS n_rows"))
        if parts_to_compact:
            output_df = output_df.union(
                self._read(self._current(table), parts_to_compact)
            )
        if partition_expr is None:
            output_df.write.save(f"{self.folder.uri}/{path}", file_format)
            partition_by_path = {path: None}
        else:
            output_df.withColumn(_PARTITION_COLUMN, partition_expr).write.save(
                f"{self.folder.uri}/{path}", file_format, partitionBy=_PARTITION_COLUMN
            )
            prefix = f"{_PARTITION_COLUMN}="
            partition_by_path = {
                f"{path}/{subdir}": subdir[len(prefix) :]
                for subdir in self.folder.names(path)
                if subdir.startswith(prefix)
            }
        n_rows = observation.get["n_rows"]
        if n_rows or parts_to_compact or not parts:
            total_rows = n_rows + sum(part["n_rows"] for part in parts_to_compact)
            metadata = {
                "version": version,
                "n_rows": total_rows,
                "generation": (
                    parts_to_compact[0]["generation"] + 1 if parts_to_compact else 0
                ),
            }
            parts += [
                {"path": path, "partition": value, **metadata}
                for path, value in partition_by_path.items()
            ]
        schema = df.schema.toNullable().jsonValue()
        commits.add(
            version,
            {
                "format": file_format,
                "schema": schema,
                "parts": parts,
                "position": position,
            },
        )
        log.info("%s: wrote %s rows as version %d", table, f"{n_rows:,}", version)
        return n_rows

    def _read(self, commit: dict, parts: Sequence[dict]) -> DataFrame:
        paths = [f"{self.folder.uri}/{part['path']}" for part in parts]
        schema = StructType.fromJson(commit["schema"])
        return self.spark.read.load(
            paths, commit["format"], schema, recursiveFileLookup=True
        )

    def _commits(self, table: str) -> Journal:
        return Journal(self.folder, f"{table}/_commits")

    def _current(self, table: str) -> dict:
        version = self.version(table)
        if not version:
            raise MissingTableError([table], self.folder.uri)
        return self._commits(table).entry(version)


def _select_parts_to_compact(parts: list[dict]) -> list[dict]:
    """Select the trailing small folders if one more would fill their generation, cascading into higher generations."""
    n_retained, generation = len(parts), 0
    while n_retained >= _FOLDED_TOGETHER - 1 and all(
        part.get("generation") == generation
        and part["n_rows"] < _SMALL_FOLDER_ROWS
        and not part["partition"]
        for part in parts[n_retained - _FOLDED_TOGETHER + 1 : n_retained]
    ):
        n_retained, generation = n_retained - _FOLDED_TOGETHER + 1, generation + 1
    return parts[n_retained:]
