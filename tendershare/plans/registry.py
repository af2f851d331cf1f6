"""Jobs that ingest the publisher's archives and build the registry of active micro-entrepreneurs."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tendershare.errors import MissingInputError
from tendershare.operators import load_audits
from tendershare.operators.ranking import preview
from tendershare.operators.registry import ACTIVE_CODES, active_mei, registry_by_state
from tendershare.operators.unions import union_shards
from tendershare.session import run_concurrently, materialize, new_scratch_path
from tendershare.sources import archives, shards
from tendershare.sources.dataset import Dataset
from tendershare.sources.landing import LandedFile, list_files
from tendershare.sources.registry_files import to_registry_table, find_shards
from tendershare.sources.schemas import SHARD_KINDS, ShardKind
from tendershare.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REGISTRY_SOURCES = ("companies", "establishments", "tax_options")


def extract_registry_batch(
    warehouse: Warehouse, archive_dir: str, landing_dir: str
) -> DataFrame:
    """Extract every archive into ``landing_dir`` and write the results to ``archive_members``.

    Corrupt archives are recorded and skipped. The job fails only if no archive can be extracted.
    """
    archive_files = list_files(warehouse.spark, archive_dir)
    results = archives.extract_archives(warehouse.spark, archive_files, landing_dir)
    observation = Observation()
    warehouse.replace_table(
        results.observe(observation, expr("count(error) AS n_failed")),
        "archive_members",
    )
    n_failed = observation.get["n_failed"] if archive_files else 0
    if n_failed == len(archive_files):
        raise MissingInputError(
            f"None of the {len(archive_files)} archives in {archive_dir} could be expanded"
        )
    if n_failed:
        log.warning(
            "%d of %d archives are damaged; see the table archive_members",
            n_failed,
            len(archive_files),
        )
    return warehouse.read_table("archive_members")


def read_zipped_csv(
    spark: SparkSession, archive_dir: str, pattern: str, n_columns: int | None = None
) -> DataFrame:
    """Read members of the valid archives with ``read_positional_csv``, detecting each file's encoding.

    The archives are extracted to scratch space first so that large files can be parsed in parallel.
    """
    landing_dir = new_scratch_path(spark, "landing")
    extract_registry_batch(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), archive_dir, landing_dir
    )
    return shards.read_positional_csv(
        spark, landing_dir, pattern, n_columns, encoding=None
    )


def import_shards(
    warehouse: Warehouse,
    landing_dir: str,
    kind: ShardKind,
    listing: Sequence[LandedFile] = (),
) -> int:
    """Overwrite ``kind.table`` with the well-formed records from its shards and return the row count."""
    files = find_shards(warehouse.spark, landing_dir, kind, listing)
    observation = Observation()
    records = shards.scan_records(warehouse.spark, files, kind.layout, kind.encoding)
    observed_records = records.observe(
        observation, expr("count(rejected_text) AS n_rejected")
    )
    n_rows = warehouse.replace_table(
        to_registry_table(observed_records, kind), kind.table
    )
    if n_rows and (n_rejected := observation.get["n_rejected"]):
        log.info("%s: skipped %d malformed records", kind.table, n_rejected)
    return n_rows


def audit_landing(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Count accepted and rejected records per landed file, and quarantine the rejects in ``rejected_records``."""
    spark = warehouse.spark
    files = list_files(warehouse.spark, landing_dir)
    kinds = {
        file: next((kind for kind in SHARD_KINDS if kind.matches(file.file_name)), None)
        for file in files
    }
    scans = (
        shards.scan_records(
            spark,
            [f for f in files if kinds[f] and kinds[f].encoding == encoding],
            (),
            encoding,
        )
        for encoding in {kind.encoding for kind in SHARD_KINDS}
    )
    outcomes = materialize(
        load_audits.record_outcomes(union_shards(scans)), "record-outcomes"
    )
    warehouse.replace_table(load_audits.rejected_records(outcomes), "rejected_records")
    table_names = [kind.table if kind else "ignored" for kind in kinds.values()]
    listing = pa.table(
        {"file_name": [file.file_name for file in files], "kind": table_names}
    )
    return load_audits.registry_load_audit(
        spark.createDataFrame(listing, "file_name string, kind string"), outcomes
    )


def build_registry(
    warehouse: Warehouse,
    source: Dataset | Warehouse,
    codes: Sequence[str] = ACTIVE_CODES,
) -> int:
    """Rebuild ``active_mei`` from the three registry tables in ``source`` and return its row count.

    Logs a five-row preview and the top ten states by row count for manual review.
    """
    source.require(*REGISTRY_SOURCES)
    n_rows = warehouse.replace_table(
        active_mei(*map(source.read_table, REGISTRY_SOURCES), codes), "active_mei"
    )
    registry = warehouse.read_table("active_mei")
    actions = {
        "five rows": preview(registry).collect,
        "largest states": registry_by_state(registry).collect,
    }
    for title, rows in run_concurrently(warehouse.spark, actions).items():
        log.info(
            "active_mei, %s:\n%s", title, "\n".join(str(row.asDict()) for row in rows)
        )
    return n_rows
