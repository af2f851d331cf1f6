"""Queries that ingest raw files into tables and audit the loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import load_audits
from tendershare.operators.contracts import WINDOW_DAYS, normalize_contracts
from tendershare.plans import contracts, registry
from tendershare.queries.inputs import Inputs, create_scratch_warehouse
from tendershare.session import new_scratch_path, ensure_min_partitions
from tendershare.sources import portal, schemas, shards
from tendershare.sources.landing import list_files

_LANDED_COLUMNS = (
    "numero_controle",
    "tipo_pessoa",
    "ni_fornecedor",
    "data_publicacao",
    "valor_global",
    "orgao_cnpj",
    "orgao_razao",
    "fornecedor_cnpj",
)


def expand_registry_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registry ZIP archives to a landing directory and list the extracted files and corrupt archives."""
    archive_dir = Inputs(spark, data_dir).unpack("registry_archives")
    return registry.extract_registry_batch(
        create_scratch_warehouse(spark), archive_dir, new_scratch_path(spark, "landing")
    ).drop("error")


def import_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company shards, whose column counts may vary, into one table of string columns."""
    return _import_registry_table(spark, data_dir, schemas.COMPANIES)


def import_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the establishment shards with per-file encoding detection and return the identifier and location columns."""
    return _import_registry_table(spark, data_dir, schemas.ESTABLISHMENTS).drop(
        "opened_on", "secondary_cnaes", "phone", "email"
    )


def import_tax_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the simplified-tax files, which contain the MEI flag."""
    return _import_registry_table(spark, data_dir, schemas.TAX_OPTIONS)


def import_cnaes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the economic activity descriptions, or return an empty DataFrame if the file is missing."""
    return _import_registry_table(spark, data_dir, schemas.CNAES)


def detect_shard_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each establishment shard's encoding and report its size in bytes and characters."""
    landing_dir = Inputs(spark, data_dir).unpack(
        "registry_files", schemas.ESTABLISHMENTS.pattern
    )
    return shards.detect_encodings(spark, list_files(spark, landing_dir)).drop("path")


def registry_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected records per landed registry file, and quarantine the rejects."""
    return registry.audit_landing(
        create_scratch_warehouse(spark),
        Inputs(spark, data_dir).unpack("registry_files"),
    )


def establishment_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the establishment shards to validate a new batch against the expected layout."""
    kind = schemas.ESTABLISHMENTS
    landing_dir = Inputs(spark, data_dir).unpack("registry_files", kind.pattern)
    return load_audits.layout_profile(
        shards.read_positional_csv(spark, landing_dir, kind.pattern, None, None),
        kind.layout,
    )


def land_contract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contracts from the portal responses as JSON Lines and return the landed records."""
    warehouse = create_scratch_warehouse(spark)
    contracts.land_contracts(warehouse, Inputs(spark, data_dir).responses)
    landed = normalize_contracts(
        portal.parse_contracts(warehouse.read_table("landed_contracts"))
    )
    return landed.selectExpr(
        "_response_id AS response_id", "_position AS position", *_LANDED_COLUMNS
    )


def stage_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed JSON Lines into the staging table. Files containing a malformed line are rejected entirely."""
    warehouse = create_scratch_warehouse(spark)
    contracts.stage_contracts(
        warehouse, Inputs(spark, data_dir).unpack("contract_lines")
    )
    return warehouse.read_table("contracts").selectExpr("file_name", *_LANDED_COLUMNS)


def collection_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which portal collection runs completed and which fetched duplicate contracts."""
    return load_audits.collection_run_audit(Inputs(spark, data_dir).responses)


def collection_coverage(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report which days in the last six months are covered by a completed collection run and which need a backfill."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.run_date
    return load_audits.collection_coverage(
        inputs.responses, as_of - timedelta(WINDOW_DAYS), as_of
    )


def contract_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the landed JSON by type, to detect schema drift in the portal data."""
    lines = ensure_min_partitions(Inputs(spark, data_dir).read_table("contract_lines"))
    return load_audits.contract_field_inventory(
        lines.withColumnRenamed("json_text", "document")
    )


def _import_registry_table(
    spark: SparkSession, data_dir: str, kind: schemas.ShardKind
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    registry.import_shards(
        warehouse, Inputs(spark, data_dir).unpack("registry_files", kind.pattern), kind
    )
    return warehouse.read_table(kind.table)
