"""Queries that build the micro-entrepreneur registry, filter contracts and match them against it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import contracts as operators
from tendershare.plans import contracts, registry
from tendershare.queries.inputs import Inputs, create_scratch_warehouse

_VALID_COLUMNS = ("fornecedor_cnpj", "dia", "valor_global", "orgao_cnpj")
_SUPPLIER_COLUMNS = ("mei_uf", "mei_municipio", "mei_cnae")


def active_mei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the registry of active micro-entrepreneurs."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    registry.build_registry(warehouse, inputs, inputs.status_codes)
    return warehouse.read_table("active_mei")


def valid_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contracts whose supplier is a legal entity with a 14-digit ID."""
    warehouse = create_scratch_warehouse(spark)
    contracts.store_valid_contracts(warehouse, Inputs(spark, data_dir).contracts)
    valid_df = warehouse.read_table("valid_contracts")
    return valid_df.selectExpr(
        "numero_controle", "atualizado_em", *_VALID_COLUMNS, "orgao_razao"
    )


def mei_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contracts of active micro-entrepreneurs, enriched with supplier name, location and activity."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    contracts.store_mei_contracts(
        warehouse, inputs.contracts, inputs.named_registry, inputs.read_table("cnaes")
    )
    return warehouse.read_table("mei_contracts").selectExpr(
        "numero_controle",
        *_VALID_COLUMNS,
        "orgao_razao",
        "mei_razao_social",
        *_SUPPLIER_COLUMNS,
        "mei_cnae_descricao"
    )


def current_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for downstream analyses: valid contracts deduplicated to their latest version."""
    facts = Inputs(spark, data_dir).current.selectExpr(
        "numero_controle", *_VALID_COLUMNS, "orgao_uf", "is_mei", *_SUPPLIER_COLUMNS
    )
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace_table(facts, "current_contracts")
    return warehouse.read_table("current_contracts")


def publication_window(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the contract records published in the six months up to ``as_of``, which defaults to the run date."""
    inputs = Inputs(spark, data_dir)
    recent_contracts = operators.filter_publication_window(
        inputs.contracts, as_of or inputs.run_date
    )
    return recent_contracts.selectExpr(
        "numero_controle", "atualizado_em", "dia", "ni_fornecedor", "valor_global"
    )
