"""Jobs that publish KPI tables and report datasets from matched contracts."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tendershare.errors import EmptyTableError
from tendershare.operators.kpis import KPI_TABLES, build_kpi_tables, match_funnel
from tendershare.operators.reports import SECTIONS, report_manifest, report_sections
from tendershare.plans.contracts import (
    stage_contracts,
    store_mei_contracts,
    store_valid_contracts,
)
from tendershare.plans.registry import REGISTRY_SOURCES, build_registry
from tendershare.session import run_concurrently
from tendershare.sources.dataset import Dataset
from tendershare.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_kpis_from_lines(
    warehouse: Warehouse, landing_dir: str, source: Dataset | Warehouse
) -> None:
    """Match landed JSON Lines against the registry tables in ``source``, then overwrite the five KPI tables."""
    source.require(*REGISTRY_SOURCES, "cnaes")
    run_concurrently(
        warehouse.spark,
        {
            "registry": lambda: build_registry(warehouse, source),
            "staged": lambda: stage_contracts(warehouse, landing_dir),
        },
    )
    contracts, registry = map(warehouse.read_table, ("contracts", "active_mei"))
    run_concurrently(
        warehouse.spark,
        {
            "valid": lambda: store_valid_contracts(warehouse, contracts),
            "matched": lambda: store_mei_contracts(
                warehouse, contracts, registry, source.read_table("cnaes")
            ),
        },
    )
    publish_kpis(warehouse)


def publish_kpis(warehouse: Warehouse) -> int:
    """Overwrite the five KPI tables from the stored valid and matched contracts and return the total row count."""
    warehouse.require("contracts", "valid_contracts", "mei_contracts")
    tables = build_kpi_tables(
        warehouse.read_table("valid_contracts"), warehouse.read_table("mei_contracts")
    )
    n_rows = warehouse.replace_tables(tables)
    funnel = match_funnel(
        warehouse.read_table("contracts"), warehouse.read_table("kpi_participation")
    )
    log.info("matching summary: %s", funnel.first().asDict())
    return n_rows


def read_kpis(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five stored KPI tables, keyed by name."""
    warehouse.require(*KPI_TABLES)
    return {name: warehouse.read_table(name) for name in KPI_TABLES}


def publish_report(warehouse: Warehouse, as_of: date) -> int:
    """Overwrite the six ``report_<section>`` datasets from the stored KPI tables and return the total row count."""
    kpis = read_kpis(warehouse)
    if kpis["kpi_participation"].isEmpty():
        raise EmptyTableError(
            "kpi_participation has no row; publish the KPI tables first"
        )
    return warehouse.replace_tables(
        {f"report_{name}": df for name, df in report_sections(kpis, as_of).items()}
    )


def read_report_manifest(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return a manifest describing each section of the stored report."""
    return report_manifest(
        {name: warehouse.read_table(f"report_{name}") for name in SECTIONS}, as_of
    )
