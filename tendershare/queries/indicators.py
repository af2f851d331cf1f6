"""Headline KPIs computed directly from the input tables, without deduplicating the collected records."""

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import kpis, registry
from tendershare.operators.contracts import with_activity_description, mei_contracts
from tendershare.operators.totals import aggregate_totals
from tendershare.plans.registry import import_shards
from tendershare.queries.inputs import Inputs, create_scratch_warehouse
from tendershare.session import new_scratch_path
from tendershare.sources.schemas import CNAES


def kpi_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of public contracts awarded to active micro-entrepreneurs, by count and by value."""
    inputs = Inputs(spark, data_dir)
    return kpis.compute_participation(inputs.valid, inputs.registry)


def kpi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MEI contracts by supplier state."""
    return kpis.kpi_by_state(Inputs(spark, data_dir).matched_by_supplier)


def kpi_top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 activities by MEI contract value."""
    inputs = Inputs(spark, data_dir)
    return _compute_top_activities(inputs, inputs.read_table("cnaes"))


def top_activities_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top activities for a batch with no CNAE lookup table, falling back to codes as descriptions."""
    warehouse = create_scratch_warehouse(spark)
    import_shards(warehouse, new_scratch_path(spark, "landing"), CNAES)
    return _compute_top_activities(
        Inputs(spark, data_dir), warehouse.read_table("cnaes")
    )


def kpi_top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 agencies by MEI contract value."""
    return kpis.kpi_top_agencies(Inputs(spark, data_dir).matched)


def kpi_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MEI contracts by publication date."""
    return kpis.kpi_daily_series(Inputs(spark, data_dir).matched)


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts at each stage: read, valid and matched to a micro-entrepreneur."""
    inputs = Inputs(spark, data_dir)
    return kpis.match_funnel(
        inputs.contracts, kpis.compute_participation(inputs.valid, inputs.registry)
    )


def registry_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most active micro-entrepreneurs."""
    return registry.registry_by_state(Inputs(spark, data_dir).registry)


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average contract value for each micro-entrepreneur."""
    inputs = Inputs(spark, data_dir)
    return kpis.supplier_revenue(
        mei_contracts(
            inputs.valid_by_supplier, inputs.named_registry, join=DataFrame.join
        )
    )


def _compute_top_activities(inputs: Inputs, cnaes: DataFrame) -> DataFrame:
    return kpis.kpi_top_activities(
        with_activity_description(
            aggregate_totals(inputs.matched_by_supplier, "mei_cnae"), cnaes
        )
    )
