"""Change detection and incremental loads for refetched contracts and new registry batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import changes
from tendershare.operators.registry import distinct_suppliers
from tendershare.plans import incremental
from tendershare.queries.inputs import (
    PRIOR_BATCH_DATE,
    REFETCHED_DAYS,
    RUN_DATE,
    Inputs,
    create_scratch_warehouse,
)
from tendershare.session import materialize

BACKFILL_DATES = (
    date(2025, 11, 1),
    date(2025, 12, 1),
    *(date(2026, month, 1) for month in range(1, 6)),
)
COMPARED_RUNS = (date(2026, 5, 1), date(2026, 6, 1))


def contracts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contracts, upsert the refetched records, and return each contract with its merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    incremental.upsert_contracts(warehouse, inputs.contracts)
    merged = incremental.upsert_contracts(warehouse, inputs.refetched).current()
    return merged.selectExpr(
        "numero_controle",
        "action",
        "atualizado_em",
        "tipo_pessoa",
        "ni_fornecedor",
        "valor_global",
        "vigencia_fim",
    )


def contracts_window_replace(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = REFETCHED_DAYS
) -> DataFrame:
    """Write the contract history, overwrite the refetched date range, and compare daily totals before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    incremental.store_history(warehouse, inputs.contracts)
    before = warehouse.read_table("contract_history")
    incremental.replace_history_days(warehouse, inputs.refetched, *date_range)
    return changes.compare_days(
        before, warehouse.read_table("contract_history")
    ).selectExpr(
        "dia",
        "qtd_before AS rows_before",
        "qtd_contratos AS rows_after",
        "valor_before",
        "valor_total AS valor_after",
    )


def refetch_changes(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = REFETCHED_DAYS
) -> DataFrame:
    """Return the contracts that are new, withdrawn, corrected or stale in the refetch."""
    inputs = Inputs(spark, data_dir)
    return changes.detect_refetch_changes(
        inputs.contracts, inputs.refetched, *date_range
    )


def kpi_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily MEI series, update it with the refetched contracts, and compare it before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    suppliers = materialize(distinct_suppliers(inputs.registry), "suppliers")
    before = incremental.update_daily_series(warehouse, inputs.contracts, suppliers)
    return changes.compare_days(
        before, incremental.update_daily_series(warehouse, inputs.refetched, suppliers)
    )


def registry_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both registry batches into a history of each micro-entrepreneur's active periods, location and activity."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    incremental.merge_registry_batch(warehouse, inputs.prior_registry, PRIOR_BATCH_DATE)
    incremental.merge_registry_batch(warehouse, inputs.registry, RUN_DATE)
    return warehouse.read_table("registry_history")


def registry_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return micro-entrepreneur churn between registry batches and the restated contract value, by state."""
    inputs = Inputs(spark, data_dir)
    return changes.registry_churn_by_state(
        inputs.prior_registry, inputs.registry, inputs.latest_valid
    )


def participation_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Backfill the participation KPI for past run dates, each with its own six-month lookback window."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    incremental.backfill_participation(
        warehouse, inputs.valid, inputs.registry, run_dates
    )
    return warehouse.read_table("participation_history")


def participation_change_bridge(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, date] = COMPARED_RUNS,
    date_range: tuple[date, date] = REFETCHED_DAYS,
) -> DataFrame:
    """Attribute the MEI share change between two runs to the window shift, contract changes and new registry batch."""
    inputs = Inputs(spark, data_dir)
    contract_batches = (inputs.contracts, inputs.refetched)
    registries = (inputs.prior_registry, inputs.registry)
    return changes.participation_change_bridge(
        contract_batches, registries, run_dates, date_range
    )
