"""End-to-end jobs, from raw inputs to warehouse tables. Each returns a summary of its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators.contracts import WINDOW_DAYS, mei_contracts
from tendershare.operators.kpis import (
    KPI_COLUMNS,
    combine_totals,
    build_kpi_tables,
    stack_kpis,
)
from tendershare.operators.unions import union_shards
from tendershare.plans import dated_runs, portal_fields, publishing
from tendershare.plans.refresh import refresh, summarize_refresh
from tendershare.plans.registry import extract_registry_batch
from tendershare.queries.inputs import (
    PRIOR_BATCH_DATE,
    RUN_DATE,
    Inputs,
    create_scratch_warehouse,
)
from tendershare.session import materialize, new_scratch_path
from tendershare.sources.landing import list_files

# (run date, lookback days, status codes) for two runs: one on the archived registry batch, one on the landed batch.
STORED_RUNS = (
    (PRIOR_BATCH_DATE, 90, ("1", "2")),
    (date(2026, 6, 1), WINDOW_DAYS, ("1",)),
)


def publish_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPI tables from landed JSON Lines and the registry, and return them as one long-format table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    publishing.publish_kpis_from_lines(
        warehouse, inputs.unpack("contract_lines"), inputs
    )
    return stack_kpis(publishing.read_kpis(warehouse))


def publish_report_data(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the KPI tables, publish the report datasets derived from them, and return the report manifest."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    as_of = as_of or inputs.run_date
    matched = mei_contracts(
        inputs.valid, inputs.named_registry, inputs.read_table("cnaes")
    )
    warehouse.replace_tables(
        build_kpi_tables(
            inputs.valid, materialize(matched.selectExpr(*KPI_COLUMNS), "matched")
        )
    )
    publishing.publish_report(warehouse, as_of)
    return publishing.read_report_manifest(warehouse, as_of)


def monthly_refresh(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild all tables from landed registry files and portal responses; return each table's row count and value."""
    inputs = Inputs(spark, data_dir)
    paths = (
        inputs.unpack("registry_files"),
        inputs.location("contract_pages"),
        new_scratch_path(spark, "warehouse"),
    )
    return summarize_refresh(refresh(spark, *paths, as_of))


def monthly_refresh_restart(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Stop a refresh before the matching stage, resume it, and return the final KPI tables."""
    inputs = Inputs(spark, data_dir)
    paths = (
        inputs.unpack("registry_files"),
        inputs.location("contract_pages"),
        new_scratch_path(spark, "warehouse"),
    )
    refresh(spark, *paths, as_of, stop_after="prepare")
    return stack_kpis(publishing.read_kpis(refresh(spark, *paths, as_of)))


def first_run_from_archives(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the initial load from downloaded ZIP archives and portal responses, and return the headline metrics."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    landing = new_scratch_path(spark, "landing")
    archive_dir = inputs.unpack("registry_archives")
    extraction_results = extract_registry_batch(warehouse, archive_dir, landing)
    refresh(
        spark, landing, inputs.location("contract_pages"), warehouse.folder.uri, as_of
    )
    n_archives = len(list_files(spark, archive_dir))
    return combine_totals(
        extraction_results.selectExpr(
            f"{n_archives} - count(error) AS archives_ok",
            "count(error) AS archives_failed",
        ),
        warehouse.read_table("active_mei").selectExpr("count(*) AS mei_ativos"),
        warehouse.read_table("kpi_participation"),
    )


def query_stored_runs(
    spark: SparkSession, data_dir: str, runs: tuple[tuple, tuple] = STORED_RUNS
) -> DataFrame:
    """Run two refreshes with different settings under one output folder, and union their stored daily series."""
    inputs = Inputs(spark, data_dir)
    runs_dir = new_scratch_path(spark, "runs")
    extracted_dir = new_scratch_path(spark, "landing")
    extract_registry_batch(
        create_scratch_warehouse(spark),
        inputs.unpack("registry_archives"),
        extracted_dir,
    )
    for landing, (as_of, *settings) in zip(
        (extracted_dir, inputs.unpack("registry_files")), runs
    ):
        refresh(
            spark,
            landing,
            inputs.location("contract_pages"),
            dated_runs.get_run_folder(runs_dir, as_of),
            as_of,
            *settings,
        )
    return union_shards(
        dated_runs.read_run_daily_series(spark, runs_dir, as_of) for as_of, *_ in runs
    )


def carry_portal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and match contracts with every portal field as a typed column, and return per-field stats."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    landing = inputs.unpack("contract_lines")
    portal_fields.carry_portal_fields(
        warehouse, landing, inputs.named_registry, inputs.read_table("cnaes")
    )
    return portal_fields.compute_field_stats(warehouse)
