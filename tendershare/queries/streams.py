"""Streaming jobs that process all available input and then stop. Each returns its stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tendershare.operators.contracts import normalize_contracts
from tendershare.operators.registry import distinct_suppliers, has_status
from tendershare.operators.totals import cast_to_double
from tendershare.queries.inputs import Inputs, create_scratch_warehouse
from tendershare.session import materialize
from tendershare.streaming import contracts, landing


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated contract versions as portal responses arrive."""
    warehouse = create_scratch_warehouse(spark)
    landing.land_pages(
        Inputs(spark, data_dir).stream_table("contract_pages"), warehouse
    ).awaitTermination()
    return warehouse.read_table("landed_versions").drop("document")


def stream_shard_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append establishment shards as they land, and count the stored rows per file and state."""
    warehouse = create_scratch_warehouse(spark)
    landing.append_shards(
        Inputs(spark, data_dir).unpack("registry_files"), warehouse
    ).awaitTermination()
    grouped = warehouse.read_table("establishments").groupBy("file_name", "uf")
    return grouped.agg(
        expr("count(*) AS n_rows"), count_if(has_status()).alias("n_active")
    )


def stream_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily MEI series, with no cutoff for late-arriving contracts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    contracts.track_daily_series(
        _read_contract_stream(inputs), inputs.registry, warehouse
    ).awaitTermination()
    return cast_to_double(warehouse.read_table("live_daily_series"), "valor_total")


def stream_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weekly MEI shares as contracts and their corrections arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    contracts.track_participation(
        _read_contract_stream(inputs), _materialize_suppliers(inputs), warehouse
    ).awaitTermination()
    return contracts.read_weekly_participation(warehouse)


def stream_contract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each contract, handling duplicate, corrected and out-of-order records."""
    warehouse = create_scratch_warehouse(spark)
    contracts.track_versions(
        _read_contract_stream(Inputs(spark, data_dir)), warehouse
    ).awaitTermination()
    return contracts.read_tracked_versions(warehouse)


def stream_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for micro-entrepreneurs whose public contracts exceed the annual revenue limit."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    contracts.track_revenue_alerts(
        _read_contract_stream(inputs), _materialize_suppliers(inputs), warehouse
    ).awaitTermination()
    return warehouse.read_table("revenue_alerts")


def _read_contract_stream(inputs: Inputs) -> DataFrame:
    return normalize_contracts(inputs.stream_table("contracts"))


def _materialize_suppliers(inputs: Inputs) -> DataFrame:
    """Materialize the distinct suppliers to avoid recomputing the registry in every micro-batch."""
    return materialize(distinct_suppliers(inputs.registry), "suppliers")
