"""Jobs that incrementally update tables from a new contract or registry batch instead of rebuilding them."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tendershare.errors import TenderShareError
from tendershare.operators import changes
from tendershare.operators.contracts import (
    WINDOW_DAYS,
    flag_mei,
    filter_published_between,
)
from tendershare.operators.participation import participation_by_run_date
from tendershare.plans.ledger import ContractChangeLog
from tendershare.sources.warehouse import Warehouse


def upsert_contracts(warehouse: Warehouse, batch: DataFrame) -> ContractChangeLog:
    """Upsert a batch into ``latest_contracts``. Updates require a strictly newer version, and nothing is deleted."""
    change_log = ContractChangeLog(warehouse, "latest_contracts")
    change_log.merge(batch)
    return change_log


def update_daily_series(
    warehouse: Warehouse, batch: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Apply a batch to the stored daily totals, counting each contract once, and return the MEI series.

    ``suppliers`` is ``distinct_suppliers`` of the registry and should not change between batches of the series.
    """
    tracked_columns = ("dia", "is_mei", "valor_global")
    change_log = ContractChangeLog(warehouse, "daily_contributions", tracked_columns)
    change_log.merge(
        flag_mei(batch, suppliers).selectExpr(
            "numero_controle", "atualizado_em", *tracked_columns
        )
    )
    change_log.update_totals("daily_totals", ["dia", "is_mei"])
    return warehouse.read_table("daily_totals").filter("is_mei").drop("is_mei")


def store_history(warehouse: Warehouse, contracts: DataFrame) -> int:
    """Overwrite ``contract_history`` with all ingested records, partitioned by publication month."""
    return warehouse.replace_table(contracts, "contract_history", _publication_month())


def replace_history_days(
    warehouse: Warehouse, batch: DataFrame, start: date, end: date
) -> int:
    """Replace the records published from ``start`` to ``end``, inclusive, with a refetched batch for that range.

    Only the affected month partitions are read and written.
    """
    months = {
        f"{start + timedelta(offset):%Y-%m}" for offset in range((end - start).days + 1)
    }
    retained_df = warehouse.read_table("contract_history", months).filter(
        f"dia NOT BETWEEN DATE'{start}' AND DATE'{end}'"
    )
    merged_df = retained_df.unionByName(filter_published_between(batch, start, end))
    return warehouse.replace_partitions(
        merged_df, "contract_history", _publication_month(), months
    )


def merge_registry_batch(
    warehouse: Warehouse, registry: DataFrame, batch_date: date
) -> int:
    """Merge a registry batch into the SCD Type 2 table ``registry_history``, one row per supplier and validity period.

    Batches must arrive in date order. Only open periods are read and rewritten; closed periods are immutable.
    """
    table_name = "registry_history"
    if batch_date.toordinal() < warehouse.position(table_name):
        raise TenderShareError(
            f"{table_name} already holds a batch later than {batch_date}"
        )
    if warehouse.version(table_name):
        history = changes.merge_scd2_history(
            warehouse.read_table(table_name, ["open"]), registry, batch_date
        )
    else:
        history = changes.init_scd2_history(registry, batch_date)
    partition_expr = expr("IF(is_current, 'open', 'closed')")
    return warehouse.replace_partitions(
        history, table_name, partition_expr, ["open"], batch_date.toordinal()
    )


def backfill_participation(
    warehouse: Warehouse,
    valid_df: DataFrame,
    registry: DataFrame,
    run_dates: Sequence[date],
    days_back: int = WINDOW_DAYS,
) -> int:
    """Write the participation KPI for each run date to ``participation_history``. Other partitions are unchanged."""
    participation = participation_by_run_date(valid_df, registry, run_dates, days_back)
    partitions = [str(run_date) for run_date in run_dates]
    return warehouse.replace_partitions(
        participation, "participation_history", expr("string(run_date)"), partitions
    )


def _publication_month() -> Column:
    return expr("coalesce(left(string(dia), 7), 'undated')")
