"""Streaming queries over the output of ``normalize_contracts``.

Each contract's versions are kept in Spark's state store, so a micro-batch looks up only the contracts it contains.
The registry join runs as a batch plan inside each micro-batch. This lets adaptive query execution split skewed
supplier keys, which it cannot do for a join inside a stateful streaming query.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from tendershare.operators.alerts import REVENUE_CEILING, revenue_alerts
from tendershare.operators.contracts import (
    flag_mei,
    get_latest_versions,
    aggregate_mei_contracts,
    valid_contracts,
)
from tendershare.operators.registry import count_registry_rows_by
from tendershare.operators.totals import aggregate_totals, weight_totals, with_shares
from tendershare.plans.ledger import merge_totals
from tendershare.session import materialize
from tendershare.sources.warehouse import Warehouse
from tendershare.streaming.sink import start

_KPI_INPUT_COLUMNS = ("fornecedor_cnpj", "dia", "valor_global")


def track_daily_series(
    contracts: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily KPI of all records so far in ``live_daily_series``. Late records update their event date."""
    table = "live_daily_series"
    registry_counts = materialize(count_registry_rows_by(registry, "cnpj"), "registry")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.position(table) < batch_id:
            merge_totals(
                warehouse,
                table,
                aggregate_totals(
                    aggregate_mei_contracts(batch_df, registry_counts), "dia"
                ),
                ["dia"],
                batch_id,
            )

    valid_df = valid_contracts(contracts).select(*_KPI_INPUT_COLUMNS)
    return start(valid_df, warehouse, table, process_batch, interval)


def track_participation(
    contracts: DataFrame,
    suppliers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``weekly_totals``. A corrected contract retracts the contribution of its previous version."""
    table = "weekly_totals"
    keys = ("week_start", "is_mei")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = flag_mei(_compute_deltas(batch_df), suppliers).selectExpr(
            "*", "date_sub(dia, weekday(dia)) AS week_start"
        )
        if warehouse.position(table) < batch_id:
            merge_totals(
                warehouse, table, aggregate_totals(deltas, *keys), keys, batch_id
            )

    return start(
        _track_version_history(contracts, *_KPI_INPUT_COLUMNS),
        warehouse,
        table,
        process_batch,
        interval,
    )


def read_weekly_participation(warehouse: Warehouse) -> DataFrame:
    """Compute the current weekly MEI shares from the totals maintained by ``track_participation``."""
    by_week = warehouse.read_table("weekly_totals").groupBy("week_start")
    return with_shares(
        by_week.agg(
            expr("sum(IF(is_mei, qtd_contratos, 0)) AS contratos_mei"),
            expr("sum(qtd_contratos) AS contratos_total"),
            expr("sum(IF(is_mei, valor_total, 0)) AS valor_mei"),
            expr("sum(valor_total) AS valor_total"),
        )
    )


def track_versions(
    contracts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``contract_versions`` whenever an unseen version of a contract arrives, even out of order."""
    table = "contract_versions"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries = batch_df.filter("size(versions) > size(known)").selectExpr(
            "numero_controle",
            "array_max(versions).atualizado_em AS atualizado_em",
            "array_min(versions).atualizado_em AS first_version_at",
            "bigint(size(versions)) AS n_versions",
            "array_max(versions).fornecedor_cnpj AS fornecedor_cnpj",
            "array_max(versions).valor_global AS valor_global",
        )
        # A replayed batch appends duplicate rows, which are dropped on read like any other superseded row.
        warehouse.append_table(summaries, table, position=batch_id)

    return start(
        _track_version_history(contracts, "fornecedor_cnpj", "valor_global"),
        warehouse,
        table,
        process_batch,
        interval,
    )


def read_tracked_versions(warehouse: Warehouse) -> DataFrame:
    """Read each contract's latest version, version count and first version time, as written by ``track_versions``."""
    return get_latest_versions(
        warehouse.read_table("contract_versions"), version="n_versions"
    )


def track_revenue_alerts(
    contracts: DataFrame,
    suppliers: DataFrame,
    warehouse: Warehouse,
    ceiling: float = REVENUE_CEILING,
    interval: str | None = None,
    buckets: int = 8,
) -> StreamingQuery:
    """Maintain ``revenue_alerts`` from the daily totals per supplier in ``supplier_days``.

    Both tables are partitioned by year and supplier hash bucket. A micro-batch overwrites only the affected
    partitions. Size ``buckets`` for one year of data, and do not change it for the lifetime of the tables.
    """
    keys = ("fornecedor_cnpj", "ano", "dia")
    totals_table = "supplier_days"
    alerts_table = "revenue_alerts"
    partition_expr = expr(f"ano || '-' || pmod(xxhash64(fornecedor_cnpj), {buckets:d})")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mei_deltas = flag_mei(
            _compute_deltas(batch_df).filter("dia IS NOT NULL AND valor_global > 0"),
            suppliers,
        ).filter("is_mei")
        daily_totals = materialize(
            aggregate_totals(mei_deltas.selectExpr("*", "year(dia) AS ano"), *keys),
            "earnings",
        )
        affected_partitions = [
            name for (name,) in daily_totals.select(partition_expr).distinct().collect()
        ]
        if warehouse.position(totals_table) < batch_id:
            if warehouse.version(totals_table):
                daily_totals = aggregate_totals(
                    daily_totals.union(
                        warehouse.read_table(totals_table, affected_partitions)
                    ),
                    *keys,
                )
            daily_totals = daily_totals.withColumn(
                "valor_total", col("valor_total").cast("decimal(38,4)")
            )
            warehouse.replace_partitions(
                daily_totals.filter("qtd_contratos > 0"),
                totals_table,
                partition_expr,
                affected_partitions,
                batch_id,
            )
        updated_alerts = revenue_alerts(
            warehouse.read_table(totals_table, affected_partitions).drop("ano"), ceiling
        )
        warehouse.replace_partitions(
            updated_alerts, alerts_table, partition_expr, affected_partitions, batch_id
        )

    return start(
        _track_version_history(contracts, *_KPI_INPUT_COLUMNS),
        warehouse,
        alerts_table,
        process_batch,
        interval,
    )


def _track_version_history(contracts: DataFrame, *columns: str) -> DataFrame:
    """Return a stream of each incoming contract's distinct ``versions`` and those ``known`` before this micro-batch.

    Each version is tagged with its micro-batch timestamp, which Spark preserves on replay. Partial aggregation removes
    duplicates in each task before the shuffle, so the state stores a version once per micro-batch that delivered it.
    """
    delivery_expr = f"struct(struct(atualizado_em, {', '.join(columns)}) AS version, current_timestamp() AS batch_time)"
    timestamped = contracts.selectExpr(
        "numero_controle", f"{delivery_expr} AS delivery"
    )
    histories = timestamped.groupBy("numero_controle").agg(
        collect_set("delivery").alias("deliveries")
    )
    return histories.selectExpr(
        "numero_controle",
        "array_distinct(deliveries.version) AS versions",
        "array_distinct(filter(deliveries, each -> each.batch_time != current_timestamp()).version) AS known",
    )


def _compute_deltas(histories: DataFrame) -> DataFrame:
    """Compute signed deltas that add each valid contract's new latest version and retract the one it supersedes.

    The deltas are materialized so that the state is updated exactly once, whether they are read many times or never.
    """
    latest_versions = histories.selectExpr(
        "numero_controle", "array_max(versions) AS new", "array_max(known) AS old"
    )
    unpivot_expr = "stack(2, 1, new, -1, old) AS (sign, version)"
    deltas = (
        latest_versions.filter("NOT new <=> old")
        .selectExpr("*", unpivot_expr)
        .select("numero_controle", "sign", "version.*")
    )
    return weight_totals(valid_contracts(materialize(deltas, "changes")), "sign")
