"""Merge-on-read upserts that write only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tendershare.operators.contracts import get_latest_versions
from tendershare.operators.totals import aggregate_totals, weight_totals
from tendershare.sources.warehouse import Warehouse

_KEY = "numero_controle"
_VERSION = "atualizado_em"


class ContractChangeLog:
    """A table with one current row per contract, stored as an append-only change log.

    Updates are spread across the full history, so copy-on-write would soon rewrite the entire table. Instead, a
    merge appends new and updated rows, each with ``merge_number`` and ``previous``: the version and tracked
    columns of the superseded row, or null for an insert. Superseded rows are filtered out on read, and
    downstream aggregates can be maintained incrementally from ``changes`` alone.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, tracked_columns: Sequence[str] = ()
    ):
        self.warehouse = warehouse
        self.name = name
        self._tracked = tuple(tracked_columns)

    def last_merge(self) -> int:
        """Return the latest merge number, or 0 before the first merge."""
        return self.warehouse.version(self.name)

    def merge(self, batch: DataFrame) -> int:
        """Atomically append the batch's new contracts and strictly newer versions. Return the appended row count."""
        incoming = get_latest_versions(batch)
        last_merge = self.last_merge()
        preimage = f"struct({', '.join((_VERSION, *self._tracked))})"
        if not last_merge:
            upserts = incoming.selectExpr(
                "*", f"IF(false, {preimage}, NULL) AS previous", "1 AS merge_number"
            )
            return self.warehouse.append_table(upserts, self.name)
        log_df = self.warehouse.read_table(self.name)
        # Only a few log columns are read, and the semi join limits ranking to the contracts in the batch.
        existing = get_latest_versions(
            log_df.join(incoming, _KEY, "left_semi")
        ).selectExpr(_KEY, f"{preimage} AS previous")
        upserts = incoming.join(existing, _KEY, "left").filter(
            f"previous IS NULL OR {_VERSION} > previous.{_VERSION}"
        )
        entries = upserts.withColumn("merge_number", lit(last_merge + 1))
        return self.warehouse.append_table(entries.select(log_df.columns), self.name)

    def current(self) -> DataFrame:
        """Return each contract's current row, with the last merge's ``action``: inserted, updated or kept."""
        log_df = self.warehouse.read_table(self.name)
        action = f"IF(merge_number < {self.last_merge()}, 'kept', IF(previous IS NULL, 'inserted', 'updated'))"
        return (
            self._without_superseded(log_df, log_df)
            .withColumn("action", expr(action))
            .drop("previous", "merge_number")
        )

    def compact(self, *downstream_tables: str) -> int:
        """Rewrite the log without superseded rows, except those that ``downstream_tables`` have yet to retract."""
        log_df = self.warehouse.read_table(self.name)
        watermark = min(
            (self.warehouse.position(table, 0) for table in downstream_tables),
            default=self.last_merge(),
        )
        compacted = self._without_superseded(
            log_df, log_df.filter(f"merge_number <= {watermark}")
        )
        compacted = compacted.withColumn(
            "previous", expr(f"IF(merge_number <= {watermark}, NULL, previous)")
        )
        return self.warehouse.replace_table(
            compacted, self.name, position=self.warehouse.position(self.name)
        )

    def changes(self, after_merge: int = 0) -> DataFrame:
        """Return the tracked columns of rows added (``sign`` 1) or retracted (``sign`` -1) after ``after_merge``."""
        new_cols = ", ".join(self._tracked)
        old_cols = ", ".join(f"previous.{name}" for name in self._tracked)
        entries = self.warehouse.read_table(
            self.name, after_version=after_merge
        ).filter(f"merge_number > {after_merge}")
        stack_expr = f"stack(2, 1, {new_cols}, IF(previous IS NULL, 0, -1), {old_cols}) AS (sign, {new_cols})"
        return entries.selectExpr(stack_expr).filter("sign != 0")

    def update_totals(self, name: str, keys: Sequence[str]) -> None:
        """Apply unprocessed merges to the aggregate table ``name``, grouped by the tracked columns ``keys``.

        Only groups affected by those merges change. The table records the last merge applied, so a failure
        before or after this step neither loses nor double counts changes.
        """
        last_applied = self.warehouse.position(name, 0)
        last_merge = self.last_merge()
        if last_applied < last_merge:
            deltas = weight_totals(self.changes(last_applied), "sign").select(
                *keys, "qtd_contratos", "valor_total"
            )
            merge_totals(self.warehouse, name, deltas, keys, last_merge)

    def _without_superseded(self, log_df: DataFrame, upserts: DataFrame) -> DataFrame:
        superseded = upserts.selectExpr(_KEY, f"previous.{_VERSION}").filter(
            f"{_VERSION} IS NOT NULL"
        )
        return log_df.join(superseded, superseded.columns, "left_anti").selectExpr(
            *log_df.columns
        )


def merge_totals(
    warehouse: Warehouse,
    name: str,
    totals: DataFrame,
    keys: Sequence[str],
    position: int,
) -> None:
    """Add ``totals`` to the aggregate table ``name``, dropping groups with no remaining contracts."""
    if warehouse.version(name):
        totals = totals.unionByName(warehouse.read_table(name))
    warehouse.replace_table(
        aggregate_totals(totals, *keys).filter("qtd_contratos > 0"),
        name,
        position=position,
    )
