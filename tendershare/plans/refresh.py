"""Monthly refresh pipeline: a single entry point that builds all tables and report datasets from landed files.

Each step's outcome is appended to a run log stored with the tables. Rerunning an interrupted or failed run resumes
it: completed steps are skipped, provided that the inputs and parameters are unchanged.
"""

import hashlib
import logging
import threading
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators.contracts import WINDOW_DAYS
from tendershare.operators.kpis import KPI_TABLES, table_counts
from tendershare.operators.registry import ACTIVE_CODES
from tendershare.plans import contracts, publishing, registry
from tendershare.session import run_concurrently
from tendershare.sources.folders import Journal
from tendershare.sources.landing import list_files
from tendershare.sources.portal import LINES, detect_input_format, read_responses
from tendershare.sources.schemas import SHARD_KINDS, ShardKind
from tendershare.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PHASES = ("load", "prepare", "match", "kpis", "report")
CONTRACT_TABLES = ("contracts", "valid_contracts", "mei_contracts")
TABLES = (
    *(kind.table for kind in SHARD_KINDS),
    "active_mei",
    *CONTRACT_TABLES,
    *KPI_TABLES,
)

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
UNFINISHED = "unfinished"


def refresh(
    spark: SparkSession,
    registry_dir: str,
    contracts_path: str,
    out_dir: str,
    as_of: date,
    days_back: int = WINDOW_DAYS,
    codes: Sequence[str] = ACTIVE_CODES,
    kinds: Sequence[ShardKind] = SHARD_KINDS,
    stop_after: str = PHASES[-1],
) -> Warehouse:
    """Rebuild all tables in ``out_dir`` for the run date ``as_of``. The first failure aborts the run.

    ``contracts_path`` is any input that ``read_responses`` accepts, or previously landed ``.jsonl`` files; a malformed
    ``.jsonl`` file fails the run. ``kinds`` defines the registry file layouts.
    ``stop_after`` is the last of the ``PHASES`` to run; a later call resumes with the remaining phases.
    """
    phases = PHASES[: PHASES.index(stop_after) + 1]
    warehouse = Warehouse(spark, out_dir)
    date_range = (as_of - timedelta(days_back), as_of)
    shards = list_files(spark, registry_dir)
    contract_files = list_files(spark, contracts_path)
    is_landed = detect_input_format(contract_files) == LINES

    def land_contracts() -> int:
        return contracts.land_contracts(
            warehouse, read_responses(spark, contracts_path), date_range
        )

    def stage_contracts() -> int:
        if is_landed:
            return contracts.stage_jsonl_contracts(
                warehouse, contracts_path, date_range
            )
        return contracts.stage_contracts(
            warehouse,
            *warehouse.locations("landed_contracts"),
            refuse_broken_files=False,
        )

    def make_step(job: Callable[..., int], *table_names: str) -> Callable[[], int]:
        return lambda: job(warehouse, *map(warehouse.read_table, table_names))

    # Steps within a phase are independent and run concurrently on the cluster.
    steps = {
        "load": {
            **{
                f"import {k.table}": partial(
                    registry.import_shards, warehouse, registry_dir, k, shards
                )
                for k in kinds
            },
            **({} if is_landed else {"land contracts": land_contracts}),
        },
        "prepare": {
            "build registry": lambda: registry.build_registry(
                warehouse, warehouse, codes
            ),
            "stage contracts": stage_contracts,
        },
        "match": {
            "validate contracts": make_step(
                contracts.store_valid_contracts, "contracts"
            ),
            "match contracts": make_step(
                contracts.store_mei_contracts, "contracts", "active_mei", "cnaes"
            ),
            "pick latest versions": make_step(
                contracts.store_current_contracts, "contracts", "active_mei"
            ),
        },
        "kpis": {"publish KPIs": lambda: publishing.publish_kpis(warehouse)},
        "report": {
            "publish report": lambda: publishing.publish_report(warehouse, as_of)
        },
    }
    fingerprint = hashlib.sha256(
        repr((shards, contract_files, date_range, tuple(codes), tuple(kinds))).encode()
    ).hexdigest()
    tracker = _RunTracker(
        warehouse, fingerprint, as_of=str(as_of), days_back=days_back, codes=list(codes)
    )
    try:
        for phase in phases:
            run_concurrently(
                spark,
                {
                    name: partial(tracker.step, name, action)
                    for name, action in steps[phase].items()
                },
            )
    except Exception:
        tracker.close(FAILED)
        raise
    tracker.close(SUCCEEDED if phases == PHASES else UNFINISHED)
    return warehouse


def summarize_refresh(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total value of each refreshed table, as stored."""
    return table_counts({name: warehouse.read_table(name) for name in TABLES})


def read_run_log(warehouse: Warehouse) -> list[dict]:
    """Return the log entries of the latest run, oldest first."""
    journal, entries = _journal(warehouse), []
    for entry_number in range(len(journal), 0, -1):
        entries.insert(0, journal.entry(entry_number))
        if entries[0]["outcome"] == STARTED:
            break
    return entries


def is_complete(warehouse: Warehouse) -> bool:
    """Return whether the latest run wrote all its tables. If not, the warehouse may mix tables from different runs."""
    return any(
        entry["step"] == "run" and entry["outcome"] == SUCCEEDED
        for entry in read_run_log(warehouse)
    )


def _journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.folder, "_runs")


class _RunTracker:
    """Records a run's step outcomes and skips steps already completed by an unfinished run with the same inputs."""

    def __init__(self, warehouse: Warehouse, inputs: str, **parameters):
        self._journal = _journal(warehouse)
        self._lock = threading.Lock()
        self._started = time.monotonic()
        self._outcomes: dict[str, str] = {}
        previous_entries = read_run_log(warehouse)
        self._kept = []
        completed_steps = [
            entry["step"] for entry in previous_entries if entry["outcome"] == SUCCEEDED
        ]
        if (
            previous_entries
            and previous_entries[0]["inputs"] == inputs
            and "run" not in completed_steps
        ):
            self._kept = previous_entries[0]["kept"] + completed_steps
            log.info(
                "Resuming an unfinished run; keeping %s",
                ", ".join(self._kept) or "nothing",
            )
        self._record("run", STARTED, inputs=inputs, kept=self._kept, **parameters)

    def step(self, name: str, action: Callable[[], int]) -> None:
        if name in self._kept:
            return
        start_time = time.monotonic()
        outcome = FAILED
        details = {}
        try:
            details, outcome = {"n_rows": action()}, SUCCEEDED
        except Exception as error:
            details = {"error": f"{type(error).__name__}: {error}"}
            raise
        finally:
            self._outcomes[name] = outcome
            self._record(
                name,
                outcome,
                seconds=round(time.monotonic() - start_time, 2),
                **details,
            )

    def close(self, outcome: str) -> None:
        failed = [
            name
            for name, step_outcome in self._outcomes.items()
            if step_outcome == FAILED
        ]
        elapsed = round(time.monotonic() - self._started, 2)
        self._record(
            "run",
            outcome,
            seconds=elapsed,
            n_run=len(self._outcomes),
            n_kept=len(self._kept),
            failed=failed,
        )

    def _record(self, step: str, outcome: str, **details) -> None:
        level = {FAILED: logging.ERROR, UNFINISHED: logging.WARNING}.get(
            outcome, logging.INFO
        )
        log.log(level, "%s %s %s", step, outcome, details)
        with self._lock:
            self._journal.add(
                len(self._journal) + 1, {"step": step, "outcome": outcome, **details}
            )
