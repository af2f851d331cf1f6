"""Jobs that land portal responses, then stage, validate and match contracts against the registry."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tendershare.errors import CorruptInputError
from tendershare.operators.contracts import (
    current_contracts,
    mei_contracts,
    normalize_contracts,
    filter_published_between,
    valid_contracts,
)
from tendershare.operators.joins import skew_safe_join
from tendershare.session import run_concurrently
from tendershare.sources import portal
from tendershare.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


def land_contracts(
    warehouse: Warehouse,
    responses: DataFrame,
    date_range: tuple[date, date] | None = None,
) -> int:
    """Overwrite the JSON Lines output ``landed_contracts`` and return its contract count.

    ``date_range`` optionally filters by publication date. Failed responses are written to ``failed_responses``.
    """
    lines = portal.to_json_lines(portal.read_contract_pages(responses), date_range)
    counts = run_concurrently(
        warehouse.spark,
        {
            "landed": lambda: warehouse.replace_table(
                lines, "landed_contracts", file_format="text"
            ),
            "failed": lambda: warehouse.replace_table(
                portal.failed_responses(responses), "failed_responses"
            ),
        },
    )
    if counts["failed"]:
        log.warning(
            "%d responses failed or cannot be read; see the table failed_responses",
            counts["failed"],
        )
    return counts["landed"]


def stage_contracts(
    warehouse: Warehouse, landing_dir: str, refuse_broken_files: bool = True
) -> int:
    """Overwrite the staging table ``contracts`` from JSON Lines files and return its row count.

    Files with any malformed line are skipped entirely and listed in ``refused_files``. Detecting them takes an
    extra scan. With ``refuse_broken_files=False``, that scan is skipped and a malformed line fails the job.
    """
    if refuse_broken_files:
        return warehouse.replace_table(
            _parse_and_normalize(read_loadable_lines(warehouse, landing_dir)),
            "contracts",
        )
    return warehouse.replace_table(
        _parse_and_normalize(portal.read_json_lines(warehouse.spark, landing_dir)),
        "contracts",
    )


def read_loadable_lines(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Read the lines of well-formed files. Malformed files are logged and listed in ``refused_files``."""
    lines = portal.read_json_lines(warehouse.spark, landing_dir)
    if error_message := _quarantine_malformed_files(warehouse, lines):
        log.warning("%s", error_message)
        return skew_safe_join(
            lines, warehouse.read_table("refused_files"), "file_name", "left_anti"
        )
    return lines


def stage_jsonl_contracts(
    warehouse: Warehouse, path: str, date_range: tuple[date, date]
) -> int:
    """Overwrite ``contracts`` with the records in a directory's ``.jsonl`` files published within ``date_range``.

    Raises ``CorruptInputError`` without staging anything if any file is malformed.
    """
    lines = portal.read_json_lines(warehouse.spark, path, portal.LINES)
    if error_message := _quarantine_malformed_files(warehouse, lines):
        raise CorruptInputError(error_message)
    return warehouse.replace_table(
        filter_published_between(_parse_and_normalize(lines), *date_range), "contracts"
    )


def store_valid_contracts(warehouse: Warehouse, contracts: DataFrame) -> int:
    """Overwrite ``valid_contracts`` and return its row count. The raw and valid counts are logged."""
    observation = Observation()
    observed_df = contracts.observe(observation, expr("count(*) AS n_raw"))
    n_valid = warehouse.replace_table(valid_contracts(observed_df), "valid_contracts")
    n_raw = observation.get["n_raw"] if n_valid else contracts.count()
    log.info("%d of %d contracts have a valid supplier id", n_valid, n_raw)
    return n_valid


def store_mei_contracts(
    warehouse: Warehouse, contracts: DataFrame, registry: DataFrame, cnaes: DataFrame
) -> int:
    """Overwrite ``mei_contracts`` with the valid contracts that match the registry and return its row count."""
    return warehouse.replace_table(
        mei_contracts(valid_contracts(contracts), registry, cnaes), "mei_contracts"
    )


def store_current_contracts(
    warehouse: Warehouse, contracts: DataFrame, registry: DataFrame
) -> int:
    """Overwrite ``current_contracts`` with the latest versions, so downstream analyses need not deduplicate."""
    return warehouse.replace_table(
        current_contracts(contracts.drop("other_fields"), registry), "current_contracts"
    )


def _parse_and_normalize(lines: DataFrame) -> DataFrame:
    return normalize_contracts(portal.with_other_fields(portal.parse_contracts(lines)))


def _quarantine_malformed_files(warehouse: Warehouse, lines: DataFrame) -> str:
    """Overwrite ``refused_files`` and return an error message naming them, or an empty string if there are none."""
    if not (
        n_malformed := warehouse.replace_table(
            portal.find_malformed_files(lines), "refused_files"
        )
    ):
        return ""
    file_names = ", ".join(
        row.file_name
        for row in warehouse.read_table("refused_files").take(_MAX_LOGGED_FILES)
    )
    return f"Refused {file_names} for broken lines; the table refused_files names all {n_malformed}"
