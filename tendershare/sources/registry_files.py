"""Read registry tables directly from a landing folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendershare.errors import MissingInputError
from tendershare.sources import shards
from tendershare.sources.landing import LandedFile, list_files
from tendershare.sources.schemas import (
    CNAES,
    COMPANIES,
    ESTABLISHMENTS,
    TAX_OPTIONS,
    ShardKind,
)

log = logging.getLogger(__name__)


def read_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per company, with its CNPJ root, name and legal form."""
    return read_registry_table(spark, landing_dir, COMPANIES)


def read_establishments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per head office or branch, with its CNPJ parts, status, activity, location and contact details."""
    return read_registry_table(spark, landing_dir, ESTABLISHMENTS)


def read_tax_options(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per company under the simplified tax regime, with its MEI flag and period."""
    return read_registry_table(spark, landing_dir, TAX_OPTIONS)


def read_cnaes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read economic activity codes and descriptions. The result is empty if the batch has no CNAE file."""
    return read_registry_table(spark, landing_dir, CNAES)


def optional_dimension(
    spark: SparkSession, landing_dir: str, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Read any other registry lookup table, mapping its leading fields to ``columns``. Empty if no file matches."""
    kind = ShardKind(
        "lookup",
        pattern,
        dict(enumerate(columns)),
        excluded=CNAES.excluded,
        is_lookup=True,
    )
    return read_registry_table(spark, landing_dir, kind)


def read_registry_table(
    spark: SparkSession, landing_dir: str, kind: ShardKind
) -> DataFrame:
    """Read the well-formed records from all landed files of a shard kind, using the column names in its layout."""
    return read_shards(spark, find_shards(spark, landing_dir, kind), kind)


def find_shards(
    spark: SparkSession,
    landing_dir: str,
    kind: ShardKind,
    listing: Sequence[LandedFile] = (),
) -> list[LandedFile]:
    """Find the landed files of a shard kind, reusing ``listing`` if given. Raise if none match, except for lookups."""
    files = [
        file
        for file in listing or list_files(spark, landing_dir)
        if kind.matches(file.file_name)
    ]
    if not files:
        message = f"No {kind.table} file matching {kind.pattern} in {landing_dir}"
        if not kind.is_lookup:
            raise MissingInputError(message)
        log.warning("%s; codes will stand in for their descriptions", message)
    return files


def read_shards(
    spark: SparkSession, files: Sequence[LandedFile], kind: ShardKind
) -> DataFrame:
    """Read the registry table for ``kind`` from the given files only."""
    return to_registry_table(
        shards.scan_records(spark, files, kind.layout, kind.encoding), kind
    )


def to_registry_table(records: DataFrame, kind: ShardKind) -> DataFrame:
    """Drop malformed scanned records and apply the column layout of ``kind``."""
    df = shards.apply_layout(shards.accepted(records), kind.layout)
    return df.drop("file_name") if kind.is_lookup else df
