"""Data quality audits of the loaded tables and sensitivity checks on the KPI assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import kpis, participation, quality
from tendershare.operators.registry import active_mei_with_counts
from tendershare.queries.inputs import Inputs


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and orphaned registry keys, which silently drop or fan out rows in joins."""
    return quality.registry_key_audit(*Inputs(spark, data_dir).registry_tables)


def contract_exclusion_reasons(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = ()
) -> DataFrame:
    """Return the count and value of contracts not matched to an active micro-entrepreneur, by exclusion reason."""
    inputs = Inputs(spark, data_dir)
    return quality.contract_exclusion_reasons(
        inputs.contracts, *inputs.registry_tables, codes or inputs.status_codes
    )


def supplier_check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 14-digit supplier IDs with invalid check digits and suggest a likely correction."""
    inputs = Inputs(spark, data_dir)
    return quality.supplier_check_digit_audit(inputs.valid, inputs.registry)


def agency_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's data quality for the fields used by the KPIs."""
    return quality.agency_data_quality(Inputs(spark, data_dir).contracts)


def participation_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the MEI share varies with the status code treated as active."""
    inputs = Inputs(spark, data_dir)
    return participation.participation_by_status(
        inputs.valid, active_mei_with_counts(*inputs.registry_tables, codes=None)
    )


def participation_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate records, superseded versions and duplicate registry rows distort the MEI share."""
    inputs = Inputs(spark, data_dir)
    raw_participation = kpis.compute_participation(inputs.valid, inputs.registry)
    return participation.participation_deduplicated(raw_participation, inputs.current)


def participation_at_signing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MEI status as of the signing date with the status in the latest registry batch."""
    inputs = Inputs(spark, data_dir)
    return participation.participation_at_signing(
        inputs.current, inputs.read_table("tax_options")
    )
