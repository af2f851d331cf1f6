"""Graph and record linkage queries that connect suppliers and agencies by contact details, contracts and names."""

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import names, networks
from tendershare.operators.contracts import get_latest_versions
from tendershare.queries.inputs import Inputs


def linked_supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share a phone number or email, which may indicate one business split into several."""
    inputs = Inputs(spark, data_dir)
    return networks.linked_supplier_groups(
        inputs.read_table("establishments"), inputs.current_mei
    )


def procurement_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each agency and micro-entrepreneur in the buyer-supplier graph."""
    return networks.procurement_network_rank(Inputs(spark, data_dir).current_mei)


def procurement_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of agencies and micro-entrepreneurs that trade mostly with each other."""
    return networks.procurement_communities(Inputs(spark, data_dir).current_mei)


def recover_suppliers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contracts with an invalid supplier ID to likely micro-entrepreneurs by name similarity."""
    inputs = Inputs(spark, data_dir)
    return names.recover_suppliers_by_name(
        get_latest_versions(inputs.contracts), inputs.named_registry
    )
