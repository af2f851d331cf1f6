"""Graph analysis of suppliers and agencies: connected components, PageRank and community detection."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tendershare.functions.identifiers import digits_only, extract_cnpj_root
from tendershare.operators.components import connected_components
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.registry import with_padded_root
from tendershare.operators.totals import aggregate_totals
from tendershare.session import materialize

log = logging.getLogger(__name__)

_SIDES = ("supplier", "agency")
_CHECKPOINT_INTERVAL = 10
_ROUNDING_ERROR = 1e-12


def linked_supplier_groups(
    establishments: DataFrame, mei: DataFrame, max_companies_per_contact: int = 20
) -> DataFrame:
    """Return companies transitively linked by shared phones or e-mails, with their group's size and MEI contract value.

    Contacts shared by more than ``max_companies_per_contact`` companies are ignored as bookkeepers or placeholders.
    For other contacts, each company is linked to the smallest root, giving the same components as linking all pairs.
    """
    contacts = (
        with_padded_root(establishments)
        .withColumn("phone", digits_only(col("phone")))
        .selectExpr(
            "cnpj_root",
            "posexplode(array(phone, lower(trim(email)))) AS (kind, contact)",
        )
        .filter("cnpj_root IS NOT NULL AND contact != ''")
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(expr("min(cnpj_root) AS first_root"), expr("count(*) AS sharers"))
        .filter(f"sharers BETWEEN 2 AND {max_companies_per_contact:d}")
    )
    edges = skew_safe_join(contacts, shared_contacts, ["kind", "contact"]).filter(
        "cnpj_root != first_root"
    )
    members = connected_components(edges.select("cnpj_root", "first_root"))
    root_totals = aggregate_totals(
        mei, extract_cnpj_root(col("fornecedor_cnpj")).alias("node")
    )
    groups = (
        members.join(root_totals, "node", "left")
        .groupBy("component")
        .agg(
            expr("min(node) AS group_root"),
            expr("count(*) AS group_size"),
            expr("double(coalesce(sum(valor_total), 0)) AS group_mei_valor"),
        )
    )
    return (
        skew_safe_join(members, groups, "component")
        .drop("component")
        .withColumnRenamed("node", "cnpj_root")
    )


def build_trade_edges(mei: DataFrame) -> DataFrame:
    """Build the ``supplier``, ``agency`` edge list, with each pair's contract count as ``weight``."""
    pairs = mei.filter("orgao_cnpj IS NOT NULL").selectExpr(
        "fornecedor_cnpj AS supplier", "orgao_cnpj AS agency"
    )
    return materialize(
        pairs.groupBy("supplier", "agency").agg(expr("count(*) AS weight")), "links"
    )


def _build_indexed_graph(mei: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes, indexed in id order, and the edges with each endpoint's index and strength (weighted degree).

    The indices are materialized so that they stay stable and iterations shuffle integers instead of strings.
    """
    edges = build_trade_edges(mei)
    nodes = (
        edges.selectExpr(
            "stack(2, 'supplier', supplier, 'agency', agency) AS (node_type, node_id)",
            "weight",
        )
        .groupBy("node_type", "node_id")
        .agg(expr("count(*) AS degree"), expr("sum(weight) AS strength"))
        .orderBy("node_id", "node_type")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    for side in _SIDES:
        endpoints = nodes.filter(f"node_type = '{side}'").select(
            "node_id", "node", "strength"
        )
        renamed = edges.withColumnRenamed(side, "node_id")
        edges = skew_safe_join(
            renamed, endpoints.toDF("node_id", side, f"{side}_strength"), "node_id"
        ).drop("node_id")
    return nodes, edges


def procurement_network_rank(
    mei: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of suppliers and agencies with a fixed number of synchronous iterations."""
    nodes, edges = _build_indexed_graph(mei)
    transition_expr = """stack(2,
        supplier, agency, weight / supplier_strength,
        agency, supplier, weight / agency_strength
    ) AS (node, neighbour, chance)"""
    transitions = materialize(edges.selectExpr(transition_expr), "steps")
    n_nodes = max(nodes.count(), 1)

    scores = nodes.select("node", lit(1 / n_nodes).alias("score"))
    target_node = expr("neighbour AS node")
    updated_score = (
        (1 - damping) / n_nodes + damping * expr("sum(score * chance)")
    ).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
        scores = (
            skew_safe_join(transitions, scores, "node")
            .groupBy(target_node)
            .agg(updated_score)
        )
    return nodes.join(scores, "node").select("node_type", "node_id", "degree", "score")


def procurement_communities(mei: DataFrame) -> DataFrame:
    """Detect communities of suppliers and agencies that trade mostly among themselves.

    Each agency starts in its own community. Every iteration reassigns suppliers, then agencies, to the community
    with the highest modularity gain, and merges communities where that improves it further. Updating one side at a
    time prevents oscillation. The loop stops when modularity no longer improves and returns the best assignment.

    Returns one row per node: its contract count, its community (identified by the agency with the most contracts),
    the community's agency and supplier counts, and ``internal_share``, the fraction of its members' contracts that
    are within the community.
    """
    nodes, edges = _build_indexed_graph(mei)
    agencies = nodes.filter("node_type = 'agency'").selectExpr(
        "node AS agency", "node AS community", "strength"
    )
    edges = materialize(edges, "numbered-links")
    total_weight = agencies.agg(F.sum("strength")).first()[0] or 1
    modularity, best_state = -1.0, ()
    while True:
        suppliers = _reassign_communities(edges, "supplier", agencies, total_weight)
        agencies = _reassign_communities(edges, "agency", suppliers, total_weight)
        community_edges = materialize(
            _aggregate_community_edges(edges, suppliers, agencies), "trade"
        )
        volumes = community_edges.groupBy("community").agg(
            expr("sum(weight) AS volume"),
            expr("sum(IF(community = partner, weight, 0)) AS internal"),
        )
        previous_modularity = modularity
        modularity = (
            volumes.selectExpr(
                f"sum(internal / {2 * total_weight} - pow(volume / {2 * total_weight}, 2))"
            ).first()[0]
            or 0
        )
        log.info("modularity %.6f", modularity)
        if modularity <= previous_modularity + _ROUNDING_ERROR:
            break
        best_state = suppliers, agencies, volumes
        merged = skew_safe_join(
            agencies,
            _find_community_merges(community_edges, volumes, total_weight),
            "community",
            "left",
        )
        agencies = merged.selectExpr(
            "agency", "coalesce(partner, community) AS community", "strength"
        )

    suppliers, agencies, volumes = best_state
    assignments = suppliers.selectExpr("supplier AS node", "community").union(
        agencies.select("agency", "community")
    )
    members = nodes.join(assignments, "node")
    communities = members.groupBy("community").agg(
        expr("min(struct(node_type, -strength, node_id)).node_id AS community_id"),
        expr("count_if(node_type = 'agency') AS n_agencies"),
        expr("count_if(node_type = 'supplier') AS n_suppliers"),
    )
    return skew_safe_join(
        members, communities.join(volumes, "community"), "community"
    ).selectExpr(
        "node_type",
        "node_id",
        "strength AS qtd_contratos",
        "community_id",
        "n_agencies",
        "n_suppliers",
        "internal / volume AS internal_share",
    )


def _reassign_communities(
    edges: DataFrame, side: str, neighbours: DataFrame, total_weight: int
) -> DataFrame:
    """Assign each node of ``side`` to the community with the highest modularity gain (actual minus expected weight)."""
    candidates = skew_safe_join(edges, neighbours, neighbours.columns[0]).groupBy(
        side, "community", f"{side}_strength"
    )
    candidates = candidates.agg(expr("sum(weight) AS weight")).withColumnRenamed(
        f"{side}_strength", "strength"
    )
    expected = neighbours.groupBy("community").agg(
        expr(f"sum(strength) / {total_weight} AS by_chance")
    )
    best = expr(
        "max(struct(weight - strength * by_chance, community)).community AS community"
    )
    return materialize(
        skew_safe_join(candidates, expected, "community")
        .groupBy(side, "strength")
        .agg(best),
        side,
    )


def _aggregate_community_edges(
    edges: DataFrame, suppliers: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return ``community, partner, weight``: the contract count per pair of communities, in both directions."""
    labelled = skew_safe_join(
        edges, suppliers.selectExpr("supplier", "community AS selling"), "supplier"
    )
    labelled = skew_safe_join(
        labelled, agencies.selectExpr("agency", "community AS buying"), "agency"
    )
    bidirectional = labelled.selectExpr(
        "stack(2, selling, buying, buying, selling) AS (community, partner)", "weight"
    )
    return bidirectional.groupBy("community", "partner").agg(
        expr("sum(weight) AS weight")
    )


def _find_community_merges(
    edges: DataFrame, volumes: DataFrame, total_weight: int
) -> DataFrame:
    """Return ``community, partner`` merges for communities whose highest-gain partner is larger.

    If that partner is also being merged, its own merge target is used instead.
    """
    pairs = skew_safe_join(
        edges.filter("community != partner"),
        volumes.select("community", "volume"),
        "community",
    )
    pairs = skew_safe_join(
        pairs,
        volumes.selectExpr("community AS partner", "volume AS partner_volume"),
        "partner",
    )
    merges = (
        pairs.selectExpr(
            "*", f"weight - volume / {2 * total_weight} * partner_volume AS gain"
        )
        .filter("gain > 0")
        .groupBy("community", "volume")
        .agg(expr("max(struct(gain, partner_volume, partner)) AS best"))
        .filter(
            "best.partner_volume > volume OR (best.partner_volume = volume AND best.partner > community)"
        )
        .selectExpr("community", "best.partner")
    )
    merges = materialize(merges, "mergers")
    chained_merges = skew_safe_join(
        merges, merges.toDF("partner", "further"), "partner", "left"
    )
    return chained_merges.selectExpr(
        "community", "coalesce(further, partner) AS partner"
    )
