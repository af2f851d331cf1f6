"""Recommends new agencies to micro-entrepreneurs based on the sales of suppliers in the same region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tendershare.operators.joins import skew_safe_join
from tendershare.operators.ranking import rank_per_group, top_k_per_group
from tendershare.session import materialize

# A supplier's peer groups by geographic level: the grouping key expression and the level's weight.
_GEO_LEVELS = {
    "town": ("concat_ws('/', mei_uf, mei_municipio)", 1.0),
    "state": ("mei_uf", 1.0),
    "country": ("''", 0.6),
}
# Pseudo-count added to each peer group's sales, so that very small groups do not produce overconfident scores.
_PRIOR_SALES = 20


def agency_recommendations(mei: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """For each supplier with contracts before ``cutoff``, return the top ``k`` agencies it has not yet sold to.

    An agency's score is its largest weighted share of sales in any of the supplier's peer groups. For a supplier with
    ``n`` buyers, the top ``k`` new agencies must come from the top ``n + k`` of each group. Limiting candidates to
    those ranks gives the exact top ``k`` without a cross join of suppliers and agencies.
    """
    history = mei.filter(f"dia < DATE'{cutoff}' AND orgao_cnpj IS NOT NULL")
    supplier_columns = ("fornecedor_cnpj", "mei_uf", "mei_municipio", "mei_cnae")
    sales = materialize(
        history.select(*supplier_columns, "orgao_cnpj").distinct(), "sales"
    )
    stack_args = ", ".join(
        f"'{level}:' || {key_expr}, {weight}D"
        for level, (key_expr, weight) in _GEO_LEVELS.items()
    )
    peer_groups_expr = f"stack({len(_GEO_LEVELS)}, {stack_args}) AS (circle, weight)"

    agency_counts = (
        sales.selectExpr(peer_groups_expr, "orgao_cnpj")
        .filter("circle IS NOT NULL")
        .groupBy("circle", "orgao_cnpj")
        .count()
    )
    agency_counts = materialize(agency_counts, "votes")
    group_totals = agency_counts.groupBy("circle").agg(
        expr(f"sum(count) + {_PRIOR_SALES} AS sales"), expr("count(*) AS listed")
    )
    members = (
        sales.groupBy(*supplier_columns)
        .agg(expr("count(*) AS n_buyers"))
        .selectExpr("*", peer_groups_expr)
    )
    candidate_ranks = skew_safe_join(members, group_totals, "circle").selectExpr(
        "fornecedor_cnpj",
        "circle",
        "weight / sales AS score_per_vote",
        f"explode(sequence(1L, least(n_buyers + {k:d}, listed))) AS position",
    )
    scores = (
        skew_safe_join(
            candidate_ranks,
            rank_per_group(agency_counts, ["circle"], "count", "orgao_cnpj"),
            ["circle", "position"],
        )
        .groupBy("fornecedor_cnpj", "orgao_cnpj")
        .agg(expr("max(count * score_per_vote) AS score"))
        .join(sales, ["fornecedor_cnpj", "orgao_cnpj"], "left_anti")
    )
    top_agencies = top_k_per_group(
        scores, ["fornecedor_cnpj"], [desc("score"), "orgao_cnpj"], k
    )
    return top_agencies.selectExpr("fornecedor_cnpj", "position", "orgao_cnpj", "score")
