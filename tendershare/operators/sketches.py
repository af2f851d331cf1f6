"""Bounded-size sketches for aggregations whose exact result would require an expensive shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def supplier_sketches(current_df: DataFrame) -> DataFrame:
    """Return the contract count and HyperLogLog sketches of all and MEI suppliers, per month and buyer state."""
    return (
        current_df.filter("dia IS NOT NULL AND orgao_uf IS NOT NULL")
        .groupBy(expr("trunc(dia, 'month') AS mes"), "orgao_uf")
        .agg(
            expr("count(*) AS qtd_contratos"),
            expr(f"hll_sketch_agg(fornecedor_cnpj, {SKETCH_PRECISION}) AS suppliers"),
            expr(
                f"hll_sketch_agg(IF(is_mei, fornecedor_cnpj, NULL), {SKETCH_PRECISION}) AS mei_suppliers"
            ),
        )
    )


def approx_distinct_suppliers(sketches: DataFrame) -> DataFrame:
    """Merge ``supplier_sketches`` to estimate distinct suppliers over a cube of month and state."""
    cube = sketches.cube("mes", "orgao_uf").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'month_state', 'month', 'state', 'all') AS breakdown"
        ),
        expr("sum(qtd_contratos) AS qtd_contratos"),
        expr("hll_sketch_estimate(hll_union_agg(suppliers)) AS approx_suppliers"),
        expr(
            "hll_sketch_estimate(hll_union_agg(mei_suppliers)) AS approx_mei_suppliers"
        ),
    )
    return cube.selectExpr("breakdown", "* EXCEPT (breakdown)")


def approx_value_quantiles(current_df: DataFrame) -> DataFrame:
    """Estimate contract value quantiles per buyer state, separately for MEI and non-MEI suppliers."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    stats = (
        current_df.filter("valor_global IS NOT NULL")
        .selectExpr("orgao_uf", "is_mei", "double(valor_global) AS value")
        .groupBy("orgao_uf", "is_mei")
        .agg(
            expr("count(*) AS qtd_contratos"),
            expr("min(value) AS valor_min"),
            expr("max(value) AS valor_max"),
            expr(
                f"approx_percentile(value, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
    )
    return stats.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def frequent_suppliers(valid_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the suppliers that account for at least ``min_share`` of all rows.

    A frequent-items sketch would need a second scan to count its candidates. Counting with map-side partial
    aggregation needs one scan and one shuffle of narrow rows, and is exact.
    """
    counts = valid_df.groupBy("fornecedor_cnpj").agg(
        expr("count(*) AS approx_contratos")
    )
    total = counts.selectExpr("sum(approx_contratos)").scalar()
    # No more than 1 / min_share suppliers can qualify.
    candidates = counts.orderBy(desc("approx_contratos")).limit(
        math.ceil(1 / min_share)
    )
    return candidates.withColumn("contratos_total", total).filter(
        f"approx_contratos >= contratos_total * {min_share}"
    )
