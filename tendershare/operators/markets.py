"""Market analyses by activity and state. Inputs named ``mei`` are the ``current_contracts`` rows flagged ``is_mei``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tendershare.functions.measures import safe_share
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.quantiles import weighted_median
from tendershare.operators.ranking import top_k_per_group
from tendershare.operators.registry import distinct_suppliers, with_cnpj
from tendershare.operators.totals import (
    cast_to_double,
    contract_measures,
    aggregate_totals,
)
from tendershare.session import materialize

# Code prefix length for each tier of the CNAE activity classification.
ACTIVITY_TIERS = {"division": 2, "group": 3, "class": 5, "subclass": 7}
IS_CLASSIFIED = r"mei_cnae RLIKE '^[0-9]{7}\\z'"


def state_trade_flows(mei: DataFrame) -> DataFrame:
    """Aggregate MEI contracts by buyer state and supplier state."""
    flows = mei.groupBy("orgao_uf", "mei_uf").agg(
        *contract_measures(), expr("count(DISTINCT fornecedor_cnpj) AS n_suppliers")
    )
    share = safe_share(
        col("valor_total"), expr("sum(valor_total) OVER (PARTITION BY orgao_uf)")
    )
    return flows.withColumn("share_of_buyer", share).selectExpr(
        "orgao_uf",
        "mei_uf",
        "orgao_uf = mei_uf AS is_local",
        "qtd_contratos",
        "n_suppliers",
        "double(valor_total) AS valor_total",
        "share_of_buyer",
    )


def activity_hierarchy_totals(mei: DataFrame) -> DataFrame:
    """Roll up totals to every tier of the activity classification. Malformed codes count once, as ``unclassified``."""
    activity, supplier, agency = map(col, ("mei_cnae", "fornecedor_cnpj", "orgao_cnpj"))
    # Pre-aggregate to one row per (activity, supplier) and per (activity, agency) before exploding into tiers.
    # Each supplier has a single activity, so suppliers can be counted without DISTINCT.
    pre_aggregated = mei.groupingSets(
        [[activity, supplier], [activity, agency]], activity, supplier, agency
    ).agg(*contract_measures())
    tier_entries_sql = ", ".join(
        f"'{tier}', left(mei_cnae, {digits})" for tier, digits in ACTIVITY_TIERS.items()
    )
    tier_map_sql = (
        f"IF({IS_CLASSIFIED}, map({tier_entries_sql}), map('unclassified', NULL))"
    )
    return (
        pre_aggregated.selectExpr("*", f"explode({tier_map_sql}) AS (tier, code)")
        .groupBy("tier", "code")
        .agg(
            expr("sum(IF(fornecedor_cnpj IS NULL, 0, qtd_contratos)) AS qtd_contratos"),
            expr("count(fornecedor_cnpj) AS n_suppliers"),
            expr("count(DISTINCT orgao_cnpj) AS n_agencies"),
            expr(
                "double(sum(IF(fornecedor_cnpj IS NULL, 0, valor_total))) AS valor_total"
            ),
        )
    )


def competitor_ranking(mei: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` suppliers by value in each market (activity and state), with their market share."""
    market_keys = ["mei_cnae", "mei_uf"]
    supplier_totals = materialize(
        aggregate_totals(
            mei.dropna(subset=market_keys), *market_keys, "fornecedor_cnpj"
        ),
        "market-suppliers",
    )
    market_totals = supplier_totals.groupBy(*market_keys).agg(
        expr("count(*) AS market_suppliers"), expr("sum(valor_total) AS market_value")
    )
    top_suppliers = top_k_per_group(
        supplier_totals, market_keys, [desc("valor_total"), "fornecedor_cnpj"], k
    )
    return (
        top_suppliers.join(market_totals, market_keys)
        .withColumn("market_share", safe_share(col("valor_total"), col("market_value")))
        .selectExpr(
            *market_keys,
            "position",
            "fornecedor_cnpj",
            "qtd_contratos",
            "double(valor_total) AS valor_total",
            "market_suppliers",
            "market_share",
        )
    )


def market_concentration(mei: DataFrame) -> DataFrame:
    """Compute each activity's Herfindahl-Hirschman index, top-four share and fewest suppliers covering half its value."""
    amounts = materialize(
        aggregate_totals(mei.filter("valor_global > 0"), "mei_cnae", "fornecedor_cnpj"),
        "supplier-amounts",
    )
    # Wrap the activity in a struct to make the join key null-safe.
    amounts = amounts.selectExpr(
        "struct(mei_cnae) AS activity", "valor_total AS amount"
    )
    activity_stats = amounts.groupBy("activity").agg(
        expr("count(*) AS n_suppliers"), expr("sum(pow(amount, 2)) AS squares")
    )
    top_four = (
        top_k_per_group(amounts, ["activity"], [desc("amount")], 4)
        .groupBy("activity")
        .agg(expr("sum(amount) AS top_four"))
    )
    medians = weighted_median(amounts, "activity", "amount", "amount", descending=True)
    # Suppliers may tie at the weighted median. Exact ceiling division gives how many are needed to reach half the value.
    shortfall = "(total_weight - 2 * weight_before)"
    divisor = "(2 * halfway)"
    return (
        activity_stats.join(top_four, "activity")
        .join(medians, "activity")
        .selectExpr(
            "activity.mei_cnae",
            "n_suppliers",
            "double(total_weight) AS valor_total",
            "squares / pow(total_weight, 2) AS hhi",
            "double(top_four) / double(total_weight) AS top4_share",
            f"rows_before + {shortfall} DIV {divisor} + int({shortfall} % {divisor} > 0) AS suppliers_for_half",
        )
    )


def contract_value_outliers(
    mei: DataFrame, factor: float = 20, min_contracts: int = 10
) -> DataFrame:
    """Return contracts whose value exceeds ``factor`` times the exact lower median for their activity."""
    priced = mei.filter("mei_cnae IS NOT NULL AND valor_global > 0")
    priced = materialize(
        priced.selectExpr(
            "numero_controle", "fornecedor_cnpj", "mei_cnae", "valor_global"
        ),
        "priced",
    )
    medians = (
        weighted_median(priced, "mei_cnae", "valor_global", "1L")
        .filter(f"total_weight >= {min_contracts:d}")
        .selectExpr(
            "mei_cnae",
            "total_weight AS activity_contracts",
            "halfway AS activity_median",
        )
    )
    return (
        skew_safe_join(priced, medians, "mei_cnae")
        .filter(f"valor_global > activity_median * {factor}")
        .selectExpr(
            *priced.columns,
            "activity_contracts",
            "activity_median",
            "double(valor_global) / double(activity_median) AS ratio",
        )
    )


def local_supply_opportunities(
    current: DataFrame, registry: DataFrame, establishments: DataFrame, max_value: float
) -> DataFrame:
    """Compare small contracts won by non-MEI suppliers with local MEI supplier counts, by buyer state and activity.

    A contract's activity is its supplier's lowest main activity code. A supplier is idle if it has no contracts at all.
    """
    valid_establishments = with_cnpj(establishments).filter("cnpj IS NOT NULL")
    market_keys = ["uf", "cnae_codigo"]
    is_demand = f"NOT is_mei AND valor_global > 0 AND valor_global <= {max_value}"
    sales = aggregate_totals(
        current,
        expr("fornecedor_cnpj AS cnpj"),
        expr(f"IF({is_demand}, orgao_uf, NULL) AS uf"),
    )
    sales = materialize(sales, "sales")
    main_activities = valid_establishments.groupBy("cnpj").agg(
        F.min("cnae_code").alias("cnae_codigo")
    )
    demand = aggregate_totals(
        sales.join(main_activities, "cnpj").dropna(subset=market_keys), *market_keys
    )

    codes_sql = (
        "array_prepend(coalesce(split(secondary_cnaes, ','), array()), cnae_code)"
    )
    all_activities = valid_establishments.selectExpr(
        "cnpj", f"posexplode({codes_sql}) AS (place, cnae_codigo)"
    )
    all_activities = all_activities.groupBy("cnpj", "cnae_codigo").agg(
        expr("min(place) = 0 AS is_main")
    )
    awarded_suppliers = sales.groupBy("cnpj").agg(lit(True).alias("sells"))
    supply = (
        distinct_suppliers(registry)
        .join(awarded_suppliers, "cnpj", "left")
        .join(all_activities, "cnpj")
        .groupBy(market_keys)
        .agg(
            expr("count_if(is_main) AS n_mei_main"),
            expr("count_if(NOT is_main) AS n_mei_secondary"),
            expr("count_if(sells IS NULL) AS n_mei_idle"),
        )
    )
    return cast_to_double(
        demand.join(supply, market_keys, "left").fillna(0), "valor_total"
    )
