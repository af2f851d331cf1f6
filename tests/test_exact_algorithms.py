"""Test algorithms that avoid all-pairs joins or full group sorts against brute force on adversarial synthetic data."""

import logging
import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest

from tendershare.operators import markets, networks
from tendershare.operators.components import connected_components
from tendershare.operators.names import find_similar_names
from tendershare.operators.quantiles import weighted_median
from tendershare.operators.ranking import rank_per_group
from tendershare.operators.rivals import (
    generate_candidate_pairs,
    direct_competitors,
    build_supplier_profiles,
)
from tendershare.queries import links
from tests.compare import assert_same_rows
from tests.samples import make_dataframe

SALES_SCHEMA = (
    "mei_cnae string, mei_uf string, fornecedor_cnpj string, orgao_cnpj string"
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("k", [1, 5])
def test_direct_competitors_match_brute_force_in_dense_markets(spark, k):
    rng = random.Random(k)
    agencies = [f"a{n}" for n in range(40)]
    popularity = [1 / n for n in range(1, 41)]
    buyers = {
        f"s{n:03d}": set(
            rng.choices(agencies, popularity, k=rng.choice([1, 2, 4, 9, 60]))
        )
        for n in range(500)
    }
    buyers |= {
        f"{rng.choice('rt')}{n:03d}": buyers[f"s{rng.randrange(12):03d}"]
        for n in range(150)
    }
    states = {supplier: rng.choice("AAAAAAB") for supplier in buyers}
    expected = []
    for supplier, buyer_set in buyers.items():
        competitors = (
            other
            for other in buyers
            if other != supplier and states[other] == states[supplier]
        )
        overlaps = (
            (other, len(buyer_set & buyers[other]), len(buyer_set | buyers[other]))
            for other in competitors
        )
        top_k = sorted(
            (-n_shared, -n_shared / n_union, other)
            for other, n_shared, n_union in overlaps
            if n_shared
        )[:k]
        expected += [
            (supplier, rank, other, -neg_shared, -neg_jaccard)
            for rank, (neg_shared, neg_jaccard, other) in enumerate(top_k, 1)
        ]
    sales = [
        ("1", states[supplier], supplier, agency)
        for supplier, buyer_set in buyers.items()
        for agency in [*buyer_set, None]
    ]
    assert_same_rows(
        direct_competitors(make_dataframe(spark, SALES_SCHEMA, sales + sales[:50]), k),
        expected,
    )


@pytest.mark.parametrize(
    "buyers_of",
    [
        lambda rng, n: rng.sample(range(40), 20),
        lambda rng, n: ["hub", "other hub", n // 2],
        lambda rng, n: range(30),
    ],
    ids=["half of forty buyers each", "two hubs and a rare buyer", "all alike"],
)
def test_candidate_pair_count_is_bounded_in_dense_markets(spark, buyers_of):
    rng, n_suppliers = random.Random(3), 1200
    sales = [
        ("1", "A", f"s{n}", str(buyer))
        for n in range(n_suppliers)
        for buyer in buyers_of(rng, n)
    ]
    assert generate_candidate_pairs(
        build_supplier_profiles(make_dataframe(spark, SALES_SCHEMA, sales)), 5
    ).count() < 15 * len(sales)


@pytest.mark.parametrize(
    "crowd_limit", [0, 3, 10_000], ids=["all crowded", "some crowded", "none crowded"]
)
def test_fuzzy_match_finds_all_names_within_edit_distance(spark, crowd_limit):
    rng = random.Random(2)

    def generate_variants(n):
        for _ in range(n):
            letters = list(
                rng.choice(["ABABABABABAB", "MARIADASILVA", "COMERCIODEALIMENTOSSUL"])
            )
            for _ in range(rng.randrange(3)):
                index = rng.randrange(len(letters) + 1)
                letters[index : index + rng.randrange(2)] = rng.choice(["", "A", "B"])
            yield "".join(letters)

    input_names = set(generate_variants(200))
    registry_names = set(generate_variants(200))
    expected = [
        (a, b, distance)
        for a in input_names
        for b in registry_names
        if (distance := edit_distance(a, b)) <= 2
    ]
    name_dfs = make_dataframe(
        spark, "typed string", list(zip(input_names))
    ), make_dataframe(spark, "registered string", list(zip(registry_names)))
    assert_same_rows(find_similar_names(*name_dfs, crowd_limit), expected)


@pytest.mark.parametrize("edges_per_chunk", [40, 500_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, edges_per_chunk):
    chain = [f"c{n:04d}" for n in range(300)]
    star = [f"s{n}" for n in range(200)]
    pairs = [(f"p{n}", f"q{n}") for n in range(30)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        ("alone", "alone"),
    ]
    random.Random(1).shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_dataframe(spark, "a string, b string", edges), edges_per_chunk
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs, ["alone"]])
    )


@pytest.mark.parametrize("descending", [False, True])
def test_weighted_median_handles_ties_and_close_values(spark, descending):
    rng, rows, expected = random.Random(4), [], []
    for group in range(60):
        values = [
            Decimal(rng.choice([1, 10**7, 10**7, 10**19]) + rng.randrange(9)) / 10**4
            for _ in range(group + 1)
        ]
        weights = {value: rng.randrange(1, 4) for value in values}
        values.sort(reverse=descending)
        cum_weights = list(accumulate(weights[value] for value in values))
        median = next(
            value
            for value, cum_weight in zip(values, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        )
        preceding = values[: values.index(median)]
        expected.append(
            (
                group,
                median,
                cum_weights[-1],
                len(preceding),
                sum(map(weights.get, preceding)),
            )
        )
        rows += [(group, value, weights[value]) for value in values]
    actual_df = weighted_median(
        make_dataframe(spark, "g int, v decimal(20,4), w bigint", rows),
        "g",
        "v",
        "w",
        descending,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("amounts", "needed"),
    [([5] * 4, 2), ([5] * 5, 3), ([4, 2, 2, 2, 2], 2), ([9, 1], 1)],
)
def test_suppliers_for_half_handles_ties(spark, amounts, needed):
    rows = [
        (None, str(supplier), Decimal(amount))
        for supplier, amount in enumerate(amounts)
    ]
    mei_df = make_dataframe(
        spark,
        "mei_cnae string, fornecedor_cnpj string, valor_global decimal(20,4)",
        rows,
    )
    assert markets.market_concentration(mei_df).first().suppliers_for_half == needed


def test_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice("xxxy"), rng.choice([1, 1, 1, 2, 7]), str(n)) for n in range(900)
    ]
    ranked = rank_per_group(
        make_dataframe(spark, "g string, n bigint, id string", rows), ["g"], "n", "id"
    ).collect()
    for group in "xy":
        counts = sorted((n for g, n, _ in rows if g == group), reverse=True)
        assert sorted(
            (row.position, row.n) for row in ranked if row.g == group
        ) == list(enumerate(counts, 1))


def test_community_detection_recovers_planted_partition(spark):
    rng = random.Random(8)
    sales = [
        (
            None,
            None,
            f"{market}-s{supplier}",
            f"{market if n else rng.randrange(4)}-a{rng.randrange(5)}",
        )
        for market in range(4)
        for supplier in range(30)
        for n in range(9)
    ]
    actual = networks.procurement_communities(
        make_dataframe(spark, SALES_SCHEMA, [*sales, (None, None, "0-s0", None)])
    ).collect()
    assert len(actual) == 4 * 35 and len({row.community_id for row in actual}) == 4
    for row in actual:
        market = row.node_id[0]
        endpoint_counts = [
            (supplier[0] == market) + (agency[0] == market)
            for *_, supplier, agency in sales
        ]
        assert (row.community_id[:3], row.n_agencies, row.n_suppliers) == (
            f"{market}-a",
            5,
            30,
        )
        assert row.internal_share == pytest.approx(
            2 * endpoint_counts.count(2) / sum(endpoint_counts)
        )


def test_communities_have_high_internal_share_and_modularity(
    spark, typical_dir, empty_dir, caplog
):
    caplog.set_level(logging.INFO, networks.__name__)
    nodes = links.procurement_communities(spark, typical_dir).toPandas()
    weights = nodes.qtd_contratos / nodes.qtd_contratos.sum()
    internal_share = (weights * nodes.internal_share).sum()
    null_model_share = (weights.groupby(nodes.community_id).sum() ** 2).sum()
    assert internal_share > 0.7 and internal_share - null_model_share > 0.6
    modularities = [
        record.args[0] for record in caplog.records if record.name == networks.__name__
    ]
    assert modularities[-1] <= modularities[
        -2
    ] + 1e-12 and internal_share - null_model_share == pytest.approx(max(modularities))
    assert not nodes.duplicated(["node_type", "node_id"]).any()
    assert links.procurement_communities(spark, empty_dir).isEmpty()
