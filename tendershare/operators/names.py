"""Fuzzy matching of supplier names against the registry: an exact similarity join with edit distance at most 2.

Each name is split into five segments, of which two edits can affect at most two. Registered names get ten blocking
keys, one per pair of omitted segments. Query names get the same keys, with variants for the offsets caused by
insertions and deletions. Only names that share a blocking key are compared.

Names with a lot of boilerplate can produce hot keys. To avoid comparing all their pairs, they are blocked again on
two-character deletion keys, which only near-identical names share. Neither strategy loses a true match.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tendershare.functions.identifiers import LEGAL_ENTITY, has_person_type
from tendershare.functions.text import name_key
from tendershare.operators.joins import skew_safe_join
from tendershare.session import materialize, ensure_min_partitions

MAX_EDITS = 2
# Shorter names are too likely to be within two edits by chance.
MIN_LETTERS = 10

_N_SEGMENTS = 5
_SHIFTS = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]
_DISTANCE = f"levenshtein(typed, registered, {MAX_EDITS}) AS distance"


def recover_suppliers_by_name(
    latest: DataFrame, registry: DataFrame, hot_key_threshold: int = 64
) -> DataFrame:
    """Match legal-entity contracts with an invalid supplier id to MEI ids whose name is within two edits."""

    def normalize_names(
        df: DataFrame, id_col: str, name_col: str, alias: str
    ) -> DataFrame:
        normalized = df.select(id_col, name_key(col(name_col)).alias(alias))
        return materialize(normalized, alias).filter(
            f"length({alias}) >= {MIN_LETTERS}"
        )

    missing_cnpj = latest.filter(
        has_person_type(col("tipo_pessoa"), LEGAL_ENTITY)
    ).filter("fornecedor_cnpj IS NULL")
    contracts = normalize_names(
        missing_cnpj, "numero_controle", "nome_fornecedor", "typed"
    )
    suppliers = normalize_names(
        registry.filter("cnpj IS NOT NULL"), "cnpj", "razao_social", "registered"
    )
    pairs = find_similar_names(
        contracts.select("typed").distinct(),
        suppliers.select("registered").distinct(),
        hot_key_threshold,
    )
    min_distances = (
        skew_safe_join(suppliers, pairs, "registered")
        .groupBy("typed", "cnpj")
        .agg(expr("min(distance) AS distance"))
    )
    return skew_safe_join(contracts, min_distances, "typed").selectExpr(
        "numero_controle", "cnpj", "distance"
    )


def find_similar_names(
    query_names: DataFrame, registered_names: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """Return all ``typed, registered, distance`` matches within two edits. Each input is one column of distinct names.

    A blocking key is hot if more than ``hot_key_threshold`` names share it on each side. The threshold affects only
    the blocking strategy, not the result.
    """
    probes = _segment_blocking_keys(query_names, _SHIFTS)
    index = _segment_blocking_keys(registered_names, [(0, 0)])
    hot_probe_keys = _find_hot_keys(probes, hot_key_threshold)
    hot_keys = _find_hot_keys(
        skew_safe_join(index, hot_probe_keys, "key", "left_semi"), hot_key_threshold
    )
    candidates = _join_on_blocking_key(
        index, skew_safe_join(probes, hot_keys, "key", "left_anti")
    )
    if not hot_keys.isEmpty():
        hot_probes = _deletion_blocking_keys(probes, hot_keys)
        hot_index = _deletion_blocking_keys(index, hot_keys)
        candidates = candidates.unionByName(
            _join_on_blocking_key(hot_index, hot_probes)
        )
    return (
        candidates.selectExpr("typed", "registered", _DISTANCE)
        .filter("distance >= 0")
        .distinct()
    )


def _find_hot_keys(keyed: DataFrame, threshold: int) -> DataFrame:
    return materialize(
        keyed.groupBy("key").count().filter(f"count > {threshold:d}").select("key"),
        "frequent-keys",
    )


def _join_on_blocking_key(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Join names on their blocking key, forcing a sort-merge join.

    Spark estimates each side's size before the names are exploded into up to hundreds of keys each, and would
    broadcast far more than fits in memory. Neither side is partitioned by ``key`` alone, so hot keys can still be split.
    """
    return index.join(probes.hint("merge"), "key")


def _segment_blocking_keys(
    names: DataFrame, shifts: list[tuple[int, int]]
) -> DataFrame:
    """Generate a blocking key per pair of omitted segments ``i < j`` and change in their lengths (``di``, ``dj``)."""
    (name_col,) = names.columns
    variants = ", ".join(
        f"({i}, {j}, {di}, {dj})"
        for i, j in combinations(range(_N_SEGMENTS), 2)
        for di, dj in shifts
    )
    # Segment boundaries are based on the registered name, whose length is ``size``.
    start_i, end_i, start_j, end_j = (
        f"int(({idx}) * size DIV {_N_SEGMENTS})" for idx in ("i", "i + 1", "j", "j + 1")
    )
    remainder = (
        f"left({name_col}, {start_i}), substr({name_col}, {end_i} + di + 1, {start_j} - {end_i}), "
        f"substr({name_col}, {end_j} + di + dj + 1)"
    )
    return (
        names.selectExpr(name_col, f"inline(array({variants})) AS (i, j, di, dj)")
        # Adjacent segments have no text between them, so only the sum of their shifts matters.
        .filter("j > i + 1 OR di = 0")
        .selectExpr("*", f"octet_length({name_col}) - di - dj AS size")
        .selectExpr(f"xxhash64(size, i, j, {remainder}) AS key", name_col)
    )


def _deletion_blocking_keys(keyed: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Generate all two-character deletion keys for names with a hot key. Deleting past the end is a no-op."""
    names = materialize(
        skew_safe_join(keyed, hot_keys, "key", "left_semi").drop("key").distinct(),
        "crowded-names",
    )
    names = ensure_min_partitions(names)
    (name_col,) = names.columns
    max_position = f"length({name_col}) + 1"
    return (
        names.selectExpr(name_col, f"explode(sequence(1, {max_position})) AS i")
        .selectExpr("*", f"explode(sequence(i, {max_position})) AS j")
        .selectExpr(
            f"xxhash64(overlay(overlay({name_col}, '', i, 1), '', j, 1)) AS key",
            name_col,
        )
    )
