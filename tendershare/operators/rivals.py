"""Exact top-k competitors per supplier, computed as a set-similarity join with prefix filtering.

Rivals are ranked by shared buyer count, then Jaccard overlap, then CNPJ. For a fixed shared buyer count, the rival
with fewer buyers has the higher overlap. So among the suppliers that sell to a given set of buyers, only the ``k + 1``
with the fewest buyers can reach any supplier's top ``k`` through that set.

Each supplier first gets a lower bound, ``need``, on the number of buyers shared with its ``k``-th rival. With buyers
sorted by ascending frequency, the last ``need`` form the suffix and the rest form the prefix. A rival that meets the
bound must share either a prefix buyer or the entire suffix, so the candidates are the suppliers of the prefix buyers
plus the top ``k + 1`` suppliers of the suffix. Overlap filters are evaluated inside the join to keep its output small.
The number of comparisons is still quadratic when all suppliers share many buyers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, greatest, lit, monotonically_increasing_id

from tendershare.operators.joins import skew_safe_join
from tendershare.operators.ranking import top_k_per_group
from tendershare.session import materialize

_BLOCKING_KEYS = ["mei_cnae", "mei_uf", "orgao_cnpj"]
_RIVAL_RANK_COLUMNS = ["rival_n_buyers", "rival_cnpj"]
_SHARED_BUYERS_EXPR = "array_intersect(buyers, rival_buyers)"
# Target sample size for a supplier's lower bound. Larger values tighten the bound without changing the result.
_SLICE_SIZE = 128


def direct_competitors(mei_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each supplier's top ``k`` competitors in the same activity and state, by shared buyer count."""
    suppliers = build_supplier_profiles(mei_df)
    pairs = skew_safe_join(
        generate_candidate_pairs(suppliers, k).distinct(), suppliers, "id"
    )
    scored = skew_safe_join(pairs, _alias_as_rivals(suppliers), "rival").selectExpr(
        "*",
        f"bigint(size({_SHARED_BUYERS_EXPR})) AS shared_agencies",
        "n_buyers + rival_n_buyers AS total",
    )
    top_rivals = top_k_per_group(
        scored, ["fornecedor_cnpj"], [desc("shared_agencies"), "total", "rival_cnpj"], k
    )
    overlap_expr = "shared_agencies / (total - shared_agencies) AS overlap"
    return top_rivals.selectExpr(
        "fornecedor_cnpj", "position", "rival_cnpj", "shared_agencies", overlap_expr
    )


def build_supplier_profiles(mei_df: DataFrame) -> DataFrame:
    """Build a profile with a surrogate ``id`` for each supplier that has at least one rival.

    ``buyers`` holds the ids of buyers shared with any rival, in ascending order of frequency. ``mask`` is a bitmask
    with one hashed bit per such buyer. If a bit is unset in a rival's mask, the rival does not have that buyer.
    """
    sales = materialize(
        mei_df.select(*_BLOCKING_KEYS, "fornecedor_cnpj").dropna().distinct(), "sales"
    )
    blocks = (
        sales.groupBy(*_BLOCKING_KEYS)
        .agg(expr("count(*) AS crowd"))
        .filter("crowd > 1")
    )
    blocks = materialize(
        blocks.withColumn("buyer", monotonically_increasing_id()), "crowds"
    )
    profiles = (
        skew_safe_join(sales, blocks, _BLOCKING_KEYS, "left")
        .groupBy("fornecedor_cnpj")
        .agg(
            expr("count(*) AS n_buyers"),
            expr(
                "sort_array(collect_list(IF(crowd > 1, struct(crowd, buyer), NULL))).buyer AS buyers"
            ),
            expr("bit_or(IF(crowd > 1, shiftleft(1L, hash(buyer)), 0)) AS mask"),
            expr("min(crowd) AS smallest_crowd"),
        )
    )
    return materialize(
        profiles.filter("size(buyers) > 0").withColumn(
            "id", monotonically_increasing_id()
        ),
        "profiles",
    )


def generate_candidate_pairs(suppliers: DataFrame, k: int) -> DataFrame:
    """Return ``(id, rival)`` candidates from ``build_supplier_profiles``, a superset of every supplier's top ``k``."""
    postings = _alias_as_rivals(suppliers).selectExpr(
        "*", "posexplode(rival_buyers) AS (place, buyer)"
    )
    top_rivals = top_k_per_group(
        postings, ["buyer"], _RIVAL_RANK_COLUMNS, k + 1
    ).select("buyer", "rival")
    buyer_pairs = skew_safe_join(
        suppliers.selectExpr("id", "explode(buyers) AS buyer"), top_rivals, "buyer"
    )

    # The top rivals per buyer cover pairs with one shared buyer, so the remaining candidates must share at least two.
    probes = materialize(
        _with_min_overlap(suppliers.filter("size(buyers) > 1"), k), "needs"
    )
    postings = postings.filter("place + 1 < size(rival_buyers)")
    prefixes = probes.selectExpr(
        "*", "explode(slice(buyers, 1, size(buyers) - need)) AS buyer"
    )
    prefix_pairs = skew_safe_join(prefixes, postings, "buyer").filter(
        "size(rival_buyers) - place >= need AND size(buyers) - bit_count(mask & ~rival_mask) >= need "
        f"AND get({_SHARED_BUYERS_EXPR}, 0) = buyer AND size({_SHARED_BUYERS_EXPR}) >= need"
    )

    suffixes = probes.selectExpr("id", "slice(buyers, -need, need) AS buyers")
    matches = skew_safe_join(
        suffixes.selectExpr("buyers", "buyers[0] AS buyer").distinct(),
        postings,
        "buyer",
    )
    top_rivals = top_k_per_group(
        matches.filter(f"size({_SHARED_BUYERS_EXPR}) = size(buyers)"),
        ["buyers"],
        _RIVAL_RANK_COLUMNS,
        k + 1,
    )
    suffix_pairs = skew_safe_join(
        suffixes, top_rivals.select("buyers", "rival"), "buyers"
    )

    keys = ("id", "rival")
    return (
        buyer_pairs.select(*keys)
        .union(prefix_pairs.select(*keys))
        .union(suffix_pairs.select(*keys))
        .filter("id != rival")
    )


def _alias_as_rivals(suppliers: DataFrame, *extra_columns: str) -> DataFrame:
    aliases = (f"{name} AS rival_{name}" for name in ("n_buyers", "buyers", "mask"))
    return suppliers.selectExpr(
        "id AS rival", "fornecedor_cnpj AS rival_cnpj", *aliases, *extra_columns
    )


def _with_min_overlap(suppliers: DataFrame, k: int) -> DataFrame:
    """Add the overlap threshold ``need``: a buyer count that at least ``k`` rivals are known to share, floored at 2.

    Takes the larger of two lower bounds: the longest suffix of the supplier's buyer list that is also a suffix for
    ``k`` other suppliers, and its ``k``-th highest shared buyer count within a hash bucket of its least frequent
    buyer's suppliers. Buyer sets are compared by 128-bit hashes.
    """
    hash_cols = ["low", "high"]
    hashes = (
        f"bit_xor(xxhash64('{name}', buyer)) OVER (PARTITION BY id ORDER BY place) AS {name}"
        for name in hash_cols
    )
    suffixes = suppliers.selectExpr(
        "id", "posexplode(reverse(buyers)) AS (place, buyer)"
    )
    suffixes = suffixes.selectExpr("id", "place + 1 AS need", *hashes)
    common_suffixes = skew_safe_join(
        suffixes,
        suffixes.groupBy(hash_cols).count().filter(f"count > {k:d}"),
        hash_cols,
    )

    buckets = suppliers.filter("size(buyers) > 2").selectExpr(
        "*",
        "buyers[0] AS buyer",
        f"pmod(hash(id), ceil(smallest_crowd / {_SLICE_SIZE})) AS slice",
    )
    pairs = skew_safe_join(
        buckets, _alias_as_rivals(buckets, "buyer", "slice"), ["buyer", "slice"]
    ).filter("id != rival")
    sampled = top_k_per_group(
        pairs.selectExpr("id", f"size({_SHARED_BUYERS_EXPR}) AS need"),
        ["id"],
        [desc("need")],
        k,
    )

    bounds = common_suffixes.select("id", "need").union(
        sampled.filter(f"position = {k:d}").select("id", "need")
    )
    max_bounds = bounds.groupBy("id").agg(expr("max(need) AS need"))
    return suppliers.join(max_bounds, "id", "left").withColumn(
        "need", greatest("need", lit(2))
    )
