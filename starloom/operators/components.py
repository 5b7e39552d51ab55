"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the neighbour with the smallest hash. That shrinks any graph by a constant
factor on average, so even one long chain needs only a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starloom.operators.joins import Lookup, join_lookups, lookup
from starloom.runtime import pin, pin_columnar, pin_parquet_with_count

_BYTES_PER_LABEL = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given bigint endpoints ``a`` and ``b``.

    A component is identified by its minimum node ID.
    """
    roots = find_component_roots(edges)
    component_ids = pin(roots.groupBy("root").agg(F.min("node").alias("component")))
    return lookup(roots, component_ids, ["root"], "node").select("node", "component")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's ``root``, which need not be the minimum node."""
    contractions = []
    edges, edge_count = pin_parquet_with_count(_normalize_edges(edges))
    while edge_count or not contractions:
        leaders, node_count = pin_parquet_with_count(
            _elect_leaders(edges, seed=len(contractions))
        )
        contractions.append(
            Lookup(leaders, ["node"], size=node_count * _BYTES_PER_LABEL)
        )
        edges, edge_count = pin_parquet_with_count(
            _normalize_edges(_contract_edges(edges, contractions[-1]))
        )

    roots = contractions[-1].table.toDF("node", "root")
    for contraction, next_contraction in zip(contractions[-2::-1], contractions[::-1]):
        root_lookup = Lookup(
            roots.toDF("leader", "root"), ["leader"], size=next_contraction.size
        )
        joined = join_lookups(contraction.table, [root_lookup], "node")
        roots = pin_columnar(
            joined.selectExpr("node", "coalesce(root, leader) AS root")
        )
    return roots


def group_by_shared_tokens(
    nodes: DataFrame, tokens: DataFrame, node_col: str
) -> DataFrame:
    """Group nodes that are connected by shared tokens, directly or transitively.

    ``tokens`` holds ``node_col`` and the non-null columns that make up a token. Each node is linked
    only to the token's minimum node, so a token shared by n nodes costs n edges rather than n
    squared. Adds ``group_id`` (the group's minimum node ID) and ``group_size`` to ``nodes``.
    """
    token_cols = [column for column in tokens.columns if column != node_col]
    node_bounds = tokens.groupBy(*token_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("greatest")
    )
    shared_tokens = pin(node_bounds.filter("a < greatest").drop("greatest"))
    edges = lookup(tokens, shared_tokens, token_cols, node_col, "inner").selectExpr(
        "a", f"{node_col} AS b"
    )
    members = connected_components(edges).toDF(node_col, "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return nodes.join(
        lookup(members, group_sizes, ["group_id"], node_col), node_col, "left"
    ).withColumns(
        {
            "group_id": coalesce("group_id", node_col),
            "group_size": expr("coalesce(group_size, 1)"),
        }
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
    )
    leader = expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    return candidates.groupBy("node").agg(leader)


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    lookups = [
        Lookup(
            leaders.table.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            leaders.size,
        )
        for endpoint in ("a", "b")
    ]
    return join_lookups(edges, lookups, "a ^ b").selectExpr(
        "a_leader AS a", "b_leader AS b"
    )
