"""Graph algorithms on a DataFrame of edges ``(src, dst)``. Each iteration is materialized to truncate lineage."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, Observation

from loanloom.functions import exprs
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.skew import find_hot_keys
from loanloom.operators.unions import union_all

# Number of search layers compacted into one table, so that a deep search reads a logarithmic number of tables.
_LAYERS_PER_MERGE = 8

# Most searches finish within this many iterations and avoid the cost of building shortcut edges.
_STEPS_BEFORE_SHORTCUTS = 8


def label_components(edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge to another node a ``label``: the representative node of its component.

    Each iteration contracts every node into its minimum neighbour and keeps only the edges between the resulting
    groups. Even iterations order nodes by value, which collapses a star with a low-valued centre in one step. Odd
    iterations order them by a fresh hash, which removes a constant fraction regardless of topology, so even a long
    chain takes a logarithmic number of progressively smaller iterations. This is randomised contraction, from
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Both sides of every join are
    materialized, so adaptive query execution can split the skewed partition of a high-degree node.
    """
    levels = []
    edges_df = materialize(edges_df.filter("src <> dst").select("src", "dst"), "edges")
    while not levels or not edges_df.isEmpty():
        level = len(levels)
        priorities = {
            endpoint: f"xxhash64({endpoint}, {level})" if level % 2 else "0"
            for endpoint in ("src", "dst")
        }
        candidates = ", ".join(
            f"struct({priority} AS draw, {endpoint} AS node)"
            for endpoint, priority in priorities.items()
        )
        neighbours = edges_df.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).groupBy(*exprs("src AS node"))
        groups_df = materialize(
            neighbours.agg(*exprs(f"min(least({candidates})).node AS label")), "groups"
        )
        levels.append(groups_df)
        contracted_df = edges_df.join(groups_df.toDF("src", "one"), "src").join(
            groups_df.toDF("dst", "other"), "dst"
        )
        contracted_df = contracted_df.filter("one <> other").selectExpr(
            "least(one, other) AS src", "greatest(one, other) AS dst"
        )
        edges_df = materialize(contracted_df.distinct(), "edges")

    # Propagate labels back from the smallest level, so that each level is joined once, at its own size.
    labels_df = levels.pop()
    for groups_df in reversed(levels):
        labels_df = relabel(groups_df, labels_df)
    return labels_df


def relabel(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each ``label`` that matches a ``node`` in ``mapping_df`` with that node's label."""
    joined_df = labels_df.join(
        mapping_df.selectExpr("node AS label", "label AS new_label"), "label", "left"
    )
    return joined_df.selectExpr("node", "coalesce(new_label, label) AS label")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with an edge to another node, its ``component`` (minimum node) and component ``size``."""
    labels_df = materialize(label_components(edges_df), "labels")
    hot_labels = find_hot_keys(labels_df, ["label"])
    components_df = labels_df.groupBy("label").agg(
        *exprs("min(node) AS component", "count(*) AS size")
    )
    return lookup_join(
        labels_df, components_df, "label", hot_labels, salt="node", how="inner"
    ).drop("label")


def find_nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Run a directed, multi-source breadth-first search from each ``node`` in ``sources_df``, with no depth limit.

    Edges and visited nodes are bucketed by node hash. Each iteration is a single write that also records the buckets
    it reaches, and the next iteration reads only those, so the long tail of a deep search reads very little data.
    Once a search is deep enough, each iteration adds shortcut edges twice as long as the previous ones (pointer
    jumping), which traverses a chain in a logarithmic number of iterations. A node is expanded again whenever a better
    path to it is found, so shortcuts do not affect the result.

    Returns:
        Each reachable ``node``, its minimum number of ``hops``, and the smallest ``source`` at that distance.
    """
    edges_df = _materialize_bucketed(
        edges_df.filter("src <> dst")
        .selectExpr("src AS node", "dst", "1L AS length")
        .distinct(),
        "edges",
    )
    edge_dfs = [edges_df]
    shortcuts = chain(
        [None] * _STEPS_BEFORE_SHORTCUTS, _generate_shortcut_edges(edges_df)
    )
    layer_df, buckets = _materialize_frontier(
        sources_df.distinct().selectExpr(
            "node", "struct(0L AS hops, node AS source) AS way"
        )
    )
    tiers: defaultdict[int, list[DataFrame]] = defaultdict(list)
    while buckets:
        if (shortcut_df := next(shortcuts, None)) is not None:
            edge_dfs.append(shortcut_df)
        bucket_filter, frontier_df = (
            f"bucket IN ({', '.join(map(str, buckets))})",
            layer_df,
        )
        if previous_layers := [
            df.filter(bucket_filter) for tier in tiers.values() for df in tier
        ]:
            visited_df = union_all(previous_layers).selectExpr(
                "node AS known_node", "way AS known_way"
            )
            frontier_df = layer_df.join(
                visited_df, exprs("node = known_node", "known_way <= way"), "left_anti"
            )
        paths_by_dst = frontier_df.join(
            union_all(edge_dfs).filter(bucket_filter), "node"
        ).groupBy(*exprs("dst AS node"))
        tiers[0].append(layer_df)
        layer_df, buckets = _materialize_frontier(
            paths_by_dst.agg(
                *exprs("min(struct(way.hops + length AS hops, way.source)) AS way")
            )
        )
        level = 0
        while len(tiers[level]) == _LAYERS_PER_MERGE:
            tiers[level + 1].append(
                _materialize_bucketed(union_all(tiers.pop(level)), "layers")
            )
            level += 1
    paths_df = union_all([layer_df, *(df for tier in tiers.values() for df in tier)])
    shortest_paths_df = paths_df.groupBy("node").agg(*exprs("min(way) AS way"))
    return shortest_paths_df.selectExpr(
        "node", "CAST(way.hops AS INT) AS hops", "way.source"
    )


def _generate_shortcut_edges(edges_df: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8, ... through nodes with out-degree 1, ignoring edges to sink nodes.

    Each node starts at most one shortcut of each length.
    """
    out_edges = edges_df.join(
        edges_df.selectExpr("node AS dst").distinct(), "dst", "left_semi"
    ).groupBy("node")
    single_successor_df = out_edges.agg(
        *exprs("min(dst) AS dst", "min(length) AS length", "count(*) AS ways")
    ).filter("ways = 1")
    shortcut_df = materialize(single_successor_df.drop("ways"), "jumps")
    length = 1
    # A simple path of twice this length contains more than `length` shortcuts, so the loop ends even with cycles.
    while shortcut_df.count() > length:
        length *= 2
        doubled_df = shortcut_df.selectExpr("node", "dst AS middle").join(
            shortcut_df.selectExpr("node AS middle", "dst"), "middle"
        )
        shortcut_df = _materialize_bucketed(
            doubled_df.filter("node <> dst").selectExpr(
                "node", "dst", f"{length}L AS length"
            ),
            "jumps",
        )
        yield shortcut_df


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket",
        *exprs(f"CAST(pmod(xxhash64(node), {get_shuffle_partitions(df)}) AS INT)"),
    )


def _materialize_bucketed(df: DataFrame, label: str) -> DataFrame:
    return materialize(
        _with_bucket(df).hint("rebalance", "bucket"), label, partition_by=["bucket"]
    )


def _materialize_frontier(nodes_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialize a search layer and return it with the buckets that contain its nodes."""
    observation = Observation()
    layer_df = _with_bucket(nodes_df).observe(
        observation, *exprs("collect_set(bucket) AS buckets")
    )
    return materialize(layer_df, "layer"), observation.get["buckets"]
