"""Build connected components from candidate buckets, without comparing all pairs in a bucket or missing a link.

Each bucket's members are first compared with a single pivot, which is enough to connect a cluster of near duplicates.
Later iterations pick pivots only from outside the bucket's largest component and compare them only with members of
other components. Used pivots are removed, and a bucket is finished once its remaining members are all connected. The
result is identical to an all-pairs comparison, because a pair is skipped only if it is already connected.

Buckets are only aggregated and joined, never collected, so a heavily skewed bucket is split across many tasks.

A dense bucket is a large bucket that still spans several components after the first pivot, such as unrelated lines
that quote the same passage. Its pairs must be checked individually. For short contents, the check runs inside the join
to avoid shuffling the pairs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from loanloom.functions import exprs
from loanloom.llm.documents import store
from loanloom.operators.graph import label_components, relabel
from loanloom.operators.joins import maybe_among
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.unions import union_all

PairPredicate = Callable[[Column, Column], Column]

# Pivots per bucket grow by this factor each iteration, so the iteration count is logarithmic in the bucket size.
_PIVOT_GROWTH = 8

_MIN_DENSE_BUCKET_SIZE = 16

# A dense bucket's pairs are distributed across tasks in tiles of about this many pivots by this many members.
_TILE_SIDE = 128


def filter_shared_buckets(members: DataFrame, mostly_alone: bool = False) -> DataFrame:
    """Keep the rows whose ``bucket`` contains more than one ``node``, and add its minimum node as ``pivot``.

    Set ``mostly_alone`` if most buckets are singletons: a bounded Bloom filter then prunes them before the second shuffle.
    """
    node_ranges = members.groupBy("bucket").agg(
        *exprs("min(node) AS pivot", "max(node) AS greatest")
    )
    shared_buckets = store(
        node_ranges.filter("pivot < greatest").drop("greatest"), "buckets"
    )
    if mostly_alone:
        members = maybe_among(members, "bucket", shared_buckets.select("bucket"))
    return members.join(shared_buckets, "bucket")


def cluster_linked_nodes(
    members: DataFrame,
    contents: DataFrame,
    is_link: PairPredicate,
    prefilter: PairPredicate,
    pivot_growth: int = _PIVOT_GROWTH,
    has_crowds: bool = False,
) -> DataFrame:
    """Cluster the nodes that share a bucket and whose contents satisfy ``is_link``.

    Args:
        members: The materialized result of ``filter_shared_buckets``.
        contents: The materialized ``content`` of each ``node`` in ``members``, and a small ``hint`` summarizing it.
        is_link: The exact, symmetric predicate on two contents.
        prefilter: A cheap predicate on two hints that every link must satisfy. Failing pairs are dropped in the join.
        pivot_growth: Larger values take fewer iterations but skip fewer pairs. Does not affect the components.
        has_crowds: Merge heavily overlapping dense buckets and verify their pairs inside the join. No link is lost,
            and any additional links within a merged bucket are found too.

    Returns:
        Each ``node`` of ``contents`` with a ``label``: the representative node of its connected component.
    """
    labels = contents.selectExpr("node", "node AS label")
    remaining = members.filter("node <> pivot")
    pairs = remaining.selectExpr(
        "pivot AS one", "node AS other", "pivot AS src", "node AS dst"
    )
    evaluated: list[DataFrame] = []
    while True:
        evaluated.append(store(_judge(pairs, evaluated, contents, is_link), "verdicts"))
        links = evaluated[-1].filter("linked")
        if not links.isEmpty():
            labels = store(relabel(labels, label_components(links)), "labels")
        labelled = store(
            remaining.select("bucket", "node").join(labels, "node"), "members"
        )
        mixed_buckets = store(_find_mixed_buckets(labelled), "buckets")
        if mixed_buckets.isEmpty():
            return labels
        if has_crowds and len(evaluated) == 1:
            labelled = store(_merge_dense_buckets(labelled, mixed_buckets), "members")
            mixed_buckets = store(_find_mixed_buckets(labelled), "buckets")
        flagged = _sample_pivots(
            labelled, mixed_buckets, pivot_growth ** len(evaluated)
        )
        flagged = store(
            flagged.join(contents.select("node", "hint"), "node"), "members"
        )
        is_dense = lit(has_crowds) & (col("size") >= _MIN_DENSE_BUCKET_SIZE)
        pairs = _pivot_pairs(flagged.filter(~is_dense), prefilter)
        remaining = flagged.filter("NOT is_pivot")
        if has_crowds:
            pairs = pairs.union(
                store(
                    _find_dense_bucket_links(
                        flagged.filter(is_dense), contents, is_link, prefilter
                    ),
                    "links",
                )
            )


def _judge(
    pairs: DataFrame,
    judged: Sequence[DataFrame],
    contents: DataFrame,
    is_link: PairPredicate,
) -> DataFrame:
    """Evaluate ``is_link`` once per pair, deduplicating across buckets and iterations."""
    new_pairs = pairs.distinct()
    if judged:
        new_pairs = new_pairs.join(
            union_all(judged).filter("NOT linked"), ["one", "other"], "left_anti"
        )
    joined = new_pairs.join(
        contents.selectExpr("node AS one", "content AS one_content"), "one"
    )
    joined = joined.join(
        contents.selectExpr("node AS other", "content AS other_content"), "other"
    )
    return joined.select(
        *pairs.columns,
        is_link(col("one_content"), col("other_content")).alias("linked"),
    )


def _find_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Return each multi-component bucket with its size, its largest component's label and the member count outside it."""
    component_sizes = labelled.groupBy("bucket", "label").count()
    count_exprs = ("sum(count) AS size", "sum(count) - max(count) AS n_outside")
    buckets = component_sizes.groupBy("bucket").agg(
        *exprs("max(struct(count, label)).label AS main_label", *count_exprs)
    )
    return buckets.filter("n_outside > 0")


def _merge_dense_buckets(labelled: DataFrame, mixed_buckets: DataFrame) -> DataFrame:
    """Return the mixed buckets' members, merging each dense bucket into the one that is largest for most of its nodes.

    Lines that share a passage share dozens of bucket keys, so each pair would otherwise be compared once per key.
    """
    members = store(
        labelled.join(mixed_buckets.select("bucket", "size"), "bucket"), "members"
    )
    dense_members = members.filter(col("size") >= _MIN_DENSE_BUCKET_SIZE)
    largest_buckets = dense_members.groupBy("node").agg(
        *exprs("max(struct(size, bucket)).bucket AS home")
    )
    merges = (
        dense_members.join(largest_buckets, "node")
        .groupBy("bucket", "size", "home")
        .count()
        .filter("2 * count > size")
    )
    with_targets = members.join(merges.select("bucket", "home"), "bucket", "left")
    return with_targets.selectExpr(
        "coalesce(home, bucket) AS bucket", "node", "label"
    ).distinct()


def _sample_pivots(
    labelled: DataFrame, mixed_buckets: DataFrame, quota: int
) -> DataFrame:
    """Flag about ``quota`` members outside each bucket's largest component as pivots, or all if they fit the quota."""
    is_pivot = f"label <> main_label AND pmod(xxhash64(node, {quota}L), n_outside) < {quota}L AS is_pivot"
    n_pivots = f"least(n_outside, {quota}L) AS n_pivots"
    return labelled.join(mixed_buckets, "bucket").selectExpr(
        "bucket", "node", "label", is_pivot, "size", n_pivots
    )


def _pivot_pairs(members: DataFrame, prefilter: PairPredicate) -> DataFrame:
    return _to_canonical_pairs(
        _join_pivots(members, members.filter("is_pivot"), ["bucket"]).filter(
            _is_candidate(prefilter)
        )
    )


def _find_dense_bucket_links(
    members: DataFrame,
    contents: DataFrame,
    is_link: PairPredicate,
    prefilter: PairPredicate,
) -> DataFrame:
    """Return the ``_pivot_pairs`` that satisfy ``is_link``, shuffling each content once per tile instead of per pair."""
    with_content = members.join(contents.select("node", "content"), "node")
    tile_keys = ["bucket", "pivot_part", "member_part"]
    n_parts = {
        "pivot_part": f"ceil(n_pivots / {_TILE_SIDE})",
        "member_part": f"ceil(size / {_TILE_SIDE})",
    }

    def partition_by_tile(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        hash_part = f"pmod(xxhash64(node), {n_parts[hash_col]})"
        all_parts = f"explode(sequence(0L, {n_parts[explode_col]} - 1))"
        tiled = df.selectExpr(
            "*", f"{hash_part} AS {hash_col}", f"{all_parts} AS {explode_col}"
        )
        # Tiles are small but expensive to process, so Spark must not coalesce partitions by size.
        return tiled.repartition(get_shuffle_partitions(df), *tile_keys)

    pivots = partition_by_tile(
        with_content.filter("is_pivot"), "pivot_part", "member_part"
    )
    joined = _join_pivots(
        partition_by_tile(with_content, "member_part", "pivot_part"),
        pivots.hint("merge"),
        tile_keys,
    )
    # Use when() because Spark reorders AND predicates and might evaluate the expensive one first.
    return _to_canonical_pairs(
        joined.filter(
            when(
                _is_candidate(prefilter), is_link(col("pivot_content"), col("content"))
            )
        )
    )


def _join_pivots(members: DataFrame, pivots: DataFrame, place: list[str]) -> DataFrame:
    prefixed_pivots = pivots.withColumnsRenamed(
        {name: f"pivot_{name}" for name in pivots.columns if name not in place}
    )
    return members.join(prefixed_pivots, place)


def _is_candidate(prefilter: PairPredicate) -> Column:
    """Match pairs from different components that pass the prefilter, keeping each pivot-pivot pair only once."""
    needs_comparison = expr(
        "pivot_label <> label AND (NOT is_pivot OR pivot_node < node)"
    )
    return needs_comparison & prefilter(col("pivot_hint"), col("hint"))


def _to_canonical_pairs(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "least(node, pivot_node) AS one",
        "greatest(node, pivot_node) AS other",
        "least(label, pivot_label) AS src",
        "greatest(label, pivot_label) AS dst",
    )
