"""Deduplication and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import exprs
from loanloom.operators.joins import maybe_among, surely_not_among
from loanloom.operators.lineage import materialize
from loanloom.operators.measures import Lag
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.skew import HotKeys


def drop_copies(
    df: DataFrame,
    id_col: str,
    parent_key: str,
    hot_keys: HotKeys,
    for_keeping: bool = False,
) -> DataFrame:
    """Deduplicate by ``id_col``. Rows with the same id must be exact duplicates.

    Duplicates also share their ``parent_key``, so the single shuffle and sort can use that key, and downstream joins,
    aggregations and windows on it need none of their own. If any parent key is hot, the rows are deduplicated
    map-side and distributed by id instead.

    Args:
        for_keeping: Deduplicate eagerly, for several consumers of a ``df`` that is cheap to scan. Only duplicate
            candidates are shuffled and materialized; the other rows are read directly from the source.
    """
    branch = SkewBranch((parent_key,), is_hot=bool(hot_keys))
    if not for_keeping:
        return branch.drop_copies(df, [id_col])
    hashed_df, dup_hashes_df = _find_duplicate_hashes(df, [id_col])
    dup_hashes_df = materialize(dup_hashes_df, "repeated")
    deduped_df = materialize(
        branch.drop_copies(
            maybe_among(hashed_df, "_hash", dup_hashes_df).drop("_hash"), [id_col]
        ),
        "once",
    )
    return (
        surely_not_among(hashed_df, "_hash", dup_hashes_df)
        .drop("_hash")
        .unionByName(deduped_df)
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus a few false positives. Scans twice but shuffles only hashes."""
    hashed_df, dup_hashes_df = _find_duplicate_hashes(df, keys)
    return maybe_among(hashed_df, "_hash", dup_hashes_df).drop("_hash")


def _find_duplicate_hashes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``_hash`` of its ``keys``, and the hashes that occur more than once."""
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    return hashed_df, hashed_df.groupBy("_hash").count().filter("count > 1").select(
        "_hash"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``. The other columns break ties, left to right, nulls lowest.

    This uses an aggregation, so each map task emits one row per key and it also works on streaming DataFrames.
    """
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(
        *exprs(f"max(struct({', '.join(sort_cols)})) AS _row")
    )
    return latest_df.selectExpr(
        *(column if column in keys else f"_row.{column}" for column in df.columns)
    )


def drop_unchanged(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Drop rows whose ``tracked_cols`` match the key's previous row, treating null and empty strings as equal.

    A row that reverts to an earlier state is kept. Values are compared directly, so no hash collision hides a change.
    """
    dtypes = dict(df.dtypes)
    fields = (
        f"coalesce({name}, '') AS {name}" if dtypes[name] == "string" else name
        for name in tracked_cols
    )
    state_expr = f"struct({', '.join(fields)})"

    def filter_changed_rows(branch_df: DataFrame, branch: SkewBranch) -> DataFrame:
        # Exact duplicates have the same sort key and would all land in one range partition.
        branch_df = branch_df.distinct() if branch.is_hot else branch_df
        return (
            branch.scan(branch_df, order_by, _before=Lag(state_expr))
            .filter(f"NOT _before <=> {state_expr}")
            .drop("_before")
        )

    return apply_with_skew_split(df, keys, hot_keys, filter_changed_rows)
