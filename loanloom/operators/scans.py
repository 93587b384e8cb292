"""Skew-aware window computations over each key's ordered rows.

A standard window sends all rows of a key to one task. That is the cheapest plan for regular keys, so they use it.
Hot keys take a separate branch: their rows are range-partitioned into slices and partially aggregated per slice.
Each slice then gets a carry-in value from the slices before or after it, so that its window can run independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from loanloom.functions import exprs
from loanloom.operators.lineage import materialize
from loanloom.operators.measures import Measure, Lag
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.skew import HotKeys


@dataclass(frozen=True)
class SkewBranch:
    """The execution strategy for either the regular keys or the hot keys of a DataFrame."""

    keys: tuple[str, ...]
    is_hot: bool

    def scan(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        descending: bool = False,
        **measures: Measure,
    ) -> DataFrame:
        """Add one column per measure, computed over each key's rows sorted by ``order_by``. Nulls sort lowest."""
        if self.is_hot:
            return self._scan_slices(
                self._cut_into_slices(df, order_by, descending), measures
            )
        order_clause = ", ".join(
            f"{column} DESC" if descending else column for column in order_by
        )
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {order_clause}"
        return df.selectExpr(
            "*",
            *(
                f"{measure.over(window)} AS {name}"
                for name, measure in measures.items()
            ),
        )

    def drop_copies(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate on the keys and ``order_by``. A subsequent scan in that order needs no additional sort."""
        if self.is_hot:
            return df.dropDuplicates([*self.keys, *order_by])
        sort_key = f"struct({', '.join(order_by)})"
        return (
            self.scan(df, order_by, _before=Lag(sort_key))
            .filter(f"NOT _before <=> {sort_key}")
            .drop("_before")
        )

    def _cut_into_slices(
        self, df: DataFrame, order_by: Sequence[str], descending: bool
    ) -> DataFrame:
        """Range-partition the rows into evenly sized slices and number them within each slice.

        The result is materialized so that both of its consumers see the same sampled partition boundaries.
        """
        sort_cols = [
            *self.keys,
            *(desc(column) if descending else column for column in order_by),
        ]
        sorted_df = df.repartitionByRange(
            get_shuffle_partitions(df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        numbered_df = sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
        return materialize(numbered_df, "slices")

    def _scan_slices(
        self, sliced_df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        keys = ", ".join(self.keys)
        cross_slice_window = "PARTITION BY _keys ORDER BY _slice"
        slice_window = f"PARTITION BY _slice, {keys} ORDER BY _position"
        keyed_df = sliced_df.selectExpr("*", f"struct({keys}) AS _keys")
        summary_df = keyed_df.groupBy("_keys", "_slice").agg(
            *exprs(
                *(
                    f"{measure.summary('_position')} AS {name}"
                    for name, measure in measures.items()
                )
            )
        )
        carry_df = summary_df.selectExpr(
            "_keys",
            "_slice",
            *(
                f"{measure.carry(name, cross_slice_window)} AS _carry_{name}"
                for name, measure in measures.items()
            ),
        )
        # Safe to broadcast: keys are contiguous across slices, so there are at most (hot keys + slices) carry rows.
        joined_df = keyed_df.join(broadcast(carry_df), ["_keys", "_slice"])
        return joined_df.repartitionById(
            get_shuffle_partitions(sliced_df), "_slice"
        ).selectExpr(
            *(
                column
                for column in sliced_df.columns
                if column not in ("_slice", "_position")
            ),
            *(
                f"{measure.over_slice(slice_window, f'_carry_{name}')} AS {name}"
                for name, measure in measures.items()
            ),
        )


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    transform: Callable[[DataFrame, SkewBranch], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to the regular keys and the hot keys, and union the results.

    Use this to chain scans: the regular keys then share one shuffle, however many scans ``transform`` runs.
    """
    regular_branch = SkewBranch(tuple(keys), is_hot=False)
    hot_branch = SkewBranch(tuple(keys), is_hot=True)
    if not hot:
        return transform(df, regular_branch)
    is_hot = hot.match(keys)
    return transform(df.filter(f"NOT {is_hot}"), regular_branch).unionByName(
        transform(df.filter(is_hot), hot_branch)
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys,
    descending: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows sorted by ``order_by``. Nulls sort lowest."""
    return apply_with_skew_split(
        df,
        keys,
        hot,
        lambda branch_df, branch: branch.scan(
            branch_df, order_by, descending, **measures
        ),
    )
