"""Exact order statistics per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import exprs
from loanloom.operators.measures import RowNumber
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.skew import HotKeys


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``is_middle``, true for each key's middle row by ``order_by``, or the middle two if the count is even.

    Averaging the sort value over these rows gives its exact median. Unlike Spark's ``median``, ranking in both
    directions avoids holding all of a group's values in one task's memory. ``order_by`` must be unique within a key.
    """

    def rank_both_directions(branch_df: DataFrame, branch: SkewBranch) -> DataFrame:
        ascending_df = branch.scan(branch_df, order_by, _from_bottom=RowNumber())
        return branch.scan(
            ascending_df, ["_from_bottom"], descending=True, _from_top=RowNumber()
        )

    return apply_with_skew_split(df, keys, hot_keys, rank_both_directions).select(
        *exprs(*df.columns, "abs(_from_bottom - _from_top) <= 1 AS is_middle")
    )
