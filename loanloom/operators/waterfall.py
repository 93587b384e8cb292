"""First-in, first-out (FIFO) allocation between two queues of amounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.operators.measures import Lead, LastNonNull, RunningTotal
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.skew import HotKeys


@dataclass(frozen=True)
class AllocationQueue:
    """One side of an allocation: rows with an ``amount`` column, sorted by the ``order`` columns.

    Only positive amounts are allocated. Rows with equal ``order`` values are duplicates and count once.
    """

    rows: DataFrame
    amount: str
    order: Sequence[str]


def allocate_fifo(
    supply: AllocationQueue, demand: AllocationQueue, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Allocate each key's supply to its demand rows in FIFO order.

    Running totals map both queues to intervals on one cumulative axis. Each segment between adjacent endpoints
    belongs to exactly one supply row and at most one demand row, and a descending scan forward-fills both onto it.
    This takes one shuffle and is linear in the row count, whereas an interval overlap join would be quadratic.

    Returns:
        One row per segment, with the columns of both queues (whose names must differ, except for the key), the
        allocated amount as ``share``, and the two rows' remaining amounts as ``unspent`` and ``unfilled``. Excess
        supply has nulls in the demand columns. The shares of a supply row sum to its amount.
    """
    supply_df = supply.rows.filter(f"{supply.amount} > 0").selectExpr(
        "*", "true AS _is_supply"
    )
    demand_df = demand.rows.filter(f"{demand.amount} > 0").selectExpr(
        "*", "false AS _is_supply"
    )
    sort_cols = ["_is_supply", *supply.order, *demand.order]
    # A struct distinguishes a null value from "no row yet". One struct per column lets Spark prune unused columns.
    forward_fills = {
        column: LastNonNull(f"IF({side_condition}, struct({column}), NULL)")
        for queue, side_condition in (
            (supply, "_is_supply"),
            (demand, "NOT _is_supply"),
        )
        for column in queue.rows.columns
        if column != key
    }

    def allocate_branch(entries: DataFrame, branch: SkewBranch) -> DataFrame:
        endpoints = branch.scan(
            branch.drop_copies(entries, sort_cols),
            sort_cols,
            _supplied=RunningTotal(supply.amount),
            _demanded=RunningTotal(demand.amount),
        ).selectExpr(
            "* EXCEPT (_supplied, _demanded)",
            "IF(_is_supply, _supplied, _demanded) AS _end",
        )
        segments = branch.scan(
            endpoints,
            ["_end"],
            descending=True,
            _start=Lead("_end"),
            _supply_end=LastNonNull("IF(_is_supply, _end, NULL)"),
            _demand_end=LastNonNull("IF(_is_supply, NULL, _end)"),
            **{f"_met_{column}": measure for column, measure in forward_fills.items()},
        )
        return segments.filter(
            f"_met_{supply.amount} IS NOT NULL AND _end > coalesce(_start, 0)"
        ).selectExpr(
            key,
            *(f"_met_{column}.{column}" for column in forward_fills),
            "_end - coalesce(_start, 0) AS share",
            "_demand_end - _end AS unfilled",
            "_supply_end - _end AS unspent",
        )

    return apply_with_skew_split(
        supply_df.unionByName(demand_df, allowMissingColumns=True),
        [key],
        hot_keys,
        allocate_branch,
    )
