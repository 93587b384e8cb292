"""Point-in-time joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.operators.measures import LastNonNull
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.skew import HotKeys


@dataclass(frozen=True)
class Events:
    """The left side of an as-of join: rows with a join ``key`` and an event ``time``.

    Attributes:
        row_id: Distinguishes events with the same timestamp, so that even one key's can be spread across tasks.
        has_copies: Whether the rows may contain duplicate ids and need deduplicating.
    """

    rows: DataFrame
    key: str
    time: str
    row_id: str
    has_copies: bool = False


@dataclass(frozen=True)
class History:
    """The right side of an as-of join: versions of each ``key``, valid from ``since`` (null means no lower bound).

    Attributes:
        ties: Tiebreaker columns for versions with the same timestamp. The greatest values take precedence.
    """

    rows: DataFrame
    key: str
    since: str
    ties: Sequence[str] = ()


def as_of_join(
    events: Events,
    history: History,
    take: Mapping[str, str],
    hot: HotKeys,
    in_ranges: bool = False,
) -> DataFrame:
    """Join each event to the latest history row for its key at or before the event time.

    Both sides are unioned into one timeline and scanned once, which avoids joining each event to every version.

    Args:
        take: Maps output column names to history expressions. The columns are null for unmatched events.
        in_ranges: Range-partition by key, so that the result can be written in key order without another shuffle.
            A hot key's events are salted by id and its history is replicated, so that history must be small.
    """
    state_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in take.items()
    )
    tiebreakers = {f"_tie_{column}": column for column in history.ties}
    states_df = history.rows.filter(f"{history.key} IS NOT NULL").selectExpr(
        f"{history.key} AS {events.key}",
        f"{history.since} AS {events.time}",
        "false AS _is_event",
        f"struct({state_fields}) AS _state",
        *(f"{column} AS {name}" for name, column in tiebreakers.items()),
    )
    timeline_df = events.rows.selectExpr("*", "true AS _is_event").unionByName(
        states_df, allowMissingColumns=True
    )
    order_by = [events.time, "_is_event", *tiebreakers, events.row_id]

    def forward_fill_state(df: DataFrame, branch: SkewBranch) -> DataFrame:
        deduped_df = branch.drop_copies(df, order_by) if events.has_copies else df
        return branch.scan(deduped_df, order_by, _match=LastNonNull("_state"))

    if in_ranges:
        branch = SkewBranch((events.key, "_salt"), is_hot=False)
        filled_df = forward_fill_state(
            _salt_hot_keys(timeline_df, events, hot).repartitionByRange(*branch.keys),
            branch,
        )
    else:
        filled_df = apply_with_skew_split(
            timeline_df, [events.key], hot, forward_fill_state
        )
    return filled_df.filter("_is_event").selectExpr(*events.rows.columns, "_match.*")


def _salt_hot_keys(timeline_df: DataFrame, events: Events, hot: HotKeys) -> DataFrame:
    """Salt the events of each hot key and replicate the key's history for every salt value."""
    num_salts = (
        f"IF({hot.match([events.key])}, {get_shuffle_partitions(timeline_df)}, 1)"
        if hot
        else "1"
    )
    salts = f"IF(_is_event, array(pmod(hash({events.row_id}), {num_salts})), sequence(0, {num_salts} - 1))"
    return timeline_df.selectExpr("*", f"explode({salts}) AS _salt")
