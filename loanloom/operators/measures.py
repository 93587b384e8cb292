"""Window functions over a key's ordered rows, evaluated in a single window or across range-partitioned slices."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

_FRAME_THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Measure(ABC):
    """A window function of the expression ``value`` that can be split across consecutive slices of the window.

    Each slice is reduced to a partial aggregate (``summary``). The partial aggregates of the other slices give a
    slice its carry-in value (``carry``), which ``over_slice`` combines with the slice's own rows.
    """

    value: str

    @abstractmethod
    def over(self, window: str) -> str:
        """Return the SQL expression for a ``window`` that covers all rows of the key."""

    @abstractmethod
    def summary(self, position_col: str) -> str:
        """Return the partial aggregate expression for a slice whose rows are ordered by ``position_col``."""

    @abstractmethod
    def carry(self, summary_col: str, cross_slice_window: str) -> str:
        """Return the expression for a slice's carry-in value, given a window over the key's slice summaries."""

    @abstractmethod
    def over_slice(self, window: str, carry_col: str) -> str:
        """Return the SQL expression for a single-slice ``window``, with ``carry_col`` covering the other slices."""


class RunningTotal(Measure):
    """The cumulative sum through the current row, treating nulls as 0."""

    def over(self, window: str) -> str:
        return f"coalesce(sum({self.value}) OVER ({window} {_FRAME_THROUGH_CURRENT_ROW}), 0)"

    def summary(self, position_col: str) -> str:
        return f"sum({self.value})"

    def carry(self, summary_col: str, cross_slice_window: str) -> str:
        return f"sum({summary_col}) OVER ({cross_slice_window} {_FRAME_BEFORE_CURRENT_ROW})"

    def over_slice(self, window: str, carry_col: str) -> str:
        return f"{self.over(window)} + coalesce({carry_col}, 0)"


@dataclass(frozen=True)
class RowNumber(RunningTotal):
    """The 1-based row number within a key, as a BIGINT."""

    value: str = "1"


class LastNonNull(Measure):
    """The last non-null value through the current row (forward fill)."""

    def over(self, window: str) -> str:
        return f"last({self.value}, true) OVER ({window} {_FRAME_THROUGH_CURRENT_ROW})"

    def summary(self, position_col: str) -> str:
        return f"max_by({self.value}, {position_col}) FILTER (WHERE ({self.value}) IS NOT NULL)"

    def carry(self, summary_col: str, cross_slice_window: str) -> str:
        return f"last({summary_col}, true) OVER ({cross_slice_window} {_FRAME_BEFORE_CURRENT_ROW})"

    def over_slice(self, window: str, carry_col: str) -> str:
        return f"coalesce({self.over(window)}, {carry_col})"


class Lag(Measure):
    """The value in the previous row; null in a key's first row."""

    def over(self, window: str) -> str:
        return f"lag({self.value}) OVER ({window})"

    def summary(self, position_col: str) -> str:
        return f"max_by({self.value}, {position_col})"

    def carry(self, summary_col: str, cross_slice_window: str) -> str:
        return f"lag({summary_col}) OVER ({cross_slice_window})"

    def over_slice(self, window: str, carry_col: str) -> str:
        return f"lag({self.value}, 1, {carry_col}) OVER ({window})"


class Lead(Measure):
    """The value in the next row; null in a key's last row."""

    def over(self, window: str) -> str:
        return f"lead({self.value}) OVER ({window})"

    def summary(self, position_col: str) -> str:
        return f"min_by({self.value}, {position_col})"

    def carry(self, summary_col: str, cross_slice_window: str) -> str:
        return f"lead({summary_col}) OVER ({cross_slice_window})"

    def over_slice(self, window: str, carry_col: str) -> str:
        return f"lead({self.value}, 1, {carry_col}) OVER ({window})"
