"""Business parameters of a warehouse run."""

from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Reporting parameters for a run.

    Attributes:
        as_of: Reporting date. Daily balances end on this date and "current" figures refer to it.
        utc_offset_hours: Fixed UTC offset of the lender's local time. Used to convert local timestamps to UTC
            and UTC timestamps to business dates.
        tolerance: Maximum shortfall that still counts as paid in full. Also the reconciliation tolerance.
        calendar_start: First day of the calendar dimension and of the daily balances.
        calendar_end: Last day of the calendar dimension. A later reporting date extends it to the end of that year.
        local_status_date: Change a loan's daily status on the local date of its repayment or write-off.
            By default it changes on the UTC date, which can be one day before the local closing date.
    """

    as_of: date = date(2026, 8, 21)
    utc_offset_hours: int = 7
    tolerance: Decimal = Decimal(1)
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2027, 12, 31)
    local_status_date: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "tolerance", Decimal(str(self.tolerance)))
        if self.tolerance < 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")
        if self.calendar_end < self.calendar_start:
            raise ValueError(
                f"the calendar ends ({self.calendar_end}) before it starts ({self.calendar_start})"
            )
        if self.as_of < self.calendar_start:
            raise ValueError(
                f"the reporting date ({self.as_of}) lies before the calendar ({self.calendar_start})"
            )
        if self.as_of > self.calendar_end:
            object.__setattr__(self, "calendar_end", date(self.as_of.year, 12, 31))

    def as_text(self) -> dict[str, str]:
        """Serialize the parameters to strings, as recorded in build and table metadata."""
        return {name: str(value) for name, value in asdict(self).items()}
