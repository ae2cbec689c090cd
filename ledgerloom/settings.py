"""Business parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# The group's two business units, as they appear in the `origem` and `empresa` columns.
CASH = "cash"
INSTALMENT = "instalment"
UNITS = (CASH, INSTALMENT)


@dataclass(frozen=True)
class Calendar:
    """The inclusive reporting date range. Facts outside it are stored but not reported."""

    start: date = date(2018, 1, 1)
    end: date = date(2030, 12, 31)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the calendar starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def fromisoformat(cls, interval: str) -> "Calendar":
        """Read an ISO 8601 interval such as `2018-01-01/2030-12-31`."""
        start, _, end = interval.partition("/")
        if not end:
            raise ValueError(f"write the calendar as START/END, not as {interval!r}")
        return cls(date.fromisoformat(start), date.fromisoformat(end))


@dataclass(frozen=True)
class Settings:
    """Business settings that vary by year or company.

    Attributes:
        calendar: The reporting date range.
        default_year: The fallback year for expense sheets and budgets that do not specify one.
        actuals_through: The inclusive cutoff date for actuals. Later figures are labelled as forecasts.
        closing_days: The number of days at the end of a month that count towards the closing-period ranking.
        estimate_name: The placeholder customer name that identifies a forecast row.
        gateway_channel: The label that identifies payment gateway rows in the billing list.
        default_category: The fallback category for expenses that match no rule.
        locale: The locale of month and weekday names in the calendar dimension.
    """

    calendar: Calendar = Calendar()
    default_year: int = 2025
    actuals_through: date = date(2025, 5, 31)
    closing_days: int = 10
    estimate_name: str = "Estimativa"
    gateway_channel: str = "Gateway"
    default_category: str = "Despesas Administrativas"
    locale: str = "pt-BR"


DEFAULTS = Settings()
