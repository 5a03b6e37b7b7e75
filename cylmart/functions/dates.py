"""Business calendar and date helpers, all independent of the session time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

BUSINESS_TIMEZONE = "Asia/Manila"
# Default as-of date for the named queries.
REPORTING_DATE = date(2024, 9, 19)

# Hardcoded because the standard library's month names are locale-dependent.
MONTH_NAMES = "January February March April May June July August September October November December".split()

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_PATTERN = r"\A(.{10})T([01][0-9]|2[0-3]):[0-5][0-9]\z"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as yyyy-MM."""

    year: int
    number: int

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    @classmethod
    def before(cls, day: date) -> "Month":
        """Return the previous month, which a monthly job run on `day` processes."""
        return cls.of(day).plus(-1)

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a yyyy-MM string."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @classmethod
    def named(cls, name: str, year: int) -> "Month":
        """Create a month from its English name (case-insensitive) and year."""
        if name.capitalize() not in MONTH_NAMES:
            raise ValueError(
                f"Unknown month {name!r}; expected one of {', '.join(MONTH_NAMES)}"
            )
        return cls(int(year), MONTH_NAMES.index(name.capitalize()) + 1)

    def plus(self, months: int) -> "Month":
        year, index = divmod(self.year * 12 + self.number - 1 + months, 12)
        return Month(year, index + 1)

    def through(self, end: "Month") -> list["Month"]:
        """Return the months from this one to `end` inclusive, or an empty list if `end` is earlier."""
        return [
            self.plus(n)
            for n in range((end.year - self.year) * 12 + end.number - self.number + 1)
        ]

    @property
    def first_day(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def last_day(self) -> date:
        return date(self.year, self.number, monthrange(self.year, self.number)[1])

    @property
    def period(self) -> str:
        """The period label used for exports, such as December_2023."""
        return f"{MONTH_NAMES[self.number - 1]}_{self.year:04d}"

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.number:02d}"


# Default month for the named monthly queries.
REPORTING_MONTH = Month.before(REPORTING_DATE)


def business_today() -> date:
    return datetime.now(ZoneInfo(BUSINESS_TIMEZONE)).date()


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def to_business_date(timestamp: str) -> str:
    """Convert a timestamp to a date in the business time zone."""
    local_seconds = (
        f"unix_seconds(from_utc_timestamp({timestamp}, '{BUSINESS_TIMEZONE}'))"
    )
    return f"date_from_unix_date(int(floor({local_seconds} / {_SECONDS_PER_DAY})))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {_SECONDS_PER_HOUR}) * {_SECONDS_PER_HOUR})"


def to_date_id(date_expr: str) -> str:
    """Build the warehouse date key (yyyyMMdd). Arithmetic avoids date_format's implicit cast to timestamp."""
    return f"lpad(string(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})), 8, '0')"


def format_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"left(string({date_expr}), 7)"


def date_id_to_month(key: str = "dateid") -> str:
    """Convert a date key to yyyy-MM."""
    return f"concat(left({key}, 4), '-', substring({key}, 5, 2))"


def format_period(date_expr: str) -> str:
    """Format a date as an export period label, such as December_2023."""
    return f"date_format({date_expr}, 'MMMM_yyyy')"


def parse_strict_date(text: str) -> str:
    """Parse a date in exactly yyyy-MM-dd format, returning null if it is invalid."""
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def parse_date_from_datetime(text: str) -> str:
    """Extract the date from a local datetime in exactly yyyy-MM-ddTHH:mm format, returning null if it is invalid."""
    return parse_strict_date(f"regexp_extract({text}, r'{_DATETIME_PATTERN}', 1)")
