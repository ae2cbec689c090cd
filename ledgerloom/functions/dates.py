"""Date parsing and conversions for the star schema's two integer date encodings.

A *date key* is the integer yyyyMMdd; a month or year is keyed by its first day. A *month number*
counts months since year 0, so month arithmetic is plain subtraction. Dates outside the
years 1 to 9999 have no key and become null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName, as_column
from ledgerloom.settings import Calendar

# Month names start at January; weekday names start at Monday.
MONTH_NAMES = {
    "pt-BR": "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split(),
    "en": "January February March April May June July August September October November December".split(),
}
WEEKDAY_NAMES = {
    "pt-BR": "segunda-feira terça-feira quarta-feira quinta-feira sexta-feira sábado domingo".split(),
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split(),
}

LAST_MONTH_NUMBER = date.max.year * 12 + 11

_DAY_FIRST_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SERIAL_EPOCH = date(1899, 12, 30)


def _int_divide(dividend: ColumnOrName, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor)).cast("int")


def clean_dates(text: ColumnOrName) -> Column:
    """Parse a day-first (`5/1/2025`, `05/01/2025`) or ISO (`2025-01-05`) date. Invalid dates return null."""
    trimmed = F.trim(text)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year_first = F.concat_ws(
        "-",
        F.substring_index(trimmed, "/", -1),
        month,
        F.substring_index(trimmed, "/", 1),
    )
    return (
        F.when(trimmed.rlike(_DAY_FIRST_DATE_PATTERN), year_first)
        .when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed)
        .try_cast("date")
    )


def timestamp_to_date(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to a date."""
    date_col = as_column(timestamp).cast("date")
    return F.when(F.year(date_col).between(date.min.year, date.max.year), date_col)


def serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial date (days since 1899-12-30) to a date, discarding the time of day."""
    min_serial = (date.min - _SERIAL_EPOCH).days
    max_serial = (date.max - _SERIAL_EPOCH).days
    days = F.when(
        (serial >= min_serial) & (serial < max_serial + 1), F.floor(serial).cast("int")
    )
    return F.date_add(F.to_date(F.lit(_SERIAL_EPOCH.isoformat())), days)


def date_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if `year` or `month` is out of range."""
    year, month = as_column(year), as_column(month)
    is_valid = year.between(date.min.year, date.max.year) & month.between(1, 12)
    return F.when(is_valid, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def month_of_label(label: ColumnOrName) -> Column:
    """Extract the month (1 to 12) from a label starting with its full Portuguese name, such as ` MARÇO/25`.

    Matching ignores case and leading whitespace, but is accent-sensitive.
    """
    names = MONTH_NAMES["pt-BR"]
    letters = "".join(sorted(set("".join(names))))
    name = F.regexp_extract(
        F.translate(label, letters.upper(), letters), rf"(?U)^\s*({'|'.join(names)})", 1
    )
    return F.try_element_at(
        F.map_from_arrays(F.lit(names), F.sequence(F.lit(1), F.lit(12))), name
    )


def shift_months(date_col: ColumnOrName, months: Column) -> Column:
    """Add `months` to a date, clamping the day to the end of the resulting month."""
    bounded_months = F.when(
        months.between(-LAST_MONTH_NUMBER, LAST_MONTH_NUMBER), months.cast("int")
    )
    return F.add_months(date_col, bounded_months)


def py_date_to_key(value: date) -> int:
    """Convert a Python date to a date key."""
    return value.year * 10000 + value.month * 100 + value.day


def py_date_to_month_number(value: date) -> int:
    """Convert a Python date to a month number."""
    return value.year * 12 + value.month - 1


def date_to_key(date_col: ColumnOrName) -> Column:
    """Convert a date column to a date key."""
    year = F.year(date_col)
    key = year * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    return F.when(year.between(date.min.year, date.max.year), key)


def key_to_date(key: ColumnOrName) -> Column:
    """Convert a date key to a date. Inverse of `date_to_key`."""
    return F.make_date(key_year(key), key_month(key), as_column(key) % 100)


def key_year(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return _int_divide(key, 10000)


def key_month(key: ColumnOrName) -> Column:
    """Extract the month (1 to 12) from a date key."""
    return _int_divide(key, 100) % 100


def month_key(key: ColumnOrName) -> Column:
    """Truncate a date key to the first day of its month."""
    return _int_divide(key, 100) * 100 + 1


def year_key(key: ColumnOrName) -> Column:
    """Truncate a date key to 1 January of its year."""
    return key_year(key) * 10000 + 101


def month_number(key: ColumnOrName) -> Column:
    """Convert a date key to a month number."""
    return key_year(key) * 12 + key_month(key) - 1


def month_number_to_key(month_num: ColumnOrName) -> Column:
    """Convert a month number to the date key of that month's first day."""
    return (
        _int_divide(month_num, 12) * 10000 + as_column(month_num) % 12 * 100 + 101
    ).cast("int")


def in_calendar(key: ColumnOrName, calendar: Calendar) -> Column:
    """Check whether a date key is in the calendar dimension, using a range check to avoid a join."""
    return as_column(key).between(
        py_date_to_key(calendar.start), py_date_to_key(calendar.end)
    )


def in_month_end(date_col: Column, num_days: int) -> Column:
    """Check whether a date falls in the last `num_days` days of its month."""
    return F.datediff(F.last_day(date_col), date_col) < num_days


def month_name(date_col: ColumnOrName, locale: str) -> Column:
    """Return the localized month name of a date."""
    return F.element_at(F.lit(MONTH_NAMES[locale]), F.month(date_col))


def weekday_name(date_col: ColumnOrName, locale: str) -> Column:
    """Return the localized weekday name of a date."""
    return F.get(F.lit(WEEKDAY_NAMES[locale]), F.weekday(date_col))
