"""Parsing and arithmetic for monetary amounts, represented as exact decimals with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"

# Matches the currency symbol, thousands separators and whitespace, including non-breaking spaces.
_MONEY_FORMATTING_CHARS_PATTERN = r"R\$|[. \t\r\n\xA0]"
_AMOUNT_PATTERN = r"^[+-]?\d+(?:,\d+)?\z"
# Matches the standard spreadsheet currency format.
_FORMATTED_MONEY_PATTERN = r"^R\$ \d[\d.]*+,\d\d\z"


def to_money(number: ColumnOrName) -> Column:
    """Round a number to cents, half away from zero. Return null for non-finite values or on overflow."""
    return as_column(number).try_cast(MONEY)


def clean_money(text: ColumnOrName) -> Column:
    """Parse currency text such as `-R$ 1.234,56`. Dots are always thousands separators, so `1234.5` is 12345.00.

    This is the hottest expression in most jobs. About 90% of cells use the standard currency format and take a
    fast path with literal string replacements.
    """
    stripped = F.regexp_replace(text, _MONEY_FORMATTING_CHARS_PATTERN, "")
    fast_stripped = F.replace(F.replace(text, F.lit("R$ ")), F.lit("."))
    amount = F.when(
        as_column(text).rlike(_FORMATTED_MONEY_PATTERN), fast_stripped
    ).when(stripped.rlike(_AMOUNT_PATTERN), stripped)
    return to_money(F.replace(amount, F.lit(","), F.lit(".")))


def parse_money_cell(number: ColumnOrName, text: ColumnOrName) -> Column:
    """Parse a workbook cell containing either a number or currency text. A finite number takes precedence."""
    return F.when(F.abs(number) < float("inf"), to_money(number)).otherwise(
        clean_money(text)
    )


def contract_total(
    num_instalments: ColumnOrName, instalment_amount: ColumnOrName
) -> Column:
    """Return the total value of `num_instalments` equal instalments."""
    return to_money(F.try_multiply(num_instalments, instalment_amount))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
