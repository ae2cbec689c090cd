"""Parsing and normalization of integers, names and phone numbers entered as text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName

# At least ten digits, excluding repeated-digit placeholders such as `(00) 00000-0000`.
_VALID_PHONE_PATTERN = r"^(?!(\d)\1*+\z)\d{10,}"


def clean_whole(text: ColumnOrName) -> Column:
    """Parse one to nine digits as an integer, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^\d{1,9}\z"), trimmed.cast("bigint"))


def clean_phone(text: ColumnOrName) -> Column:
    """Strip non-digits from a phone number. Return null for incomplete numbers and placeholders."""
    digits = F.regexp_replace(text, r"\D+", "")
    return F.when(digits.rlike(_VALID_PHONE_PATTERN), digits)


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name's case, Unicode form and spacing, and strip its accents.

    Spark has no built-in Unicode normalization, so this uses Arrow's vectorized string kernels. Apply
    it to distinct names rather than to fact rows.
    """

    @F.arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFD"), r"\p{M}+", ""
        )
        return pc.utf8_trim(
            pc.replace_substring_regex(pc.utf8_lower(unaccented), "  +", " "), " "
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return normalize_names.asNondeterministic()(name)
