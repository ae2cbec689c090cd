"""Column expressions for a sheet's header row, stored as an array of cells.

Each sheet has its own header, so column positions are resolved per sheet at runtime. Headers need not be
known at planning time, and sheets with different layouts can be read in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName

# Characters that table formats do not allow in column names.
INVALID_COLUMN_CHARS_PATTERN = r"[ \n\t,;{}()=]"


def named_positions(header: ColumnOrName) -> Column:
    """Return the zero-based positions of the non-null header cells."""
    return F.array_compact(
        F.transform(header, lambda label, position: F.when(label.isNotNull(), position))
    )


def find_label_positions(header: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the zero-based position of each label in the header, or -1 if it is missing."""
    return F.array(
        *[(F.array_position(header, label) - 1).cast("int") for label in labels]
    )


def has_each_label_once(header: ColumnOrName, labels: Sequence[str]) -> Column:
    """Check that each label appears exactly once in the header. Extra columns are allowed in any position."""
    matched_labels = F.filter(header, lambda label: label.isin(*labels))
    return F.sort_array(matched_labels).eqNullSafe(F.lit(sorted(labels)))


def select_by_position(
    cells: ColumnOrName, positions: ColumnOrName, names: Sequence[str]
) -> list[Column]:
    """Return the cells at `positions` as columns aliased to `names`. Out-of-bounds positions return null."""
    return [
        F.get(cells, F.get(positions, index)).alias(name)
        for index, name in enumerate(names)
    ]


def number_repeats(header: ColumnOrName) -> Column:
    """Add numeric suffixes to duplicate header labels, from left to right: `Meta`, `Meta.1`, `Meta.2`."""

    def add_suffix(label: Column, position: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(header, 1, position), lambda other: other == label)
        )
        return F.when(
            prior_count > 0, F.concat(label, F.lit("."), prior_count.cast("string"))
        ).otherwise(label)

    return F.transform(header, add_suffix)


def storable_name(label: ColumnOrName) -> Column:
    """Sanitize a column name by replacing each invalid character with an underscore."""
    return F.regexp_replace(label, INVALID_COLUMN_CHARS_PATTERN, "_")
