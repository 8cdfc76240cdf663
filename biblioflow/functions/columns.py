"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a year or venue: ASCII white space,
# the information separators U+001C..U+001F, NEL (U+0085) and every Unicode
# space, line or paragraph separator (which covers the no-break space).
WHITE_SPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

# First and last decade that the decade reports cover, as years.
FIRST_DECADE_YEAR = 1950
LAST_DECADE_YEAR = 2019


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner spaces."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def _whole_number_pattern() -> str:
    return rf"^{WHITE_SPACE_CLASS}*([0-9]+){WHITE_SPACE_CLASS}*$"


def is_whole_number_text(c: Column | str) -> Column:
    """True when the text, trimmed, is one or more ASCII digits (null stays null)."""
    return _col(c).rlike(_whole_number_pattern())


def parse_year(c: Column | str, strict: bool = False) -> Column:
    """Year text to integer: trimmed, all ASCII digits, else null.

    One regular expression extracts the digits (empty when the trimmed text
    is not all digits) and ``try_cast`` turns them into an int, or null for
    empty text or an overflow.  By default a malformed year only removes the
    paper from the year-based reports; with ``strict`` it fails the job.
    """
    year = F.regexp_extract(_col(c), _whole_number_pattern(), 1).try_cast("int")
    if not strict:
        return year
    bad = F.raise_error(F.concat(F.lit("not a year: '"), _col(c), F.lit("'"))).cast("int")
    return F.when(_col(c).isNotNull() & year.isNull(), bad).otherwise(year)


def is_bad_year(c: Column | str) -> Column:
    """Present but not a whole number once trimmed (empty text included)."""
    c = _col(c)
    return c.isNotNull() & ~is_whole_number_text(c)


def decade_label(year: Column | str, first: int = FIRST_DECADE_YEAR, last: int = LAST_DECADE_YEAR) -> Column:
    """Years from ``first`` to ``last`` to '1950s', '1960s' and so on; any other year, or none, to null."""
    y = _col(year)
    return F.when(
        y.between(first, last),
        F.concat(F.floor(y / 10).cast("string"), F.lit("0s")),
    )


def decade_labels(first: int = FIRST_DECADE_YEAR, last: int = LAST_DECADE_YEAR) -> list[str]:
    """The labels of the decades from ``first`` to ``last``, in ascending order."""
    return [f"{y}s" for y in range(first - first % 10, last + 1, 10)]


def named_authors(authors: Column | str) -> Column:
    """The author list without null entries; a null list stays null."""
    return F.filter(_col(authors), lambda a: a.isNotNull())


def team_size(authors: Column | str) -> Column:
    """Number of non-null entries, repeats counted; 0 for a null or empty list."""
    a = _col(authors)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(named_authors(a)))


def distinct_names(authors: Column | str) -> Column:
    """Distinct non-null names (or their numbers) of a list, sorted in binary order; empty for null."""
    a = _col(authors)
    return F.sort_array(F.array_distinct(F.coalesce(named_authors(a), F.array())))
