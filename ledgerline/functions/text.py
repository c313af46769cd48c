"""Text standardisation with the semantics of Python's ``str.strip`` and ``str.title``.

Spark's ``trim`` removes only spaces and ``initcap`` starts words only after
white space, so both are rebuilt here from regular expressions and array
functions, which stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` defines it: Java's Unicode
# ``\s`` plus the information separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+\z"

# A cased character (upper, lower or title case letter, including the
# "other" upper and lower case marks).  A run of letters starts after any
# character that is not cased.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{Lt}"
RUN_START_PATTERN = rf"(?<=[^{_CASED}])"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(col), STRIP_PATTERN, "")


def title_case(col: Column | str) -> Column:
    """Put the first letter of each run of letters in title case and the rest in lower case.

    A run starts after any character that is not a letter, so apostrophes,
    hyphens, digits and spaces all start a new run: ``o'neil mary-ann`` becomes
    ``O'Neil Mary-Ann`` and ``3rd`` becomes ``3Rd``.
    """
    pieces = F.split(_col(col), RUN_START_PATTERN)
    return F.array_join(F.transform(pieces, F.initcap), "")


def standardize_name(col: Column | str) -> Column:
    """Strip surrounding white space, then title-case."""
    return title_case(strip_space(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
