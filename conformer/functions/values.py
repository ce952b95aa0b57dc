"""Column expressions for cleaning, converting and parsing staging values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as staging writes it: an optional sign and ASCII digits only (no blanks, no
# separators, no other scripts' digits).  The range check is left to try_cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A calendar date written yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after removing spaces."""
    return blank_to_null(c).isNull()


def strict_int(c: Column | str) -> Column:
    """Text to int: NULL unless it is a sign and ASCII digits within the int range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def strict_date(c: Column | str) -> Column:
    """Text to date: the trimmed value must be a real calendar date written yyyy-MM-dd."""
    t = trim_spaces(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def date_start(c: Column | str) -> Column:
    """A date as the timestamp (without zone) of its midnight."""
    return _col(c).cast("timestamp_ntz")


def split_packed_key(c: Column | str, sep: str = "|") -> tuple[Column, Column]:
    """Split at the first separator into (prefix, suffix).

    Without a separator the prefix is the empty string and the suffix the whole text.
    substring_index is not used because it returns the whole text as the prefix then.
    """
    c = _col(c)
    p = F.instr(c, sep)
    prefix = F.when(p == 0, F.lit("")).otherwise(c.substr(F.lit(1), p - 1))
    suffix = F.when(p == 0, c).otherwise(c.substr(p + len(sep), F.length(c)))
    return prefix, suffix
