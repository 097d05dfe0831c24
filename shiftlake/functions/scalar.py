"""Scalar column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.functions.constants import VALUE_TYPE

# White space removed around text values (trim() alone keeps tabs).
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank(c) -> Column:
    """True when the text is null or only white space."""
    return _col(c).isNull() | (strip_ws(c) == F.lit(""))


def shift_value(c="Val", dtype: str = VALUE_TYPE) -> Column:
    """A shift value parsed as an exact decimal after trimming white space.

    Text that is not a number becomes null (it is reported by the value audit
    rather than failing the whole statistics job).
    """
    return strip_ws(c).try_cast(dtype)


def text_of(c) -> Column:
    """A number rendered as decimal text."""
    return _col(c).cast("string")


def match_key(c, collapse_all: bool = False) -> Column:
    """Alias match key: lower case, trimmed, first inner white-space run made one space.

    ``collapse_all`` collapses every inner run instead of only the first.
    """
    base = F.trim(F.lower(_col(c)))
    if collapse_all:
        return F.regexp_replace(base, r"\s+", " ")
    return F.regexp_replace(base, r"^(\S*)\s+", "$1 ")


def name_underscores(c) -> Column:
    """Each run of underscores becomes one space."""
    return F.regexp_replace(_col(c), "_+", " ")


def sequence_unwrap(c) -> Column:
    """Remove line feeds from a wrapped sequence."""
    return F.regexp_replace(_col(c), "\n", "")


def sequence_normalize(c) -> Column:
    """Remove all white space and upper-case a sequence."""
    return F.upper(F.regexp_replace(_col(c), r"\s+", ""))
