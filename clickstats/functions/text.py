"""Text column expressions shared by the log, member and student parsers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits: what a JVM integer parse accepts.
INT_TEXT = r"^[+-]?[0-9]+\z"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping leading and inner empty pieces and
    dropping trailing empty ones (the JVM ``String.split`` rule).

    ``''`` gives one empty piece; text made only of separators gives none.
    """
    c = F.col(col) if isinstance(col, str) else col
    pat = re.escape(sep)
    # Few texts end in a separator; only those are stripped.
    stripped = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return (
        F.when(~c.endswith(sep), F.split(c, pat, -1))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pat, -1))
    )


def split_all(col: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every piece, trailing empties too."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def is_int_text(col: Column) -> Column:
    """True when the text is an optionally signed digit string that fits 64 bits."""
    return F.coalesce(col.rlike(INT_TEXT) & col.try_cast("bigint").isNotNull(), F.lit(False))


def int_or_null(col: Column) -> Column:
    """The text as BIGINT when ``is_int_text`` holds, else null (no trimming)."""
    return F.when(is_int_text(col), col.try_cast("bigint"))
