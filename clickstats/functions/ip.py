"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to three digits that make 0 to 255.
_PART = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_DOTTED = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"


def ipv4_number(col: Column) -> Column:
    """Dotted IPv4 text to ``a*2^24 + b*2^16 + c*2^8 + d`` as BIGINT.

    Null unless the text is exactly four dot-separated decimal parts, each 0 to
    255 (IPv6, three parts, ``300.x`` and empty text give null).
    """
    number = F.aggregate(F.split(col, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.try_cast("bigint"))
    return F.when(col.rlike(_DOTTED), number)
