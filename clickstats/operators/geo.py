"""IPv4 range lookup: a city for each address from inclusive address ranges.

A bare ``start <= ip <= end`` condition makes Spark plan a nested-loop join.
Instead each range is expanded to the /16 blocks (``ip >> 16``) it touches, and
hits join on block equality plus the range condition, which Spark runs as a hash or
sort-merge join, by its own estimate of the table's size.

Overlapping ranges would give a hit two cities and duplicate it, so the lookup
refuses them.  Two overlapping ranges share a block, and within a block sorted
by start an overlap always shows between neighbours, so the check is a window
per block rather than a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class OverlappingRangesError(ValueError):
    """Raised when two address ranges share an address."""


@dataclass
class RangeLookup:
    blocks: DataFrame  # _blk, _ip_start, _ip_end, _city (+ extras)


def expand_ranges(ranges: DataFrame, value_col: str = "city") -> DataFrame:
    """One row per (range, /16 block the range covers)."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", 16), F.shiftright("ip_end", 16))).alias("_blk"),
        F.col("ip_start").alias("_ip_start"),
        F.col("ip_end").alias("_ip_end"),
        F.col(value_col).alias("_city"),
    )


def prepare_lookup(ranges: DataFrame, value_col: str = "city") -> RangeLookup:
    """Expand and overlap-check a range table in one Spark job."""
    blocks = expand_ranges(ranges.where(F.col("ip_start") <= F.col("ip_end")), value_col)
    w = Window.partitionBy("_blk").orderBy("_ip_start", "_ip_end")
    stats = (
        blocks.withColumn("_prev_end", F.lag("_ip_end").over(w))
        .agg(
            F.count(F.when(F.col("_prev_end") >= F.col("_ip_start"), 1)).alias("overlaps"),
        )
        .first()
    )
    if stats["overlaps"]:
        raise OverlappingRangesError(
            f"{stats['overlaps']} address ranges overlap; a lookup would duplicate hits"
        )
    return RangeLookup(blocks)


def with_range_value(df: DataFrame, ip_number: Column, lookup: RangeLookup,
                     out_col: str = "city", missing: Column | None = None) -> DataFrame:
    """Left-join each row to the range holding ``ip_number``.

    Keeps every row; ``out_col`` is the range's value, or ``missing`` when no
    range holds the number (null number included).
    """
    left = df.withColumn("_ipn", ip_number).withColumn("_ipblk", F.shiftright("_ipn", 16))
    joined = left.join(
        lookup.blocks,
        (F.col("_ipblk") == F.col("_blk"))
        & (F.col("_ipn") >= F.col("_ip_start"))
        & (F.col("_ipn") <= F.col("_ip_end")),
        "left",
    )
    value = F.col("_city") if missing is None else F.coalesce(F.col("_city"), missing)
    return joined.withColumn(out_col, value).drop(
        "_ipn", "_ipblk", "_blk", "_ip_start", "_ip_end", "_city"
    )
