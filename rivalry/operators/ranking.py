"""Ordinal ranking 1..N over all rows (or within groups) without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are sorted with a range-partitioned ``orderBy``; inside the
sorted output ``monotonically_increasing_id`` holds the partition index in its
upper bits and the position inside the partition in its lower 33 bits.  The
sorted rows are checkpointed, because range bounds are sampled and a second
evaluation could cut the partitions differently.  Per-partition row counts (at
most one row per partition and group) give each partition's offset, and the
rank is ``offset + position + 1``.  These counts are broadcast, so that the sorted
rows are not shuffled again.

Within groups (season, file) the same holds: the sort leads with the group
columns, each partition holds contiguous runs of groups, and offsets are summed
per group over earlier partitions only, so a group spanning many partitions is
still ranked in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.numbers import rank_key
from rivalry.session import materialize

_LOW_BITS = (1 << 33) - 1
MOST_BROADCAST = 200_000  # counts of partitions and groups


def ordinal_rank(df: DataFrame, order: list[Column], by: tuple[str, ...] = (), rank_col: str = "Rank",
                 keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..N in ``order`` (within each ``by`` group); ``order`` must be a total order.

    Only the columns in ``keep`` (by default all) and ``by`` are kept.
    """
    kept = df.columns if keep is None else [*by, *keep]
    ordered = materialize(
        df.orderBy(*[F.col(c).asc() for c in by], *order).select(*kept, F.monotonically_increasing_id().alias("_rid"))
    )
    ordered = ordered.withColumns({
        "_part": F.shiftright(F.col("_rid"), 33),
        "_pos": F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)),
    })
    segments = ordered.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select("_part", *by, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"), "_first")
    if by:  # there may be many groups; without any, there is one row per partition
        segments = materialize(segments)
    if not by or segments.count() <= MOST_BROADCAST:
        segments = F.broadcast(segments)
    return (
        ordered.join(segments, ["_part", *by])
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_rid", "_part", "_pos", "_offset", "_first")
    )


def rating_order(rating: str, with_id: bool = True) -> list[Column]:
    """Rating rounded to 9 decimals descending, then name ascending (nulls last), then id."""
    order = [rank_key(F.col(rating)).desc(), F.col("Team").asc_nulls_last()]
    if with_id:
        order.append(F.col("team_id").asc())
    return order


def rank_by_rating(table: DataFrame, by: tuple[str, ...] = (), with_id: bool = True, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``ordinal_rank`` in ``rating_order`` of ``Rating``, which is rounded once per row, not in every comparison of the sort."""
    order = [F.col("_rounded").desc(), *rating_order("Rating", with_id)[1:]]
    return ordinal_rank(table.withColumn("_rounded", rank_key(F.col("Rating"))), order, by,
                        keep=keep or tuple(c for c in table.columns if c not in by))


def build_rankings(ratings: DataFrame, rating_col: str = "rating_shrunk", by: tuple[str, ...] = ()) -> DataFrame:
    """Rankings keyed by id: ``*by, Rank, team_id, Team, Rating`` (Rating unrounded)."""
    table = ratings.select(*by, "team_id", F.col("team").alias("Team"), F.col(rating_col).alias("Rating"))
    return rank_by_rating(table, by).select(*by, "Rank", "team_id", "Team", "Rating")


def build_rankings_by_name(ratings: DataFrame, rating_col: str = "rating_shrunk", by: tuple[str, ...] = ()) -> DataFrame:
    """Rankings keyed by exact name: ``*by, Rank, Team, Rating``."""
    table = ratings.select(*by, F.col("team").alias("Team"), F.col(rating_col).alias("Rating"))
    return rank_by_rating(table, by, with_id=False).select(*by, "Rank", "Team", "Rating")
