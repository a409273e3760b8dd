"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.llm.common import saved_with_totals
from rivalry.operators.skew import find_hot, salted_lookup

HOT_NODE_ROWS = 5_000


def _to_lowest(edges: DataFrame, rows: int, keep_larger: bool) -> DataFrame:
    """Link the neighbours in ``b`` of every ``a`` to the lowest node around ``a`` instead.

    ``keep_larger`` relinks only neighbours above ``a``; otherwise all of ``b`` lies
    below ``a``, and ``a`` is relinked too.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hot = find_hot(edges, "a", min_rows=HOT_NODE_ROWS) if rows > HOT_NODE_ROWS else None
    joined = salted_lookup(edges, lowest, "a", "a", hot, spread="b")
    if keep_larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b")
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node but the roots.

    ``links`` has two long columns, one link per row; the number of rounds grows
    with the logarithm of the longest chain.
    """
    edges, now = saved_with_totals(links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                   .filter("a != b").distinct(), "links")
    state = None
    while now["rows"] and now != state:
        state, both = now, edges.union(edges.select("b", "a"))
        larger, found = saved_with_totals(_to_lowest(both, 2 * now["rows"], keep_larger=True), "links-large")
        edges, now = saved_with_totals(_to_lowest(larger, found["rows"], keep_larger=False), "links-small",
                                       check=F.sum(F.xxhash64("a", "b") % 1_000_003))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
