"""Deal documents to a fixed number of shards of nearly equal bytes, equal texts together.

Equal texts form an indivisible group.  Groups enter shards by best fit
decreasing: the largest first, each into the fullest shard that still has room.
The capacity is the smallest with which no more than the wanted shards are
needed, found by bisection.  A group larger than an equal share gets a shard of
its own, and the others share what is left.

What is packed stays small at any table size: groups above a fixed fraction of
all bytes are packed one by one, the many smaller ones as a fixed number of
bundles chosen by their hash.

Defined cases: a null text has no bytes and is equal to an empty one; repeated
rows are equal texts; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bins import best_fit_decreasing
from rivalry.llm.common import numbered_within, read_table, saved

BUNDLES = 1 << 14
LARGE_PER_SHARD = 64
ROOM_STEPS = 1 << 16
ROW_BYTES = 8


def assign_shards(sizes: list[int], shards: int) -> list[int]:
    """A shard for every unit, with the largest shard as small as best fit decreasing can make it."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    chosen, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < len(order) and shards - alone > 1 and sizes[order[alone]] * (shards - alone) >= left:
        chosen[order[alone]] = alone  # at least an equal share of what is left
        left -= sizes[order[alone]]
        alone += 1
    rest, free = order[alone:], shards - alone
    if not rest:
        return chosen
    low, high, best = -(-left // free), 2 * left + 1, None
    while best is None or low < high:
        middle = (low + high) // 2 if best is not None else high
        step = -(-middle // ROOM_STEPS)  # room is counted in steps, so that the tree of bins stays small
        rounded = [-(-sizes[i] // step) for i in rest]
        room = middle // step
        bins = best_fit_decreasing(rounded, room) if max(rounded) <= room else None
        if bins and bins[2] <= free:
            high, best = middle, bins[0]
        else:
            low = middle + 1
        if best is not None and high - low <= max(1, high // 4000):
            break
    for i, b in zip(rest, best):
        chosen[i] = alone + b
    return chosen


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("content")),
                 "row-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = saved(rows.groupBy("content").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")), "text-sizes")

    # at most shards * LARGE_PER_SHARD groups exceed this limit, since all together they have `total` bytes
    large = F.col("bytes") > total // (shards * LARGE_PER_SHARD)
    bundle = F.pmod(F.xxhash64("content"), F.lit(BUNDLES))
    units = (groups.groupBy(F.when(large, F.col("content")).alias("large"), F.when(~large, bundle).alias("bundle"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("bundle", "large").collect())
    chosen = assign_shards([u["bytes"] for u in units], shards)
    units = rows.sparkSession.createDataFrame(
        [(bytes(u["large"]) if u["large"] else None, u["bundle"], s) for u, s in zip(units, chosen)],
        "large binary, bundle long, shard int")

    alone = F.broadcast(units.filter("large is not null").select(F.col("large").alias("content"), F.col("shard").alias("own")))
    bundled = F.broadcast(units.filter("bundle is not null").select("bundle", "shard"))
    placed = saved(
        rows.join(alone, "content", "left").withColumn("bundle", bundle).join(bundled, "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard")), "row-shards")
    return (numbered_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal the whole documents table to 24 shards."""
    return shard_documents(read_table(spark, root, "documents"))
