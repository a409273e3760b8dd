"""Mine hard negatives: for an anchor and a positive, the rows of other labels that score just below the positive.

Components are scaled to whole numbers, so scores are exact inner products.  The
rows are packed into R-trees (``box_tree``): Spark deals them to trees by ranges of
one coordinate, a task sorts its tree into tiles.  Blocks of anchors are then searched
against every tree, first for their best rows of the same label, the positives, and
then for the best rows of other labels inside the score window of each positive.
Every pair of a block and a tree is a group of its own, of bounded size.

Defined cases: rows with a null label or vector, or with a component that is null, not
finite or 4,096 and more in size take no part; vectors are filled up with zeros to the
longest; equal scores are ordered by id; repeated rows count each time; an anchor
without other rows of its label has no result, like an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivalry.llm.box_tree import BoxTree
from rivalry.llm.common import buckets_for, saved, saved_with_totals

SCALE = 256
LARGEST = 4096
ROWS_PER_TREE = 65_536
LEAST_ROWS_PER_TREE = 2_048
ANCHORS_PER_BLOCK = 4_096
VECTORS = "ids binary, labels binary, rows binary, vectors binary"


def comparable(rows: DataFrame) -> DataFrame:
    """vec_id, label and the scaled vector of the rows that can take part, each with a number of its own."""
    x = F.col("embedding")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return (rows.filter(F.col("label").isNotNull() & x.isNotNull()).filter(~odd)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int")).alias("vector"))
            .withColumn("row", F.monotonically_increasing_id()))


def _packed(batches: list[pa.RecordBatch], width: int) -> list[bytes]:
    """The columns of some rows as one value each."""
    vectors = [np.array(v, "<i4") for b in batches for v in b.column("vector").to_numpy(zero_copy_only=False)]
    matrix = np.zeros((len(vectors), width), "<i4")
    for line, vector in zip(matrix, vectors):
        line[:len(vector)] = vector
    columns = [np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in batches]) for c in ("vec_id", "label", "row")]
    return [c.astype("<i8").tobytes() for c in columns] + [matrix.tobytes()]


def _opened(row: dict, width: int) -> tuple[np.ndarray, ...]:
    ids, labels, rows = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels", "rows"))
    return ids, labels, rows, np.frombuffer(row["vectors"], "<i4").reshape(len(ids), width)


def _trees(rows: DataFrame, n_rows: int, width: int) -> DataFrame:
    """The rows of each tree in one value, near ones together."""
    splits = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = max(buckets_for(n_rows, ROWS_PER_TREE), min(splits, buckets_for(n_rows, LEAST_ROWS_PER_TREE)))

    def pack(batches):
        from pyspark import TaskContext

        held, size, number = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS_PER_TREE:
                yield row_of(held, TaskContext.get().partitionId(), number)
                held, size, number = [], 0, number + 1
        if size:
            yield row_of(held, TaskContext.get().partitionId(), number)

    def row_of(held, part, number):
        values = [(part << 32) + number, *_packed(held, width)]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["tree", "ids", "labels", "rows", "vectors"])

    # ids follow the coordinate, so that a vector that many rows share doesn't fill one tree
    return (rows.withColumn("coordinate", F.get("vector", F.lit(0))).repartitionByRange(trees, "coordinate", "row")
            .sortWithinPartitions("coordinate", "row").drop("coordinate").mapInArrow(pack, f"tree long, {VECTORS}"))


def _searched(trees: DataFrame, anchors: DataFrame, n_anchors: int, width: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every tree for each anchor (row, vec_id, label, vector, windows)."""
    blocks = buckets_for(n_anchors, ANCHORS_PER_BLOCK)
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    asking = (anchors.groupBy(block).agg(F.collect_list(F.struct("row", "vec_id", "label", "vector", "windows")).alias("anchors")))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    tasks = trees.select("tree", every_block.alias("block"))

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        out = {name: [] for name in ("row", "vec_id", "window", "found_id", "found_row", "score")}
        if tree.num_rows and block.num_rows:
            ids, labels, rows, vectors = _opened(tree.to_pylist()[0], width)
            boxes = BoxTree(ids, rows, labels, vectors)
            anchors = block.to_pylist()[0]["anchors"]
            queries = np.zeros((len(anchors), width), "<i4")
            for line, anchor in zip(queries, anchors):
                line[:len(anchor["vector"])] = anchor["vector"]
            n_windows = max(len(a["windows"]) for a in anchors)
            low, high = np.full((2, len(anchors), n_windows), np.inf)
            for i, anchor in enumerate(anchors):
                for j, window in enumerate(anchor["windows"]):
                    low[i, j], high[i, j] = window["low"], window["high"]
            asked = [np.array([a[c] for a in anchors]) for c in ("label", "row", "vec_id")]
            scores, places = boxes.search(queries, asked[0], asked[1], low, high, k, same_label)
            anchor, window, _ = hits = np.nonzero(scores > -np.inf)
            at = places[hits]
            out = {"row": asked[1][anchor], "vec_id": asked[2][anchor], "window": window, "found_id": boxes.ids[at],
                   "found_row": boxes.rows[at], "score": scores[hits].astype(np.int64)}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    asked_of = tasks.join(asking, "block").select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), "anchors")
    return (trees.withColumn("block", every_block).groupBy("tree", "block")
            .cogroup(asked_of.groupBy("of_tree", "of_block"))
            .applyInArrow(search, "row long, vec_id long, window long, found_id long, found_row long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all trees, ranked from 1 for each anchor and window."""
    order = Window.partitionBy("row", "window").orderBy(F.col("score").desc(), "found_id", "found_row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive, the ``n_negatives`` best rows of other labels with ``low`` to ``high`` percent of the positive's score.

    ``rows`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id and label.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    usable, totals = saved_with_totals(comparable(rows), "comparable-rows", width=F.max(F.size("vector")), anchors=F.count_if(anchors))
    width = totals["width"] or 0
    trees = saved(_trees(usable, totals["rows"], width), "vector-trees")
    asking = usable.filter(anchors)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = saved(_best(_searched(trees, asking.withColumn("windows", everything), totals["anchors"], width, n_positives, True),
                            n_positives), "positives")
    # percentages of whole scores, so the bounds are whole numbers divided by 100
    window = F.struct((F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high"))
    windows = positives.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))).alias("ranked"))
    asking = asking.join(windows.select("row", F.col("ranked.window").alias("windows")), "row")
    negatives = _best(_searched(trees, asking, totals["anchors"], width, n_negatives, False), n_negatives)
    return (negatives.select("row", "vec_id", (F.col("window") + 1).alias("positive"), "rank", "found_id", "score")
            .join(positives.select("row", F.col("rank").alias("positive"), F.col("found_id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["row", "positive"])
            .select(F.col("vec_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
