"""Near duplicates: groups of documents linked by a similarity of 0.8 or more.

The similarity of two texts is the share of their distinct five-word shingles
that both have.  Candidates come from ProbMinHash signatures: every shingle of a
text arrives at random registers as a Poisson process whose rate is the
shingle's weight, and a register keeps its first arrival.  Every distinct shingle
weighs the same, however often a text repeats it, so two texts agree in a register
with a probability equal to their similarity.  Bands of registers put likely pairs
into common buckets.

A bucket first yields the links of its maximum spanning forest by estimated
similarity, never all its pairs, and each link is checked on the full shingle
sets.  That joins nearly every group.  What is left are buckets whose documents
lie in different groups.  Such buckets form families by the documents they share;
there, documents outside the family's largest group are compared with all others
on the full sets inside a task, which returns only links that join two groups.

Equal texts (word by word) share one signature and take part once.  With the
default bands a pair at exactly 0.8 meets in a bucket with probability 0.997.

Defined cases: texts without words (null and empty ones too) are in no group but
their own; texts of fewer than five words are one shingle; rows repeated with
their id are one document; rows without id keep a null group; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import buckets_for, lookup_side, read_table, saved, saved_with_totals, tidy
from rivalry.llm.graph import components
from rivalry.llm.words import mix, shingles, word_hashes
from rivalry.operators.skew import find_hot, hot_keys_from_counts, salted_lookup

BANDS, BAND_ROWS = 32, 8
SIMILARITY = 0.8
ESTIMATE_SLACK = 0.1  # four standard errors of an estimate from 256 registers
BLOCK_ROWS = 2_000
BLOCK_BYTES = 1 << 20
TASK_ROWS, TASK_BYTES = 40_000, 16 << 20
HOT_ROWS = 2_000
_STEP = np.uint64(0xD1342543DE82EF95)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The element (low 32 bits of its hash) that arrives first at each register.

    Element ``d`` arrives as a Poisson process of rate ``weights[d]``, each time at
    a random register.  Arrivals are drawn a few per element at a time; an element
    is dropped once it can only arrive later than every register's first arrival.
    """
    first = np.full(registers, np.uint64(0xFFFFFFFFFFFFFFFF))
    times, drawn = np.zeros(len(elements)), 0
    while len(elements):
        count = 1 + int(6 * registers / len(elements)) if drawn == 0 else 2 + int(registers / len(elements))
        steps = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * _STEP
        draws = mix(elements[:, None] + steps)
        gaps = -np.log(((draws >> np.uint64(12)) + 0.5) * 2.0**-52) / weights[:, None]
        arrivals = times[:, None] + np.cumsum(gaps, axis=1)
        # a positive float orders like its bits, so time and element fit one comparable number
        packed = (arrivals.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) \
            | (elements & np.uint64(0xFFFFFFFF))[:, None]
        target = (mix(draws) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, target.ravel(), packed.ravel())
        last = (first >> np.uint64(32)).astype(np.uint32).max()
        times, drawn = arrivals[:, -1], drawn + count
        going = times.astype(np.float32).view(np.uint32) <= last
        elements, weights, times = elements[going], weights[going], times[going]
    return (first & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * _STEP + column)
    return key.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, 128-bit hash of the word sequence, signature (a byte per register) and band keys."""

    def sketch(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py())
                if not len(words):
                    continue
                content = np.array([(words * np.arange(3, 2 * len(words) + 3, 2, dtype=np.uint64)).sum(dtype=np.uint64),
                                    mix(words + np.arange(len(words), dtype=np.uint64) * _STEP).sum(dtype=np.uint64)])
                elements = np.unique(shingles(words, size))
                signature = prob_min_hash(elements, np.ones(len(elements)))
                out.append((doc_id, content.tobytes(), (signature & 0xFF).astype(np.uint8).tobytes(),
                            _band_keys(signature)))
            columns = list(zip(*out)) or [[], [], [], []]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "content", "signature", "bands"])

    return docs.mapInArrow(tidy(sketch), "doc_id long, content binary, signature binary, bands array<long>")


def _forest(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of a maximum spanning forest by estimated similarity, leaving out links below ``least``."""
    n, registers = signatures.shape
    best, parent = np.full(n, -1, np.int32), np.zeros(n, np.int64)
    waiting, node, links = np.ones(n, bool), 0, []
    for _ in range(n - 1):
        waiting[node] = False
        agree = (signatures == signatures[node]).sum(axis=1, dtype=np.int32)
        closer = waiting & (agree > best)
        best[closer], parent[closer] = agree[closer], node
        node = int(np.argmax(np.where(waiting, best, -1)))
        if best[node] >= least * registers:
            links.append((node, int(parent[node])))
    return links


def _bucket_members(sketches: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, key, block and copy (0 for one row per document and bucket) for every bucket of two documents or more, and the number of rows."""
    rows = sketches.select("doc_id", F.explode("bands").alias("key"))
    buckets, found = saved_with_totals(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("leader"))
                                       .filter("n > 1"), "buckets", largest=F.max("n"))
    hot = _hot_buckets(buckets, found)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    # a bucket too large for one block is dealt evenly by id, as close copies share all else; its leader is in every block and joins them
    block = F.when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int")))
    members, found = saved_with_totals(salted_lookup(rows, buckets, "key", "key", hot, spread="doc_id", how="inner")
                                       .select("doc_id", "key", F.posexplode(block).alias("copy", "block")), "bucket-members")
    return members, found["rows"]


def _hot_buckets(buckets: DataFrame, found: dict) -> DataFrame | None:
    return hot_keys_from_counts(buckets, "key", "n", min_rows=HOT_ROWS) if (found["largest"] or 0) > HOT_ROWS else None


def _candidates(members: DataFrame, rows: int, sketches: DataFrame, similarity: float) -> DataFrame:
    """The likely links (a, b) that join the documents of each bucket and block."""
    tasks = buckets_for(rows, TASK_ROWS)

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["key", "block", "doc_id"], ignore_index=True)
        ids, found = part["doc_id"].to_numpy(), []
        signatures = np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(len(part), -1)
        new = np.flatnonzero((np.diff(part["key"]) != 0) | (np.diff(part["block"]) != 0)) + 1
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(part)]):
            found += [(ids[start + a], ids[start + b]) for a, b in
                      _forest(signatures[start:end], similarity - ESTIMATE_SLACK)]
        links = pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        return pd.DataFrame({"a": links.min(axis=1), "b": links.max(axis=1)}).drop_duplicates().astype("int64")

    return (members.select("doc_id", "key", "block").join(sketches.select("doc_id", "signature"), "doc_id")
            .withColumn("task", F.pmod(F.xxhash64("key", "block"), F.lit(tasks)))
            .groupBy("task").applyInPandas(link, "a long, b long").distinct())


def _shingle_sets(docs: DataFrame, wanted: DataFrame, rows: int, size: int) -> DataFrame:
    """doc_id and its sorted distinct shingles (4 bytes each) for the ``rows`` documents of ``wanted``."""

    def shingle_sets(batches):
        for batch in batches:
            sets = [np.unique(shingles(word_hashes(t.as_py()), size).astype(np.uint32)).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return saved(docs.join(lookup_side(wanted, rows=rows), "doc_id").select("doc_id", "text")
                 .mapInArrow(tidy(shingle_sets), "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")


def _verified(docs: DataFrame, pairs: DataFrame, n_pairs: int, similarity: float, size: int) -> DataFrame:
    """Those of ``n_pairs`` pairs whose shingle sets really are that similar."""

    involved, found = saved_with_totals(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "linked-ids")
    sets = _shingle_sets(docs, involved, found["rows"], size)

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> float:
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both / (len(x) + len(y) - both)
        return pd.Series([one(x, y) for x, y in zip(left, right)], dtype="float64")

    for side, other in (("a", "b"), ("b", "a")):
        found = sets.withColumnRenamed("shingles", f"set_{side}")
        hot = find_hot(pairs.select("a", "b"), side, min_rows=HOT_ROWS) if n_pairs > HOT_ROWS else None
        pairs = salted_lookup(pairs, found, side, "doc_id", hot, spread=other, how="inner")
    return pairs.filter(jaccard("set_a", "set_b") >= similarity).select("a", "b")


def _families(members: DataFrame, roots: DataFrame) -> tuple[DataFrame, int] | None:
    """doc_id, root and family of the documents in buckets that hold several groups, and their number.

    Buckets that share a document belong to one family, so any two documents of a
    common bucket do.  None if every bucket lies in one group.
    """
    grouped = (members.filter("copy = 0").select("doc_id", "key")
               .join(lookup_side(roots.select(F.col("node").alias("doc_id"), "root")), "doc_id", "left")
               .select("doc_id", "key", F.coalesce("root", "doc_id").alias("root")))
    mixed, found = saved_with_totals(grouped.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("leader"),
                                                                F.min("root").alias("low"), F.max("root").alias("high"))
                                     .filter("low < high").drop("low", "high"), "mixed-buckets", largest=F.max("n"))
    if not found["rows"]:
        return None
    ties = saved(salted_lookup(grouped, mixed, "key", "key", _hot_buckets(mixed, found), spread="doc_id", how="inner")
                 .select("doc_id", "root", "leader").distinct(), "mixed-members")
    family = components(ties.select("doc_id", "leader")).select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    families, found = saved_with_totals(ties.select("doc_id", "root").distinct().join(lookup_side(family), "doc_id", "left")
                                        .select("doc_id", "root", F.coalesce("family", "doc_id").alias("family")), "families")
    return families, found["rows"]


def joining_links(ids: np.ndarray, groups: np.ndarray, asks: np.ndarray, sets: list[np.ndarray],
                  similarity: float, joined: dict[int, int]) -> list[tuple[int, int]]:
    """Links between rows that ask and rows that don't, each of which joins two groups: fewer than there are groups.

    All sets are compared in full.  ``joined`` holds the groups joined so far and is added to.
    """
    def top(group: int) -> int:
        while joined.get(group, group) != group:
            joined[group] = joined.get(joined[group], joined[group])
            group = joined[group]
        return group

    others, links = np.flatnonzero(~asks), []
    sizes = np.array([len(sets[i]) for i in others])
    known, codes = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
    starts, other_groups = np.r_[0, np.cumsum(sizes)[:-1]], set(groups[others].tolist())
    for i in np.flatnonzero(asks):
        own = top(int(groups[i]))
        if all(top(group) == own for group in other_groups):
            continue
        marked = np.zeros(len(known), np.uint8)
        marked[np.searchsorted(known, sets[i][np.isin(sets[i], known, assume_unique=True)])] = 1
        both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        for k in others[both / (len(sets[i]) + sizes - both) >= similarity]:
            low, high = sorted((top(int(groups[i])), top(int(groups[k]))))
            if low != high:
                joined[high] = low
                links.append((min(ids[i], ids[k]), max(ids[i], ids[k])))
    return links


def _links_between_groups(docs: DataFrame, families: DataFrame, rows: int, similarity: float, size: int) -> DataFrame:
    """Checked links (a, b) that join the groups of each family.

    Every document outside the largest group of its family is compared with all others of the family.
    """
    sets = (_shingle_sets(docs, families.select("doc_id"), rows, size).join(families, "doc_id")
            .withColumn("bytes", F.length("shingles").cast("long")))
    sets = saved(sets, "family-sets")
    totals, found = saved_with_totals(
        sets.groupBy("family", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
        .groupBy("family").agg(F.sum("n").alias("n"), F.sum("bytes").alias("all_bytes"), F.max(F.struct("bytes", "root")).alias("largest")),
        "family-totals", largest=F.max("n"))
    hot = hot_keys_from_counts(totals, "family", "n", min_rows=HOT_ROWS) if found["largest"] > HOT_ROWS else None
    # the askers of a family and all its rows are cut into blocks, and each pair of blocks is a cell of its own
    blocks = F.ceil(F.col("all_bytes") / BLOCK_BYTES).cast("int")
    asking = F.ceil((F.col("all_bytes") - F.col("largest.bytes")) / BLOCK_BYTES).cast("int")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    cell = lambda asker, block, asks: F.struct(asker.alias("asker"), block.alias("block"), F.lit(asks).alias("asks"))
    asked = F.transform(F.sequence(F.lit(0), asking - 1), lambda i: cell(i, own(blocks), False))
    asks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: cell(own(asking), i, True))
    placed = F.when(F.col("root") == F.col("largest.root"), asked).otherwise(F.concat(asked, asks))
    cells, found = saved_with_totals(
        salted_lookup(sets.drop("shingles"), totals, "family", "family", hot, spread="doc_id", how="inner")
        .select("doc_id", "family", "root", "bytes", F.inline(placed)), "family-cells", bytes=F.sum("bytes"))
    tasks = buckets_for(found["bytes"], TASK_BYTES)

    def link(part: pd.DataFrame) -> pd.DataFrame:
        links, joined = [], {}
        for _, rows in part.groupby(["family", "asker", "block"], sort=False):
            asks = rows["asks"].to_numpy()
            if asks.any() and not asks.all():
                links += joining_links(rows["doc_id"].to_numpy(), rows["root"].to_numpy(), asks,
                                       [np.frombuffer(s, np.uint32) for s in rows["shingles"]], similarity, joined)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (cells.drop("bytes").join(sets.select("doc_id", "shingles"), "doc_id")
            .withColumn("task", F.pmod(F.xxhash64("family", "asker", "block"), F.lit(tasks)))
            .groupBy("task").applyInPandas(link, "a long, b long"))


def _linked_groups(docs: DataFrame, sketches: DataFrame, similarity: float, size: int) -> DataFrame:
    """``node`` and ``root`` for every document that a checked link ties to a smaller id."""
    members, rows = _bucket_members(sketches)
    likely, found = saved_with_totals(_candidates(members, rows, sketches, similarity), "candidates")
    roots = components(_verified(docs, likely, found["rows"], similarity, size))
    families = _families(members, roots)
    if families is None:
        return roots
    links, found = saved_with_totals(_links_between_groups(docs, *families, similarity, size), "links-between-groups")
    return components(roots.select("node", "root").union(links)) if found["rows"] else roots


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = 5) -> DataFrame:
    """One row per document: doc_id, group_id (smallest id of its group), kept (that one row)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.filter("doc_id is not null")
    prints = saved(_sketches(named, shingle_words), "sketches")
    texts = saved(prints.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "word-sequences")
    sketches = saved(prints.join(texts.select("content", F.col("first_id").alias("doc_id")), ["content", "doc_id"])
                     .dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"), "distinct-sketches")
    roots = _linked_groups(named, sketches, similarity, shingle_words)

    repeated = texts.filter("n > 1")
    members = salted_lookup(prints.select("doc_id", "content"), repeated, "content", "content",
                            hot_keys_from_counts(repeated, "content", "n", min_rows=HOT_ROWS), spread="doc_id")
    members = saved(members.select("doc_id", F.coalesce("first_id", "doc_id").alias("node")).distinct(), "members")
    grouped = saved(
        salted_lookup(members, roots, "node", "node", find_hot(members, "node", min_rows=HOT_ROWS), spread="doc_id")
        .select("doc_id", F.coalesce("root", "node").alias("group_id")), "groups")
    return (
        docs.select("doc_id").distinct().join(grouped, "doc_id", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
    )


def _told_apart(docs: DataFrame) -> DataFrame:
    """``row`` and ``id`` of all documents; other texts under a repeated id get an id of their own, and equal rows of an id become one."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    repeated, found = saved_with_totals(
        rows.filter("id is not null").withColumn("print", F.xxhash64("row.text")).groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("first_print")).filter("n > 1"), "repeated-ids", largest=F.max("n"))
    if not found["rows"]:
        return rows
    hot = hot_keys_from_counts(repeated, "id", "n", min_rows=HOT_ROWS) if found["largest"] > HOT_ROWS else None
    marked = salted_lookup(rows.withColumn("print", F.xxhash64("row.text")), repeated, "id", "id", hot, spread="print")
    # ids of their own lie above 2 ** 62, so that a group keeps a document with a plain id if it has one
    own = F.xxhash64("id", "print").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    marked = marked.withColumn("id", F.when(F.col("print") != F.col("first_print"), own).otherwise(F.col("id")))
    single, several = marked.filter("n is null").select("row", "id"), marked.filter("n is not null")
    return saved(single.union(several.groupBy("id").agg(F.first("row").alias("row")).select("row", "id")), "told-apart")


def keep_one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates of an earlier id, with all their columns.

    Of rows that repeat an id and its text one stays; rows that share only an id
    are compared like any others; rows without an id all stay.
    """
    rows = _told_apart(docs)
    groups = near_groups(rows.select(F.col("id").alias("doc_id"), "row.text"), similarity)
    gone = saved(groups.filter("not kept").select(F.col("doc_id").alias("gone_id")), "near-copies")
    return rows.join(lookup_side(gone), F.col("id") == F.col("gone_id"), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates of the whole documents table."""
    return near_groups(read_table(spark, root, "documents"))
