"""Find benchmark items that occur in training documents, also with some words replaced.

Spaced seeds are masks over word positions: a seed compares the words under its
ones and ignores the others, so a replaced word spoils only some of the seeds
around it.  Documents are tested against a Bloom filter of all benchmark seeds,
whose size is fixed; only stretches with hits leave their task and meet the
benchmark in a join.  Every pair found is verified on the words themselves: on
the diagonals of its hits, the best stretch may differ in about a fifth of its
words and must have at least ``MIN_MATCHED`` equal ones.  A shorter item must occur
whole, word by word.

Defined cases: null, empty and short texts match nothing; benchmark items with
fewer than ``MIN_WORDS`` words cannot be told from chance and match nothing;
items that share an id are all looked for and reported by that id; repeated documents are reported once;
empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import lookup_side, read_table, saved, tidy
from rivalry.llm.words import combine, word_hashes
from rivalry.operators.skew import find_hot, salted_lookup

# Word positions that each mask compares, relative to its start.
MASKS = (
    (0, 1, 2, 3, 4, 5),
    (0, 1, 3, 4, 7, 8),
    (0, 2, 3, 6, 8, 9),
    (0, 1, 4, 6, 9, 10),
)
MIN_MATCHED = 12
MIN_WORDS = len(MASKS[0])
MISMATCH_COST = 4  # a stretch gains while at most one word in five differs
REACH = 64
FILTER_BITS = 25
FILTER_SHIFTS = (0, 19, 39)
HOT_ROWS = 2_000


def seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """The hash of the compared words at every position where the mask fits."""
    return combine(words, MASKS[mask]) ^ np.uint64(mask + 1)


def _filter_place(seed: np.ndarray, shift: int) -> np.ndarray:
    return (seed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def best_overlap(doc: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Start in ``doc``, length and equal words of the best stretch the two share without gaps."""
    diagonals = set()
    for mask in range(len(MASKS)):
        a, b = seeds(doc, mask), seeds(item, mask)
        order = np.argsort(b, kind="stable")
        low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
        for i in np.flatnonzero(high > low):
            diagonals.update((i - order[low[i]:high[i]]).tolist())
    best = (0, 0, 0)
    for shift in sorted(diagonals):
        start, end = max(0, shift), min(len(doc), len(item) + shift)
        equal = doc[start:end] == item[start - shift:end - shift]
        gain = np.r_[0, np.cumsum(np.where(equal, 1, -MISMATCH_COST))]
        floor = np.minimum.accumulate(gain)
        to = int(np.argmax(gain - floor))
        at = int(np.argmax(gain[:to + 1] == floor[to]))
        matched = int(equal[at:to].sum())
        if matched > best[2]:
            best = (start + at, to - at, matched)
    return best


def _item_words(benchmark: DataFrame) -> DataFrame:
    @F.pandas_udf("binary")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_hashes(t).tobytes())

    return saved(benchmark.select("item_id", words(F.col("text").cast("string")).alias("item_words"))
                 .filter(F.length("item_words") >= 8 * MIN_WORDS)
                 .withColumn("item", F.xxhash64("item_id", "item_words")).dropDuplicates(["item"]), "benchmark-words")


def _item_seeds(items: DataFrame) -> DataFrame:
    """(item, seed) and the places of the seed in the Bloom filter."""
    @F.pandas_udf("array<long>")
    def all_seeds(words: pd.Series) -> pd.Series:
        return words.map(lambda w: np.unique(np.concatenate(
            [seeds(np.frombuffer(w, np.uint64), m) for m in range(len(MASKS))])).view(np.int64))

    return saved(items.select("item", F.explode(all_seeds("item_words")).alias("seed")), "benchmark-seeds")


def _bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Packed bits of the filter places that benchmark seeds take; 4 MB for a benchmark of any size."""
    @F.pandas_udf("array<long>")
    def places(values: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(
            [_filter_place(values.to_numpy().view(np.uint64), s) for s in FILTER_SHIFTS], axis=1).astype(np.int64)))

    # the bitmap functions count from 1 and return 4,096 bytes for each 32,768 places
    bits = item_seeds.select(F.explode(places("seed")).alias("place")).withColumn("place", F.col("place") + 1)
    maps = (bits.groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    packed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, data in maps:
        packed[(part - 1) * len(data):part * len(data)] = np.frombuffer(data, np.uint8)
    return packed


def _stretches(docs: DataFrame, taken: np.ndarray) -> DataFrame:
    """The parts of documents around benchmark seeds: doc_id, start, words and the seeds that hit."""

    def find(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py())
                at, values = [], []
                for mask in range(len(MASKS)):
                    found = seeds(words, mask)
                    where = np.arange(len(found))
                    for shift in FILTER_SHIFTS:
                        place = _filter_place(found[where], shift)
                        where = where[(taken[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                    at.append(where)
                    values.append(found[where])
                at, values = np.concatenate(at), np.concatenate(values)
                order = np.argsort(at, kind="stable")
                at, values = at[order], values[order]
                cuts = np.flatnonzero(np.diff(at) > 2 * REACH) + 1
                for places, hits in zip(np.split(at, cuts), np.split(values, cuts)):
                    if len(places):
                        start = max(0, int(places[0]) - REACH)
                        part = words[start:int(places[-1]) + REACH]
                        out.append((doc_id, start, part.tobytes(), np.unique(hits).view(np.int64)))
            columns = list(zip(*out)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "start", "words", "seeds"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidy(find), "doc_id long, start long, words binary, seeds array<long>")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, start_word, n_words, matched_words."""
    items = _item_words(benchmark)
    item_seeds = _item_seeds(items)
    parts = saved(_stretches(docs, _bloom_filter(item_seeds)).withColumn("part", F.xxhash64("doc_id", "start", "words")), "stretches")
    hits = parts.select("part", F.explode("seeds").alias("seed"))
    pairs = saved(hits.join(lookup_side(item_seeds), "seed").select("part", "item").distinct(), "stretch-items")

    @F.pandas_udf("start_word long, n_words long, matched_words long")
    def overlap(words: pd.Series, item_words: pd.Series) -> pd.DataFrame:
        found = [best_overlap(np.frombuffer(w, np.uint64), np.frombuffer(i, np.uint64)) for w, i in zip(words, item_words)]
        return pd.DataFrame(found, columns=["start_word", "n_words", "matched_words"], dtype="int64")

    both = salted_lookup(pairs, items, "item", "item", find_hot(pairs, "item", min_rows=HOT_ROWS), spread="part", how="inner")
    found = (both.join(parts.select("part", "doc_id", "start", "words").dropDuplicates(["part"]), "part")
             .withColumn("found", overlap("words", "item_words"))
             .filter(F.col("found.matched_words") >= F.least(F.lit(MIN_MATCHED), F.length("item_words") / 8))
             .select("doc_id", "item_id", F.struct(F.col("found.matched_words").alias("matched_words"),
                                                   (-F.col("start") - F.col("found.start_word")).alias("minus_start"),
                                                   F.col("found.n_words").alias("n_words")).alias("found")))
    return found.groupBy("doc_id", "item_id").agg(F.max("found").alias("found")).select(
        "doc_id", "item_id", (-F.col("found.minus_start")).alias("start_word"), "found.n_words", "found.matched_words")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id all stay."""
    found = saved(benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(lookup_side(found), F.col("id") == F.col("found_id"), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Search the whole documents table for the items of the benchmark table."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
