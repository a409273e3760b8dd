"""Exact duplicates: one row of each group of equal texts stays.

Texts are equal when nothing but ASCII white space differs.  Rows are grouped by
a 128-bit hash of the text without white space; the bytes of the texts inside
each group are then compared, so that a hash collision cannot merge two texts.
Of a group the row with the longest original text stays, then the smallest id.

Defined cases: a null text counts as empty, empty texts are equal to each other;
a null id is never preferred to another id; of rows repeated with id and text
exactly one stays; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import lookup_side, read_table, saved
from rivalry.operators.skew import hot_keys_from_counts, salted_lookup

HOT_GROUP_ROWS = 1_000

# The same groups for tables without hash collisions.
EXACT_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY n DESC, doc_id) = 1 AS kept,
       sha256(body) AS text_sha256
FROM d
"""


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    texts = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_white_space(F.col("text")).alias("body"))
    hashed = texts.withColumn("content", F.unhex(F.md5("body")))
    prints = saved(
        hashed.select("doc_id", "n_chars", "content", F.sha2("body", 256).alias("text_sha256"))
        .groupBy("doc_id", "n_chars", "content", "text_sha256").agg(F.count(F.lit(1)).alias("copies")), "text-prints")
    key = "text_sha256" if _collides(hashed, prints) else "content"

    longest_then_smallest = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "doc_id"))
    groups = saved(
        prints.groupBy(key).agg(F.sum("copies").alias("group_size"), longest_then_smallest.alias("best"))
        .filter("group_size > 1")
        .select(key, "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.n_chars").alias("keep_chars")),
        "text-groups")
    hot = hot_keys_from_counts(groups, key, "group_size", min_rows=HOT_GROUP_ROWS)
    return (
        salted_lookup(prints, groups, key, key, hot, spread="doc_id")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .withColumn("grouped", F.col("group_size").isNotNull())
        .select(
            "doc_id",
            F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (~F.col("grouped") | (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                                  & (F.col("n_chars") == F.col("keep_chars")) & (F.col("copy") == 1))).alias("kept"),
            "text_sha256")
    )


def _collides(hashed: DataFrame, prints: DataFrame) -> bool:
    """Whether some 128-bit hash is shared by texts with different bytes.

    The smallest and the largest text of a group are equal exactly if all its texts are;
    both are found map-side first, so a large group moves two texts per task.
    """
    shared = saved(prints.groupBy("content").agg(F.sum("copies").alias("n")).filter("n > 1").select("content"),
                   "shared-hashes")
    return not (
        hashed.select("content", "body").join(lookup_side(shared), "content")
        .groupBy("content").agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .filter("low != high").isEmpty()
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the exact duplicates of the whole documents table."""
    return exact_groups(read_table(spark, root, "documents"))
