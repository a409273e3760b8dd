"""Remove boilerplate: lines that many different sites carry.

The spread of a line is the number of distinct sites it occurs on, counted by a
HyperLogLog sketch per line.  Sketches merge map-side, so a line on every page of
the corpus costs one small sketch per task.  Lines whose estimate lies near the
limit are counted exactly.  Lines that reach the limit stay only in the document with
the smallest id that has them, so no line vanishes from the corpus, and go from every
other document, however much of it they are.

Equal texts count as one page, on the site of their smallest id.  So whole copies
do not make boilerplate of a text, and are left to the duplicate operators.  Texts
that differ count each: a passage in enough edited versions stays in one of them.

Defined cases: null and empty texts stay as they are; a text of nothing but
boilerplate that others had before becomes empty; a null site counts as one site;
lines are compared without surrounding white space; lines under ``min_chars``
characters never count; rows that repeat an id are cleaned each, and keep a line each
if their id is the first with it; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import lookup_side, read_table, saved
from rivalry.operators.skew import hot_keys_from_counts, salted_lookup

MIN_SITES = 5
MIN_CHARS = 20
SKETCH_BITS = 10
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors of a sketch's estimate
SPLITS = 16
MOST_BROADCAST_KEYS = 2_000_000

# Documents and the text each keeps, with every line counted exactly.
CLEANED_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS n
  FROM documents WHERE text IS NOT NULL),
p AS (
  SELECT arg_min(coalesce(source, ''), doc_id) AS site, min(doc_id) AS doc_id, unnest(string_split(text, chr(10))) AS line
  FROM documents WHERE text IS NOT NULL GROUP BY text),
b AS (
  SELECT trim(line, ' ') AS body, min(doc_id) AS first_id FROM p WHERE length(trim(line, ' ')) >= 20
  GROUP BY 1 HAVING count(DISTINCT site) >= 5),
k AS (
  SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (WHERE body IS NULL), '') AS cleaned,
         count(body) AS removed_lines
  FROM l LEFT JOIN b ON trim(line, ' ') = body AND doc_id != first_id GROUP BY doc_id)
SELECT d.doc_id, k.cleaned AS text, coalesce(k.removed_lines, 0) AS removed_lines
FROM documents d LEFT JOIN k USING (doc_id)
"""


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _pages(docs: DataFrame, site: str, min_chars: int) -> DataFrame:
    """``doc_id``, ``site`` and ``line_keys`` of every text; equal texts all get the site of the smallest id."""
    long_lines = F.filter(_lines(F.col("text")), lambda line: F.length(F.trim(line)) >= min_chars)
    pages = docs.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.transform(long_lines, _key).alias("line_keys"))
    copied = saved(pages.groupBy("text_key")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "site")).alias("first"),
                        (F.min("site") < F.max("site")).alias("spread"))
                   .filter("spread").select("text_key", "copies", F.col("first.site").alias("first_site")), "copied-texts")
    return (salted_lookup(pages, lookup_side(copied), "text_key", "text_key", hot_keys_from_counts(copied, "text_key", "copies"), spread="doc_id")
            .select("doc_id", F.coalesce("first_site", "site").alias("site"), "line_keys"))


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``line_key`` of every line that occurs on at least ``min_sites`` sites, and the smallest ``first_id`` that has it."""
    lines = _pages(docs, site, min_chars).select("doc_id", "site", F.explode("line_keys").alias("line_key"))
    spread = saved(
        lines.groupBy("line_key").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
                                     F.min("doc_id").alias("first_id"))
        .filter(F.col("n") >= min_sites)
        .select("line_key", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - MARGIN) - 1), "line-spread")
    near = F.col("sites") <= min_sites * (1 + MARGIN) + 1
    exact = (lines.join(lookup_side(spread.filter(near).select("line_key", "first_id")), "line_key").select("line_key", "first_id", "site").distinct()
             .groupBy("line_key", "first_id").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites))
    return saved(spread.filter(~near).select("line_key", "first_id").union(exact.select("line_key", "first_id")), "boilerplate")


def without_boilerplate(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``cleaned`` text and ``removed_lines``."""
    # each common line meets the documents in SPLITS tasks, so that one on every page does not fill a single task
    copies = boilerplate.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    marked = saved(
        docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).cast("int").alias("split"),
                    F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _key))).alias("line_key"))
        .join(lookup_side(copies), ["line_key", "split"]).filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id").agg(F.collect_set("line_key").alias("common")).withColumnRenamed("doc_id", "marked_id"), "marked-documents")
    # texts stay where they are while the marks are few; beyond that both sides are shuffled by id
    keys = marked.agg(F.sum(F.size("common"))).first()[0] or 0
    marked = F.broadcast(marked) if keys <= MOST_BROADCAST_KEYS else marked
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("body"))
    kept = F.filter(_lines(F.col("body")), lambda line: ~F.array_contains("common", _key(line)))
    joined = rows.join(marked, F.col("id").eqNullSafe(F.col("marked_id")), "left").withColumn("kept", F.when(F.col("common").isNotNull(), kept))
    return joined.select(
        "row", F.coalesce(F.array_join("kept", "\n"), "body").alias("cleaned"),
        F.when(F.col("kept").isNotNull(), F.size(_lines(F.col("body"))) - F.size("kept")).otherwise(0).alias("removed_lines"))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and without boilerplate lines; ``n_chars`` follows the new text."""
    cleaned = without_boilerplate(docs, boilerplate_lines(docs))
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Clean the whole documents table: doc_id, text, removed_lines."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs, boilerplate_lines(docs)).select("row.doc_id", F.col("cleaned").alias("text"), "removed_lines")
