"""Helpers shared by the text operators: saved intermediate tables, checked broadcasts, gapless numbering."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rivalry.session import work_dir

BROADCAST_ROWS = 500_000
ROWS_PER_BATCH = 2_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def tidy(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` for ``mapInArrow``, which gives freed memory back to the system when its task ends.

    Python workers live on after a task, and would keep some 100 MB each beside the next step's.
    """
    def run(batches: Iterator) -> Iterator:
        try:
            yield from step(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
            if trim:
                trim(0)
    return run


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession):
    """Hand at most ``ROWS_PER_BATCH`` rows at a time to Python: whole documents are long, and both sides hold a batch in memory."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(min(int(before), ROWS_PER_BATCH) if int(before) > 0 else ROWS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs a reread and not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_with_totals(df: DataFrame, name: str, **totals: Column) -> tuple[DataFrame, dict]:
    """``saved``, and the number of ``rows`` and other totals of ``df``, taken while it is written."""
    seen = Observation()
    table = saved(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[total.alias(k) for k, total in totals.items()]), name)
    return table, seen.get


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Mark a narrow saved table for broadcast if it was counted to be small; else leave the join to shuffle."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= max_rows else df


def buckets_for(rows: int, rows_per_bucket: int) -> int:
    return max(1, -(-rows // rows_per_bucket))


def numbered_within(df: DataFrame, group: str, order: list[str], name: str, rows_per_bucket: int = 200_000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each ``group``, however large a group is.

    Rows of a group are dealt to buckets by a hash of ``order``; each bucket is
    numbered on its own and starts where the buckets before it end.
    """
    buckets = buckets_for(df.count(), rows_per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (dealt.join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_first") + place - 1)
            .drop("_bucket", "_first"))
