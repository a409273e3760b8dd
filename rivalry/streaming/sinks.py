"""Idempotent micro-batch sinks and their readers.

Structured Streaming re-runs a micro-batch after a failure with the same batch
id and the same input.  Every sink here writes a batch's rows under
``micro_batch=<id>`` with dynamic partition overwrite, so a replay replaces
exactly what the first attempt wrote: no row is lost and none is counted twice.

``totals log``  each batch writes partial totals of its own rows; the current
                totals are the sum of all batches, and a periodic compaction
                writes them as a base so reads stay bounded.
``snapshots``   each batch writes a whole table; a one-row-per-batch commit log
                records completed snapshots and readers take the newest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO_BATCH = "micro_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MICRO_BATCH).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` before the first batch wrote it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(MICRO_BATCH, T.LongType())])


def totals_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Partial totals of all batches: the latest compacted base plus the log batches written after it."""
    base_batch = _latest_commit(spark, f"{root}/base")
    log = read_or_empty(spark, f"{root}/log", with_batch(schema))
    if base_batch is None:
        return log.select(*schema.fieldNames())
    return latest_snapshot(spark, f"{root}/base", schema).unionByName(
        log.filter(F.col(MICRO_BATCH) > base_batch).select(*schema.fieldNames()))


def _latest_commit(spark: SparkSession, root: str) -> int | None:
    commits = read_or_empty(spark, f"{root}/commits",
                            with_batch(T.StructType([T.StructField("committed", T.BooleanType())])))
    return commits.agg(F.max(MICRO_BATCH)).first()[0]  # one value


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole table for ``batch_id``, then record the batch as committed."""
    write_batch(df, f"{root}/snapshots", batch_id)
    commit = df.sparkSession.createDataFrame([(True,)], "committed boolean")
    write_batch(commit, f"{root}/commits", batch_id)


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot (empty before the first)."""
    newest = _latest_commit(spark, root)  # a literal, so that only the newest partition is read
    snaps = read_or_empty(spark, f"{root}/snapshots", with_batch(schema))
    return snaps.filter(F.col(MICRO_BATCH) == F.lit(newest).cast("bigint")).select(*schema.fieldNames())
