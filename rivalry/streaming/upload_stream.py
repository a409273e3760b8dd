"""Streaming ingest of uploaded CSV lines into canonical game rows.

Lines of one file may arrive in different micro-batches and in any order, the
header included, so a data line can only be parsed once its file's header has
been seen.  Each micro-batch:

1. parses its new header lines and keeps their layouts (one row per file);
2. emits the rows of all lines whose header is known by now: its own, and those
   left over from the batch before;
3. leaves the other lines to the next batch (the *pending* table).

So a batch reads only lines that still wait, never those that earlier batches
have emitted.

A line is therefore emitted exactly once: in the batch where the later of the
line and its header arrives.  All tables are written per batch id with dynamic
partition overwrite, so replaying a batch after a failure rewrites the same
partitions, and the query's checkpoint keeps the consumed offsets.  Rejected
files are reported in the batch their header arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivalry.sources import uploads as up
from rivalry.sources.tables import UPLOAD_LINES_SCHEMA
from rivalry.streaming import sinks

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

GAME_ROWS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("id_mode", T.BooleanType()),
    T.StructField("home_id", T.LongType()), T.StructField("home_team", T.StringType()),
    T.StructField("away_id", T.LongType()), T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.DoubleType()), T.StructField("away_score", T.DoubleType()),
])


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_upload_ingest(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest; game rows accumulate under ``out_dir/games``, rejected files under ``out_dir/rejected``."""
    mb = F.col(sinks.MICRO_BATCH)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = up.clean_lines(batch).persist()
        try:
            parsed = up.file_layouts(new.filter(F.col("line_no") == 1)).drop("n_lines")
            stored = sinks.with_batch(parsed.schema)
            earlier = sinks.read_or_empty(spark, f"{out_dir}/layouts", stored).filter(mb < batch_id)
            sinks.write_batch(parsed.join(earlier.select("file_id"), "file_id", "left_anti"), f"{out_dir}/layouts", batch_id)
            layouts = sinks.read_or_empty(spark, f"{out_dir}/layouts", stored).filter(mb <= batch_id)
            waiting = (sinks.read_or_empty(spark, f"{out_dir}/pending", sinks.with_batch(LINE_SCHEMA))
                       .filter(mb == batch_id - 1).drop(sinks.MICRO_BATCH))
            lines = new.filter(F.col("line_no") > 1).unionByName(waiting)
            sinks.write_batch(lines.join(layouts.select("file_id"), "file_id", "left_anti"), f"{out_dir}/pending", batch_id)
            # files with many lines in this batch are spread over several tasks
            counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
            sinks.write_batch(up.game_rows(lines, layouts.drop(sinks.MICRO_BATCH).join(counts, "file_id")), f"{out_dir}/games", batch_id)
            sinks.write_batch(up.rejected_files(layouts.filter(mb == batch_id)), f"{out_dir}/rejected", batch_id)
        finally:
            new.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested_games(spark: SparkSession, out_dir: str) -> DataFrame:
    """All game rows emitted so far."""
    return sinks.read_or_empty(spark, f"{out_dir}/games", sinks.with_batch(GAME_ROWS_SCHEMA)) \
        .select(*GAME_ROWS_SCHEMA.fieldNames())


def upload_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines ingested as they arrive into canonical game rows."""
    from rivalry.session import work_dir
    from rivalry.sources.tables import stream_path

    out = work_dir(spark, "upload_ingest_stream")
    start_upload_ingest(read_lines_stream(spark, stream_path(root, "upload_lines")), out).awaitTermination()
    return ingested_games(spark, out)
