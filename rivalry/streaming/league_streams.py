"""Incremental team statistics, ratings and rankings over a stream of game results.

Game results arrive as files in a landing folder (the feed's drop zone), in
receipt order, late and repeated rows included.  No watermark is set: every
row counts however late it is.  The streams keep no state in memory, which would
hold every team for the life of the job: each batch writes its partial totals to
a log of files, and what is maintained is their sum.

* ``team stats``: totals per team and name; the current statistics, and the
  shrunk ratings, are rolled up when they are read.
* ``rankings``: the same totals; after each batch the full ranking of everything
  consumed so far is republished as a snapshot.
* ``schedule strength``: a new game moves ratings far from it in the schedule
  graph, so the totals are kept per (team, opponent) pair, which is then rolled up
  to teams; the schedule strength is propagated and republished.

Consumed offsets live in the query's checkpoint, and every sink is
idempotent per batch id (see ``sinks``), so a stopped job resumes from its
checkpoint without losing or double counting a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivalry.operators import ranking as rk
from rivalry.operators import ratings as rt
from rivalry.operators import stats as st
from rivalry.operators.team_rows import team_rows
from rivalry.session import materialize
from rivalry.sources.tables import GAMES_SCHEMA, without_odd_scores
from rivalry.streaming import sinks

RANKINGS_SCHEMA = T.StructType([
    T.StructField("Rank", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("Team", T.StringType()), T.StructField("Rating", T.DoubleType()),
])
SOS_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("team", T.StringType()),
    T.StructField("rating_shrunk", T.DoubleType()), T.StructField("rating_sos", T.DoubleType()),
])


def read_games_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Games landing in ``path`` (parquet files) as a stream with the declared schema."""
    return without_odd_scores(read_delivered_games(spark, path, max_files_per_trigger))


def read_delivered_games(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same stream with scores as they were delivered."""
    reader = spark.readStream.schema(GAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, mode: str, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _add_totals(games: DataFrame, table: str, batch_id: int, compact_every: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Log a batch's totals per team and name, and return those of everything consumed so far."""
    partials = st.partials_by_name(team_rows(games), by)
    sinks.write_batch(partials, f"{table}/log", batch_id)
    totals = sinks.totals_log(games.sparkSession, table, partials.schema)
    if (batch_id + 1) % compact_every == 0:
        sinks.write_snapshot(st.merged_by_name(totals, by), f"{table}/base", batch_id)
        totals = sinks.totals_log(games.sparkSession, table, partials.schema)
    return totals


def start_team_stats(games: DataFrame, out_dir: str, trigger: dict | None = None,
                     compact_every: int = 20) -> StreamingQuery:
    """Maintain the per-team statistics table under ``out_dir``; returns the running query.

    Each batch appends its totals; every ``compact_every`` batches their sum is
    written as a new base, so reading the table never scans the whole log.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        _add_totals(batch, f"{out_dir}/team_stats", batch_id, compact_every)
    return _start(games, "append", add, f"{out_dir}/_checkpoint", trigger)


def current_team_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = st.partials_by_name(team_rows(spark.createDataFrame([], GAMES_SCHEMA))).schema
    return st.stats_of_partials(sinks.totals_log(spark, f"{out_dir}/team_stats", schema))


def current_shrunk_ratings(spark: SparkSession, out_dir: str, alpha: float = rt.DEFAULT_ALPHA) -> DataFrame:
    stats = current_team_stats(spark, out_dir)
    return rt.add_ratings(stats, alpha).select("team_id", "team", "games_played", "rating", "rating_shrunk")


def start_rankings(games: DataFrame, out_dir: str, alpha: float = rt.DEFAULT_ALPHA,
                   trigger: dict | None = None, compact_every: int = 20) -> StreamingQuery:
    """Republish the full shrunk-rating ranking after every batch."""
    def republish(batch: DataFrame, batch_id: int) -> None:
        totals = _add_totals(batch, f"{out_dir}/totals", batch_id, compact_every)
        ratings = rt.add_ratings(st.stats_of_partials(totals), alpha)
        sinks.write_snapshot(rk.build_rankings(ratings, "rating_shrunk"), out_dir, batch_id)
    return _start(games, "append", republish, f"{out_dir}/_checkpoint", trigger)


def current_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_snapshot(spark, out_dir, RANKINGS_SCHEMA)


def start_sos(games: DataFrame, out_dir: str, alpha: float = rt.DEFAULT_ALPHA,
              weight: float = rt.DEFAULT_SOS_WEIGHT, rounds: int = rt.DEFAULT_SOS_ITERS,
              trigger: dict | None = None, compact_every: int = 20) -> StreamingQuery:
    """Republish schedule-adjusted ratings of everything consumed so far after every batch."""
    def republish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = _add_totals(batch, f"{out_dir}/pairs", batch_id, compact_every, ("opponent_id",))
        base = materialize(rt.add_ratings(st.stats_of_partials(pairs), alpha))
        edges = (pairs.filter(F.col("opponent_id").isNotNull())
                 .groupBy("team_id", F.col("opponent_id").alias("opp")).agg(F.sum("_n").alias("n_games")))
        variants = rt.variants_table(spark, [(weight, rounds)])
        strengths = rt.sos_rounds(edges, base.select("team_id", "rating_shrunk"), variants)
        result = base.join(strengths.select("team_id", F.col("strength").alias("rating_sos")), "team_id")
        sinks.write_snapshot(result.select(*SOS_SCHEMA.fieldNames()), out_dir, batch_id)
    return _start(games, "append", republish, f"{out_dir}/_checkpoint", trigger)


def current_sos(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_snapshot(spark, out_dir, SOS_SCHEMA)


# ---- jobs: consume the league's games table as the feed, to completion -------------------

def _consume(spark: SparkSession, root: str, name: str, start) -> str:
    from rivalry.session import work_dir
    from rivalry.sources.tables import stream_path

    out = work_dir(spark, name)
    start(read_games_stream(spark, stream_path(root, "games")), out).awaitTermination()
    return out


def team_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-team statistics kept current from the games feed."""
    return current_team_stats(spark, _consume(spark, root, "team_stats_stream", start_team_stats))


def shrunk_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk ratings kept current from the games feed."""
    return current_shrunk_ratings(spark, _consume(spark, root, "shrunk_ratings_stream", start_team_stats))


def rankings_stream(spark: SparkSession, root: str) -> DataFrame:
    """The full ranking republished after each batch of the games feed."""
    return current_rankings(spark, _consume(spark, root, "rankings_stream", start_rankings))


def sos_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Schedule-adjusted ratings republished after each batch of the games feed."""
    return current_sos(spark, _consume(spark, root, "sos_ratings_stream", start_sos))
