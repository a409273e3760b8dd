"""Weekly totals and scored predictions, kept current while results arrive.

Both jobs decide by a row's own times whether it comes too late, never by how the
stream was cut into batches, so the outcome is the same after stops and restarts.
Watermarks only bound the state: they forget what no later row can still change.

* ``weekly totals``: repeated rows are dropped inside the stream; each batch writes its
  share of every week's totals, and rows that come after their week was closed go to a
  table of their own.
* ``scores``: the earliest result of each game is the state; what changed is written
  after each batch, and the earliest of what was written counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivalry.functions.numbers import finite_or_null
from rivalry.operators import model as md
from rivalry.plans import league
from rivalry.plans.model_jobs import HOLDOUT_LAST_TRAINING_SEASON, HOLDOUT_TEST_SEASON
from rivalry.session import materialize, work_dir
from rivalry.sources.tables import GAMES_SCHEMA, League, stream_path, without_odd_scores
from rivalry.streaming import sinks
from rivalry.streaming.league_streams import read_delivered_games, read_games_stream

DAYS_OPEN = 30
WEEK_SHARES = T.StructType([
    T.StructField("week", T.DateType()), T.StructField("n_games", T.LongType()), T.StructField("points", T.DoubleType()),
    T.StructField("n_late", T.LongType()), T.StructField("late_points", T.DoubleType()),
])
FIXTURE = ["game_id", "played_at", "home_id", "away_id"]
FIRST_RESULTS = T.StructType([
    *[f for f in GAMES_SCHEMA.fields if f.name in FIXTURE],
    T.StructField("first", T.StructType([f for name in ("recorded_at", "home_pts", "away_pts") for f in GAMES_SCHEMA.fields if f.name == name])),
])


def _start(df: DataFrame, mode: str, write, out_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---- weekly totals ---------------------------------------------------------------------

def _with_week(games: DataFrame) -> DataFrame:
    """Add the week's Monday and whether the row was recorded after its week was closed."""
    monday = F.date_trunc("week", "played_at")
    closed = monday + F.make_dt_interval(days=F.lit(7 + DAYS_OPEN))
    return games.withColumns({"week": monday.cast("date"), "late": F.col("recorded_at") >= closed})


def week_shares(games: DataFrame) -> DataFrame:
    """Games and points per week, rows in time and late rows apart."""
    points = F.coalesce("home_pts", F.lit(0.0)) + F.coalesce("away_pts", F.lit(0.0))
    late = F.col("late")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, points)), F.lit(0.0))

    return _with_week(without_odd_scores(games)).groupBy("week").agg(
        F.count_if(~late).alias("n_games"), total(~late).alias("points"), F.count_if(late).alias("n_late"), total(late).alias("late_points"))


def start_weekly_totals(games: DataFrame, out_dir: str, trigger: dict | None = None, out_of_order: str = "7 days") -> StreamingQuery:
    """Keep weekly totals of a stream of games as delivered; returns the running query.

    Rows that are equal in every column count once.  ``out_of_order`` says how much earlier than the
    newest row a row may have been recorded; older ones count as repeats.
    """
    distinct = games.withWatermark("recorded_at", out_of_order).dropDuplicates(GAMES_SCHEMA.fieldNames())

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)
        sinks.write_batch(_with_week(rows).filter("late").drop("late"), f"{out_dir}/late_rows", batch_id)
        sinks.write_batch(week_shares(rows), f"{out_dir}/shares", batch_id)
    return _start(distinct, "append", write, out_dir, trigger)


def weekly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``week, n_games, points, n_late, late_points`` of everything consumed so far."""
    shares = sinks.read_or_empty(spark, f"{out_dir}/shares", sinks.with_batch(WEEK_SHARES))
    return shares.groupBy("week").agg(*[F.sum(c).alias(c) for c in WEEK_SHARES.fieldNames()[1:]])


def weekly_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Weekly league totals kept current from the games feed."""
    out = work_dir(spark, "weekly_totals_stream")
    start_weekly_totals(read_delivered_games(spark, stream_path(root, "games")), out).awaitTermination()
    return weekly_totals(spark, out)


# ---- scored predictions ----------------------------------------------------------------

def start_scoring(results: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first result of every game, recorded at most ``DAYS_OPEN`` days after its start.

    Results are recorded after their games began; so once games are played a day later than that
    limit, nothing more can come for a game, and its state is dropped.
    """
    in_time = F.col("recorded_at") <= F.col("played_at") + F.make_dt_interval(days=F.lit(DAYS_OPEN))
    scored = finite_or_null(F.col("home_pts")).isNotNull() & finite_or_null(F.col("away_pts")).isNotNull()
    first = F.min(F.struct("recorded_at", "home_pts", "away_pts")).alias("first")
    state = results.withWatermark("played_at", f"{DAYS_OPEN + 1} days").filter(scored & in_time).groupBy(*FIXTURE).agg(first)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out_dir}/first_results", batch_id)
    return _start(state, "update", write, out_dir, trigger)


def scored_predictions(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Every prediction (a fixture and its ``predicted_margin``) with its score, or ``unanswered`` without a result."""
    kept = sinks.read_or_empty(predictions.sparkSession, f"{out_dir}/first_results", sinks.with_batch(FIRST_RESULTS))
    first = kept.groupBy(*[F.col(c).alias(f"_{c}") for c in FIXTURE]).agg(F.min("first").alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIXTURE]
    margin = F.col("first.home_pts") - F.col("first.away_pts")
    return predictions.join(first, same, "left").select(
        *FIXTURE, "predicted_margin", F.when(F.col("first").isNull(), "unanswered").otherwise("scored").alias("status"),
        margin.alias("actual_margin"), F.abs(margin - F.col("predicted_margin")).alias("error"))


def season_predictions(games: DataFrame) -> DataFrame:
    """Each fixture of the test season with the rating difference known before that season."""
    ratings = materialize(league.shrunk_ratings(games.filter(F.col("season") <= HOLDOUT_LAST_TRAINING_SEASON)))
    fixtures = games.filter(F.col("season") == HOLDOUT_TEST_SEASON).select(*FIXTURE).distinct()
    unplayed = fixtures.withColumns({c: F.lit(None).cast("double") for c in ("home_pts", "away_pts")})
    return md.training_set(unplayed, ratings, keep=("played_at",)).select(*FIXTURE, F.col("rating_diff").alias("predicted_margin"))


def prediction_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the predictions of a season once each, as its results arrive."""
    out = work_dir(spark, "prediction_scoring_stream")
    predictions = materialize(season_predictions(League(spark, root).games()))
    results = read_games_stream(spark, stream_path(root, "games")).filter(F.col("season") == HOLDOUT_TEST_SEASON)
    start_scoring(results, out).awaitTermination()
    return scored_predictions(predictions, out)


WEEKLY_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT * FROM games),
w AS (SELECT CAST(date_trunc('week', played_at) AS DATE) AS week,
             recorded_at >= date_trunc('week', played_at) + INTERVAL 37 DAY AS late, coalesce(home_pts, 0) + coalesce(away_pts, 0) AS points FROM g)
SELECT week, count(*) FILTER (WHERE NOT late) AS n_games, coalesce(sum(points) FILTER (WHERE NOT late), 0.0) AS points,
       count(*) FILTER (WHERE late) AS n_late, coalesce(sum(points) FILTER (WHERE late), 0.0) AS late_points
FROM w GROUP BY week
"""
