"""Jobs over uploaded contest folders: ingest reports and per-folder rate-rank-predict runs.

Per-folder runs do not loop over folders.  The folder (or file) id is a grouping
key on every aggregate, ranking and lookup, so all folders are rated, ranked
and predicted by the same few distributed jobs however many there are.  Files
whose header carries both id columns are rated by id (with the line number
standing in for the game number when a name is chosen); the others by exact
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ranking as rk
from rivalry.operators import ratings as rt
from rivalry.operators import stats as st
from rivalry.operators.team_rows import team_rows
from rivalry.session import materialize, work_dir
from rivalry.sources import uploads as up
from rivalry.sources.tables import League


FILE_RANKINGS_SCHEMA = T.StructType([
    T.StructField("Rank", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("Team", T.StringType()), T.StructField("Rating", T.DoubleType()),
    T.StructField("file_id", T.LongType()),
])
BATCH_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("GameID", T.StringType()), T.StructField("Team1", T.StringType()),
    T.StructField("Team2", T.StringType()), T.StructField("PredictedWinner", T.StringType()),
    T.StructField("PredictedMargin", T.DoubleType()), T.StructField("Team1_WinMargin", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return up.clean_lines(League(spark, root).upload_lines())


def _layouts(lines: DataFrame) -> DataFrame:
    return materialize(up.file_layouts(lines))


def upload_header_roles(spark: SparkSession, root: str) -> DataFrame:
    """Header column chosen for each canonical role of each uploaded file."""
    return up.header_roles(up.file_headers(_lines(spark, root)))


def upload_cell_values(spark: SparkSession, root: str) -> DataFrame:
    """Every role cell of every data line, missing tokens nulled and numbers coerced."""
    lines = _lines(spark, root)
    return up.cell_values(lines, _layouts(lines))


def game_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Canonical game rows of every accepted training file."""
    lines = _lines(spark, root)
    return up.game_rows(lines, _layouts(lines))


def matchup_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Canonical matchup rows of every accepted matchup file."""
    lines = _lines(spark, root)
    return up.matchup_rows(lines, _layouts(lines))


def rejected_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Files lacking a required column, with the roles missing and the headers found."""
    return up.rejected_files(up.file_layouts(_lines(spark, root)))


def batch_file_choice(spark: SparkSession, root: str) -> DataFrame:
    """The files a run would use in each folder, and why a folder cannot run."""
    return up.batch_choice(up.file_layouts(_lines(spark, root)))


def as_games(rows: DataFrame, by: str) -> DataFrame:
    """Ingested game rows in the canonical game columns, the line number as game number."""
    return rows.select(
        by, "id_mode", F.col("line_no").cast("bigint").alias("game_id"),
        "home_id", "home_team", "away_id", "away_team",
        F.col("home_score").alias("home_pts"), F.col("away_score").alias("away_pts"),
    )


def grouped_shrunk_ratings(games: DataFrame, by: str, alpha: float = rt.DEFAULT_ALPHA) -> DataFrame:
    """``by, team_id, team, games_played, rating_shrunk``: id-mode groups by id, the others by name."""
    by_id = games.filter(F.col("id_mode"))
    by_name = games.filter(~F.col("id_mode"))
    id_stats = st.team_stats(team_rows(by_id, (by,)), (by,))
    name_stats = st.team_stats_by_name(team_rows(by_name, (by,)), (by,)).withColumn(
        "team_id", F.lit(None).cast("bigint"))
    stats = id_stats.unionByName(name_stats)
    return rt.add_ratings(stats, alpha).select(by, "team_id", "team", "games_played", "rating_shrunk")


def file_rankings(upload_lines: DataFrame) -> DataFrame:
    """``file_id, Rank, team_id, Team, Rating`` for every accepted training file."""
    lines = up.clean_lines(upload_lines)
    games = as_games(up.game_rows(lines, materialize(up.file_layouts(lines))), "file_id")
    ratings = grouped_shrunk_ratings(games, "file_id")
    return rk.build_rankings(ratings, "rating_shrunk", by=("file_id",))


def batch_inputs(lines: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per runnable folder: (games, matchups, ratings) from the files that its run uses."""
    choice = up.batch_choice(layouts).filter(F.col("status") == "ok")
    train = choice.select("batch_id", F.col("train_file_id").alias("file_id"))
    derby = choice.select("batch_id", F.col("derby_file_id").alias("file_id"))
    # only the files that a run uses are parsed
    games = as_games(up.game_rows(lines, layouts.join(train, ["batch_id", "file_id"], "left_semi")), "batch_id")
    matchups = up.matchup_rows(lines, layouts.join(derby, ["batch_id", "file_id"], "left_semi"))
    return games, matchups, materialize(grouped_shrunk_ratings(games, "batch_id"))


def batch_predictions(lines: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per runnable folder: (rankings, predictions), each with ``batch_id`` first."""
    _, matchups, ratings = batch_inputs(lines, layouts)
    rankings = rk.build_rankings(ratings, "rating_shrunk", by=("batch_id",))
    predictions = pr.predict_baseline(matchups, ratings, "rating_shrunk", by=("batch_id",))
    return rankings, predictions


def batch_linear_predictions(games: DataFrame, matchups: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per runnable folder: (fits, predictions) of the ridge margin model on shrunk ratings.

    A folder's games are looked up by the key that rates its teams.  Its matchups are looked up by id if both files
    have ids, else by exact name, where the highest team id wins.  Without scored games nothing is predicted.
    """
    by = ("batch_id",)
    training = md.training_set(games.filter("id_mode"), ratings, by=by).unionByName(
        md.training_set(games.filter("not id_mode"), ratings, by=by, key="team"))
    fits = materialize(md.ridge_fit(training, by=by))
    rated_by_id = ratings.groupBy("batch_id").agg(F.max(F.col("team_id").isNotNull()).alias("rated_by_id"))
    sides = matchups.join(rated_by_id, "batch_id", "left").withColumn("ids", F.col("id_mode") & F.coalesce("rated_by_id", F.lit(False)))
    names = pr.ratings_by_team_name(ratings, "rating_shrunk", by=by).select(
        *by, F.col("_name").alias("team"), F.col("_rating").alias("rating_shrunk"))
    features = pr.id_features(sides.filter("ids"), ratings, by=by).unionByName(
        pr.id_features(sides.filter("not ids"), names, by=by, key="team"))
    margin = F.col("intercept") + F.col("coef") * F.col("rating_diff")
    return fits, features.join(fits, "batch_id", "left").select("batch_id", *pr.margin_outcome(margin))


def upload_batch_linear_run(spark: SparkSession, root: str) -> DataFrame:
    """The ridge-model run for every runnable folder; rankings, predictions, fits and rejected files are written."""
    out, lines = work_dir(spark, "upload_batch_linear_run"), _lines(spark, root)
    layouts = _layouts(lines)
    games, matchups, ratings = batch_inputs(lines, layouts)
    fits, predictions = batch_linear_predictions(materialize(games), matchups, ratings)
    up.rejected_files(layouts).write.parquet(f"{out}/rejected_files")
    fits.write.parquet(f"{out}/fits")
    rk.build_rankings(ratings, "rating_shrunk", by=("batch_id",)).hint("rebalance", "batch_id") \
        .write.partitionBy("batch_id").parquet(f"{out}/rankings")
    predictions.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(f"{out}/predictions")
    return spark.read.schema(BATCH_PREDICTIONS_SCHEMA).parquet(f"{out}/predictions").select("batch_id", *pr.PREDICTION_COLUMNS)


def upload_file_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Teams of every accepted training file ranked by shrunk rating; one rankings table per file."""
    path = f"{work_dir(spark, 'upload_file_rankings')}/rankings"
    # rebalance: one file set per folder without one task per folder (AQE splits a large one)
    file_rankings(League(spark, root).upload_lines()).hint("rebalance", "file_id") \
        .write.partitionBy("file_id").parquet(path)
    return spark.read.schema(FILE_RANKINGS_SCHEMA).parquet(path).select(
        "file_id", "Rank", "team_id", "Team", "Rating")


def upload_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The default run for every runnable folder; rankings, predictions and rejected files are written."""
    out = work_dir(spark, "upload_batch_run")
    lines = _lines(spark, root)
    layouts = _layouts(lines)
    rankings, predictions = batch_predictions(lines, layouts)
    up.rejected_files(layouts).write.parquet(f"{out}/rejected_files")
    rankings.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(f"{out}/rankings")
    predictions.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(f"{out}/predictions")
    return spark.read.schema(BATCH_PREDICTIONS_SCHEMA).parquet(f"{out}/predictions").select(
        "batch_id", "GameID", "Team1", "Team2", "PredictedWinner", "PredictedMargin", "Team1_WinMargin")


def upload_batch_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The rankings table that each runnable folder publishes."""
    path = f"{work_dir(spark, 'upload_batch_rankings')}/rankings"
    lines = _lines(spark, root)
    rankings, _ = batch_predictions(lines, _layouts(lines))
    rankings.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(path)
    schema = "Rank long, team_id long, Team string, Rating double, batch_id long"
    return spark.read.schema(schema).parquet(path).select("batch_id", "Rank", "team_id", "Team", "Rating")
