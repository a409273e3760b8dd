"""Jobs on Elo ratings: the rating history, and a run that ranks and predicts by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ranking as rk
from rivalry.operators import stats as st
from rivalry.operators.elo import FIRST_RATING, EloHistory, played_month
from rivalry.operators.team_rows import team_rows
from rivalry.plans import runs
from rivalry.session import materialize, work_dir
from rivalry.sources.tables import League


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The Elo rating of every team after each month in which it had results."""
    history = EloHistory(League(spark, root).games(), work_dir(spark, "elo_ratings")).after_months()
    return history.filter("n_games is not null").select("team_id", "month", "n_games", "rating")


def training_set(games: DataFrame, history: EloHistory) -> DataFrame:
    """``rating_diff`` as it stood before the month of each game, next to its margin."""
    before = dict(zip(history.months[1:], history.months))
    known = F.lit(None).cast("date")
    for month, earlier in before.items():
        known = F.when(F.col("month") == F.lit(month), F.lit(earlier)).otherwise(known)
    ratings = history.after_months()

    def of(side: str) -> DataFrame:
        return ratings.select(F.col("month").alias("_before"), F.col("team_id").alias(f"{side}_id"), F.col("rating").alias(f"_{side}"))

    rated = (games.withColumn("month", played_month(games)).withColumn("_before", known)
             .join(of("home"), ["_before", "home_id"], "left").join(of("away"), ["_before", "away_id"], "left"))
    home, away = (F.coalesce(c, F.lit(FIRST_RATING)) for c in ("_home", "_away"))
    both = F.col("home_id").isNotNull() & F.col("away_id").isNotNull()
    return rated.select(F.when(both, home - away).otherwise(0.0).alias("rating_diff"), (F.col("home_pts") - F.col("away_pts")).alias("margin"))


def elo_outputs(games: DataFrame, matchups: DataFrame, folder: str) -> runs.RunOutputs:
    """Rankings by the latest Elo rating, and predictions by a ridge model on rating differences."""
    history = EloHistory(games, f"{folder}/elo")
    names = st.teams_by_id(team_rows(games))
    ratings = materialize(history.latest.join(names, "team_id").withColumnRenamed("rating", "elo"))
    fit = md.ridge_fit(training_set(games, history)).withColumn("rating_col", F.lit("elo"))
    margin = F.col("intercept") + F.col("coef") * F.col("rating_diff")
    predictions = (pr.id_features(matchups, ratings, "elo").crossJoin(F.broadcast(fit.select("coef", "intercept")))  # one row
                   .select(*pr.margin_outcome(margin)))
    rankings = rk.build_rankings(ratings, "elo")
    return runs.RunOutputs(ratings, rankings, predictions, runs.summary_row(games, matchups, rankings), fit, runs.RunSettings("linear", "elo"))


def elo_run(spark: SparkSession, root: str) -> DataFrame:
    """A published run on Elo ratings."""
    lg, folder = League(spark, root), work_dir(spark, "elo_run")
    return runs.publish_run(spark, elo_outputs(lg.games(), lg.matchups(), folder), f"{folder}/published")
