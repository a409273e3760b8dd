"""Jobs on recent form and head-to-head results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import form as fm
from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ranking as rk
from rivalry.plans import league, runs
from rivalry.session import materialize, work_dir
from rivalry.sources.tables import League

FEATURES = ["rating_diff", "form_diff", "h2h_margin"]


def pregame_features(spark: SparkSession, root: str) -> DataFrame:
    """For every game, both teams' recent form and their head-to-head margin before it began."""
    games = League(spark, root).games()
    asked = games.select("game_id", "home_id", "away_id", "played_at")
    return fm.form_features(asked, games).select("game_id", "home_id", "away_id", "home_form", "away_form", "h2h_margin")


def form_run(games: DataFrame, matchups: DataFrame) -> runs.RunOutputs:
    """Rate, rank and predict by a ridge model on rating difference, difference in form, and head-to-head margin."""
    ratings = materialize(league.shrunk_ratings(games))
    form = ("home_form", "away_form", "h2h_margin")
    form_diff = F.col("home_form") - F.col("away_form")
    asked = (pr.id_features(matchups, ratings).withColumnsRenamed({"team1_id": "home_id", "team2_id": "away_id"})
             .withColumn("played_at", F.lit(fm.AFTER_ALL_GAMES).cast("timestamp"))
             .select("match_id", "team1", "team2", "home_id", "away_id", "played_at", "rating_diff", F.lit(True).alias("is_matchup")))
    played = games.select("game_id", "home_id", "away_id", "home_pts", "away_pts", "played_at", F.lit(False).alias("is_matchup"))
    # games and matchups are looked up together, so the results are put in order once
    known = materialize(fm.form_features(played.unionByName(asked, allowMissingColumns=True), games)).withColumn("form_diff", form_diff)
    training = md.training_set(known.filter("not is_matchup"), ratings, keep=(*form, "form_diff"))
    fit = md.ridge_fit_several(training, FEATURES)
    features = known.filter("is_matchup")
    model = fit.select("intercept", *[F.col("terms")[name].alias(f"_{name}") for name in FEATURES])
    margin = F.col("intercept")
    for name in FEATURES:
        margin = margin + F.col(f"_{name}") * F.col(name)
    predictions = features.crossJoin(F.broadcast(model)).select(*pr.margin_outcome(margin))  # the model is one row
    rankings = rk.build_rankings(ratings)
    return runs.RunOutputs(ratings, rankings, predictions, runs.summary_row(games, matchups, rankings),
                           fit.withColumn("rating_col", F.lit("rating_shrunk")), runs.RunSettings("form"))


def form_model_run(spark: SparkSession, root: str) -> DataFrame:
    """A published run whose model also uses recent form and head-to-head results."""
    lg = League(spark, root)
    return runs.publish_run(spark, form_run(lg.games(), lg.matchups()), work_dir(spark, "form_model_run"))
