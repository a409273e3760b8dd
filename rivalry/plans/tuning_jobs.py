"""Choose run settings by how well they predict a season that they were not fitted on, then run with them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import model as md
from rivalry.plans import requests as rq
from rivalry.plans.model_jobs import HOLDOUT_LAST_TRAINING_SEASON, HOLDOUT_TEST_SEASON
from rivalry.plans.runs import MODEL_TYPES, RunSettings, publish_run, run
from rivalry.session import materialize, work_dir
from rivalry.sources.tables import League

# of settings that predict equally well, the first one wins
TUNED_SETTINGS = [
    RunSettings(model_type, rating_col, alpha, sos_weight)
    for model_type, alpha, (rating_col, sos_weight) in product(
        MODEL_TYPES, (5.0, 10.0), (("rating_shrunk", 0.0), ("rating_sos", 0.3), ("rating_sos", 0.5)))
]
_REQUESTS = ("request_id long, requested_at timestamp, model_type string, rating_col string, alpha double, "
             "sos_weight double, sos_iters int")


def setting_scores(games: DataFrame, settings: list[RunSettings], last_training_season: int, test_season: int) -> DataFrame:
    """``setting`` (place in the list), its values and ``mae``, the mean absolute error over the test season's games.

    Ratings and models come from the seasons up to ``last_training_season``.  All settings are rated together, and
    games are looked up once however many there are.  ``mae`` is null without test games.
    """
    spark = games.sparkSession
    wanted = spark.createDataFrame([(i, None, s.model_type, s.rating_col, s.alpha, s.sos_weight, s.sos_iters)
                                    for i, s in enumerate(settings)], _REQUESTS)
    train = games.filter(F.col("season") <= last_training_season)
    test = games.filter((F.col("season") == test_season) & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull())
    valid, ratings = rq.rated_requests(train, wanted)
    teams, variants = rq.ratings_by_setting(ratings), valid.select("variant").distinct()
    fits = materialize(md.ridge_fit(rq.differences_by_setting(train, teams, variants), by=("variant",)))
    errors = (
        rq.differences_by_setting(test, teams, variants).join(F.broadcast(fits), "variant", "left")
        .select("variant", F.inline(F.array(
            F.struct(F.lit("baseline").alias("model_type"), F.col("rating_diff").alias("prediction")),
            F.struct(F.lit("linear").alias("model_type"), (F.col("intercept") + F.col("coef") * F.col("rating_diff")).alias("prediction")),
        )), "margin")
        .groupBy("variant", "model_type").agg(F.avg(F.abs(F.col("margin") - F.col("prediction"))).alias("mae"))
    )
    return valid.join(errors, ["variant", "model_type"], "left").select(
        F.col("request_id").alias("setting"), "model_type", "alpha", "rating_col", "sos_weight", "mae")


def tuned_run(spark: SparkSession, root: str) -> DataFrame:
    """Every matchup predicted with the settings that predicted the held-out season best; scores and outputs are published."""
    lg, out = League(spark, root), work_dir(spark, "tuned_run")
    setting_scores(lg.games(), TUNED_SETTINGS, HOLDOUT_LAST_TRAINING_SEASON, HOLDOUT_TEST_SEASON).write.parquet(f"{out}/setting_scores")
    best = spark.read.parquet(f"{out}/setting_scores").orderBy(F.round("mae", 9).asc_nulls_last(), "setting").first()
    chosen = TUNED_SETTINGS[best.setting]
    weight = chosen.sos_weight if chosen.rating_col == "rating_sos" else None
    return publish_run(spark, run(lg.games(), lg.matchups(), chosen), out).withColumns({
        "model_type": F.lit(chosen.model_type), "alpha": F.lit(chosen.alpha), "rating_col": F.lit(chosen.rating_col),
        "sos_weight": F.lit(weight).cast("double")})
