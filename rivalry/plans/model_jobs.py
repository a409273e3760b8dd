"""Jobs that fit the margin model and predict matchups.

Ratings come from the same games the model is fitted on (in-sample), except in
``holdout_backtest``, which fits on earlier seasons and scores a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import stats as st
from rivalry.operators.team_rows import team_rows
from rivalry.plans import league
from rivalry.plans.rating_jobs import (
    SEASON_SHRUNK_SQL,
    SHRUNK_BY_NAME_SQL,
    SHRUNK_RATINGS_SQL,
    SOS_RATINGS_SQL,
    orders_league_games,
)
from rivalry.session import materialize
from rivalry.sources.orders_league import ORDERS_LEAGUE_GAMES_SQL
from rivalry.sources.tables import League

HOLDOUT_LAST_TRAINING_SEASON = 2025
HOLDOUT_TEST_SEASON = 2026


def _fit(games: DataFrame, rating_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    ratings = materialize(league.ratings_for(games, rating_col, by=by))
    return md.ridge_fit(md.training_set(games, ratings, rating_col, by), by=by)


def _fits(spark: SparkSession, root: str) -> DataFrame:
    games = League(spark, root).games()
    ratings = materialize(league.full_ratings(games))
    fits = [
        md.ridge_fit(md.training_set(games, ratings, col)).withColumn("rating_col", F.lit(col))
        for col in ("rating_shrunk", "rating_sos")
    ]
    return fits[0].unionByName(fits[1])


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Each game's shrunk-rating difference next to its home-minus-away margin."""
    games = League(spark, root).games()
    return md.training_set(games, materialize(league.shrunk_ratings(games)))


def ridge_fit(spark: SparkSession, root: str) -> DataFrame:
    """Ridge margin model on shrunk-rating differences."""
    fit = _fit(League(spark, root).games(), "rating_shrunk")
    return fit.select(F.lit("rating_shrunk").alias("rating_col"), "n", "coef", "intercept")


def ridge_fit_sos(spark: SparkSession, root: str) -> DataFrame:
    """Ridge margin model on schedule-adjusted rating differences."""
    fit = _fit(League(spark, root).games(), "rating_sos")
    return fit.select(F.lit("rating_sos").alias("rating_col"), "n", "coef", "intercept")


def ridge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """In-sample RMSE and R squared of both ridge models."""
    return _fits(spark, root).select("rating_col", "n", "rmse", "r2")


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Both ridge models as one row per term."""
    return md.coefficient_table(_fits(spark, root))


def ridge_fit_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The shrunk-rating ridge model fitted within each season."""
    return _fit(League(spark, root).games(), "rating_shrunk", by=("season",)).select(
        "season", "n", "coef", "intercept", "rmse", "r2")


def orders_league_ridge(spark: SparkSession, root: str) -> DataFrame:
    """The shrunk-rating ridge model on the stand-in league from the order book."""
    return _fit(orders_league_games(spark, root), "rating_shrunk").select("n", "coef", "intercept", "rmse", "r2")


def holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error and winner accuracy of both predictors on a season not used for fitting."""
    games = League(spark, root).games()
    train = games.filter(F.col("season") <= HOLDOUT_LAST_TRAINING_SEASON)
    ratings = materialize(league.shrunk_ratings(train).select("team_id", "games_played", "rating_shrunk"))
    fit = md.ridge_fit(md.training_set(train, ratings))
    test = games.filter((F.col("season") == HOLDOUT_TEST_SEASON)
                        & F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull())
    scored = md.training_set(test, ratings).crossJoin(F.broadcast(fit.select("coef", "intercept")))
    preds = scored.select("margin", F.inline(F.array(
        F.struct(F.lit("baseline").alias("model"), F.col("rating_diff").alias("prediction")),
        F.struct(F.lit("linear").alias("model"),
                 (F.col("intercept") + F.col("coef") * F.col("rating_diff")).alias("prediction")),
    )))
    decided = F.col("margin") != 0
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("margin") - F.col("prediction"))).alias("mae"),
        F.count_if(decided).alias("n_decided"),
        F.try_divide(F.count_if(decided & ((F.col("prediction") >= 0) == (F.col("margin") > 0))),
                     F.count_if(decided)).alias("winner_accuracy"),
    )


def matchup_rating_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each matchup side's shrunk rating found by trimmed exact name, 0.0 when unknown."""
    lg = League(spark, root)
    looked = pr.name_lookup(lg.matchups(), league.shrunk_ratings(lg.games()))
    return looked.select("match_id", "team1_rating", "team2_rating")


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """Each matchup's rating difference by team id, 0.0 when a side is unknown."""
    lg = League(spark, root)
    feats = pr.id_features(lg.matchups(), league.shrunk_ratings(lg.games()))
    return feats.select("match_id", "team1_id", "team2_id", "rating_diff")


def predict_baseline_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """Winner and margin from the difference of shrunk ratings."""
    lg = League(spark, root)
    return pr.predict_baseline(lg.matchups(), league.shrunk_ratings(lg.games()), "rating_shrunk")


def predict_baseline_sos(spark: SparkSession, root: str) -> DataFrame:
    """Winner and margin from the difference of schedule-adjusted ratings."""
    lg = League(spark, root)
    return pr.predict_baseline(lg.matchups(), league.full_ratings(lg.games()), "rating_sos")


def predict_baseline_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Winner and margin from shrunk ratings keyed by exact name, as for games files without ids."""
    lg = League(spark, root)
    ratings = league.shrunk_ratings(lg.games(), key="team").withColumn("team_id", F.lit(None).cast("bigint"))
    return pr.predict_baseline(lg.matchups(), ratings, "rating_shrunk")


def _predict_linear(spark: SparkSession, root: str, rating_col: str) -> DataFrame:
    lg = League(spark, root)
    games = lg.games()
    ratings = materialize(league.ratings_for(games, rating_col))
    fit = md.ridge_fit(md.training_set(games, ratings, rating_col))
    return pr.predict_linear(lg.matchups(), ratings, fit, rating_col)


def predict_linear_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """Winner and margin from the ridge model on shrunk-rating differences."""
    return _predict_linear(spark, root, "rating_shrunk")


def predict_linear_sos(spark: SparkSession, root: str) -> DataFrame:
    """Winner and margin from the ridge model on schedule-adjusted rating differences."""
    return _predict_linear(spark, root, "rating_sos")


def unrated_matchup_sides(spark: SparkSession, root: str) -> DataFrame:
    """Matchup sides that the name lookup or the id lookup cannot rate."""
    lg = League(spark, root)
    return pr.unrated_sides(lg.matchups(), st.teams_by_id(team_rows(lg.games())))


# ---- DuckDB oracles (views: games, matchups) ----------------------------------------

TRAINING_SET_SQL = md.TRAINING_FROM_RATINGS_SQL.format(
    ratings=f"SELECT team_id, rating_shrunk AS rating FROM ({SHRUNK_RATINGS_SQL})")
RIDGE_FIT_SQL = ("SELECT 'rating_shrunk' AS rating_col, n, coef, intercept FROM ("
                 + md.RIDGE_FROM_TRAINING_SQL.format(training=TRAINING_SET_SQL) + ")")
_SOS_TRAINING_SQL = md.TRAINING_FROM_RATINGS_SQL.format(
    ratings=f"SELECT team_id, rating_sos AS rating FROM ({SOS_RATINGS_SQL})")
RIDGE_FIT_SOS_SQL = ("SELECT 'rating_sos' AS rating_col, n, coef, intercept FROM ("
                     + md.RIDGE_FROM_TRAINING_SQL.format(training=_SOS_TRAINING_SQL) + ")")
RIDGE_METRICS_SQL = (
    "SELECT 'rating_shrunk' AS rating_col, n, rmse, r2 FROM ("
    + md.RIDGE_FROM_TRAINING_SQL.format(training=TRAINING_SET_SQL) + ") UNION ALL "
    "SELECT 'rating_sos', n, rmse, r2 FROM (" + md.RIDGE_FROM_TRAINING_SQL.format(training=_SOS_TRAINING_SQL) + ")"
)



def _trim_sql(col: str) -> str:
    """DuckDB: strip leading and trailing Unicode white space."""
    return f"regexp_replace({col}, '^[{st.WS_CLASS_SQL}]+|[{st.WS_CLASS_SQL}]+$', '', 'g')"


def _baseline_sql(ratings_sql: str, rating: str) -> str:
    t1, t2 = _trim_sql("m.team1"), _trim_sql("m.team2")
    return f"""
WITH n AS (SELECT team AS name, arg_max({rating}, team_id) AS r FROM ({ratings_sql}) WHERE team IS NOT NULL GROUP BY team),
x AS (SELECT m.match_id, m.team1, m.team2, coalesce(a.r, 0.0) - coalesce(b.r, 0.0) AS d
      FROM matchups m LEFT JOIN n a ON a.name = {t1} LEFT JOIN n b ON b.name = {t2}),
y AS (SELECT *, CASE WHEN d >= 0 THEN team1 ELSE team2 END AS w, round_even(abs(d) * 100, 0) / 100 AS pm FROM x)
SELECT match_id AS GameID, team1 AS Team1, team2 AS Team2, w AS PredictedWinner, pm AS PredictedMargin,
       CASE WHEN w = team1 THEN pm ELSE -pm END + 0.0 AS Team1_WinMargin FROM y
"""


MATCHUP_RATING_LOOKUP_SQL = f"""
WITH n AS (SELECT team AS name, arg_max(rating_shrunk, team_id) AS r FROM ({SHRUNK_RATINGS_SQL}) WHERE team IS NOT NULL GROUP BY team)
SELECT m.match_id, coalesce(a.r, 0.0) AS team1_rating, coalesce(b.r, 0.0) AS team2_rating
FROM matchups m LEFT JOIN n a ON a.name = {_trim_sql("m.team1")} LEFT JOIN n b ON b.name = {_trim_sql("m.team2")}
"""

MATCHUP_FEATURES_SQL = f"""
WITH r AS (SELECT team_id, rating_shrunk FROM ({SHRUNK_RATINGS_SQL}))
SELECT m.match_id, m.team1_id, m.team2_id, coalesce(a.rating_shrunk - b.rating_shrunk, 0.0) AS rating_diff
FROM matchups m LEFT JOIN r a ON a.team_id = m.team1_id LEFT JOIN r b ON b.team_id = m.team2_id
"""

PREDICT_BASELINE_SHRUNK_SQL = _baseline_sql(SHRUNK_RATINGS_SQL, "rating_shrunk")
PREDICT_BASELINE_SOS_SQL = _baseline_sql(SOS_RATINGS_SQL, "rating_sos")


def _linear_sql(ratings_sql: str, rating: str, training_sql: str) -> str:
    return f"""
WITH r AS (SELECT team_id, {rating} AS rating FROM ({ratings_sql})),
f AS ({md.RIDGE_FROM_TRAINING_SQL.format(training=training_sql)}),
x AS (SELECT m.match_id, m.team1, m.team2,
             (SELECT intercept FROM f) + (SELECT coef FROM f) * coalesce(a.rating - b.rating, 0.0) AS d
      FROM matchups m LEFT JOIN r a ON a.team_id = m.team1_id LEFT JOIN r b ON b.team_id = m.team2_id),
y AS (SELECT *, CASE WHEN d >= 0 THEN team1 ELSE team2 END AS w, round_even(abs(d) * 100, 0) / 100 AS pm FROM x)
SELECT match_id AS GameID, team1 AS Team1, team2 AS Team2, w AS PredictedWinner, pm AS PredictedMargin,
       CASE WHEN w = team1 THEN pm ELSE -pm END + 0.0 AS Team1_WinMargin FROM y
"""


PREDICT_LINEAR_SHRUNK_SQL = _linear_sql(SHRUNK_RATINGS_SQL, "rating_shrunk", TRAINING_SET_SQL)
PREDICT_LINEAR_SOS_SQL = _linear_sql(SOS_RATINGS_SQL, "rating_sos", _SOS_TRAINING_SQL)

RIDGE_COEFFICIENTS_SQL = f"""
WITH f AS ({RIDGE_FIT_SQL} UNION ALL {RIDGE_FIT_SOS_SQL})
SELECT rating_col, 'rating_diff' AS term, coef AS value FROM f
UNION ALL SELECT rating_col, 'intercept', intercept FROM f
"""

UNRATED_MATCHUP_SIDES_SQL = f"""
WITH t AS ({st.TEAMS_BY_ID_SQL}),
s AS (SELECT match_id, 1 AS side, team1_id AS team_id, team1 AS team FROM matchups
      UNION ALL SELECT match_id, 2, team2_id, team2 FROM matchups),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM t WHERE t.team = {_trim_sql("s.team")}) AS name_found,
             EXISTS (SELECT 1 FROM t WHERE t.team_id = s.team_id) AS id_found FROM s)
SELECT match_id, side, team_id, team, name_found, id_found FROM f WHERE NOT name_found OR NOT id_found
"""

ORDERS_LEAGUE_RIDGE_SQL = (
    f"WITH games AS ({ORDERS_LEAGUE_GAMES_SQL}) SELECT n, coef, intercept, rmse, r2 FROM ("
    + md.RIDGE_FROM_TRAINING_SQL.format(training=TRAINING_SET_SQL) + ")"
)

PREDICT_BASELINE_BY_NAME_SQL = _baseline_sql(
    f"SELECT team, 0::BIGINT AS team_id, rating_shrunk FROM ({SHRUNK_BY_NAME_SQL})", "rating_shrunk")


def _seasons_sql(sql: str, condition: str) -> str:
    """Run ``sql`` over the games rows that satisfy ``condition`` (a CTE shadows the games view)."""
    return f"SELECT * FROM (WITH games AS (SELECT * FROM games WHERE {condition}) SELECT * FROM ({sql}))"


_TRAIN_SEASONS = f"season <= {HOLDOUT_LAST_TRAINING_SEASON}"
HOLDOUT_BACKTEST_SQL = f"""
WITH r AS ({_seasons_sql(SHRUNK_RATINGS_SQL, _TRAIN_SEASONS)}),
f AS ({_seasons_sql(md.RIDGE_FROM_TRAINING_SQL.format(training=TRAINING_SET_SQL), _TRAIN_SEASONS)}),
t AS (SELECT g.home_pts - g.away_pts AS margin, coalesce(h.rating_shrunk - a.rating_shrunk, 0.0) AS x
      FROM games g LEFT JOIN r h ON h.team_id = g.home_id LEFT JOIN r a ON a.team_id = g.away_id
      WHERE g.season = {HOLDOUT_TEST_SEASON} AND g.home_pts IS NOT NULL AND g.away_pts IS NOT NULL),
p AS (SELECT margin, 'baseline' AS model, x AS pred FROM t
      UNION ALL SELECT margin, 'linear', (SELECT intercept FROM f) + (SELECT coef FROM f) * x FROM t)
SELECT model, count(*) AS n_test, avg(abs(margin - pred)) AS mae,
       count(*) FILTER (WHERE margin <> 0) AS n_decided,
       (count(*) FILTER (WHERE margin <> 0 AND (pred >= 0) = (margin > 0)))::DOUBLE
         / nullif(count(*) FILTER (WHERE margin <> 0), 0) AS winner_accuracy
FROM p GROUP BY model
"""

RIDGE_FIT_BY_SEASON_SQL = f"""
WITH r AS ({SEASON_SHRUNK_SQL}),
t AS (SELECT g.season, coalesce(h.rating_shrunk - a.rating_shrunk, 0.0) AS x, g.home_pts - g.away_pts AS y
      FROM games g LEFT JOIN r h ON h.season = g.season AND h.team_id = g.home_id
                   LEFT JOIN r a ON a.season = g.season AND a.team_id = g.away_id),
f AS (SELECT season, count(y) AS n, regr_sxy(y, x) / (regr_sxx(y, x) + 1.0) AS coef,
             regr_avgy(y, x) AS my, regr_avgx(y, x) AS mx, regr_syy(y, x) AS syy
      FROM t WHERE y IS NOT NULL GROUP BY season),
e AS (SELECT f.season, sum(pow(t.y - (f.my - f.coef * f.mx) - f.coef * t.x, 2)) AS sse
      FROM f JOIN t ON t.season = f.season AND t.y IS NOT NULL GROUP BY f.season)
SELECT f.season, f.n, f.coef, f.my - f.coef * f.mx AS intercept, sqrt(e.sse / f.n) AS rmse,
       CASE WHEN f.syy = 0 THEN 1.0 ELSE 1 - e.sse / f.syy END AS r2
FROM f JOIN e ON e.season = f.season
"""
