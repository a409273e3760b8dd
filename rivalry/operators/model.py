"""The margin model: one-feature ridge regression of game margin on rating difference.

The model minimises ``sum((y - intercept - coef * x)^2) + penalty * coef^2``
with the intercept unpenalised.  Its closed form needs only the centred sums
``Sxx, Sxy, Syy`` and the means, which Spark's ``regr_*`` aggregates compute in
one partial-then-final aggregate over any number of games:

    coef = Sxy / (Sxx + penalty),   intercept = mean(y) - coef * mean(x)

The in-sample SSE follows from the same sums,
``SSE = Syy - 2 coef Sxy + coef^2 Sxx`` (clamped at 0), so fit and metrics need
a single pass.  Rows with a null target are skipped; ``n`` reports how many
were used.  The intercept is learned from home-minus-away margins and so acts
as a home edge; it is still added for team 1 in neutral-site matchups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.operators import skew

RIDGE_PENALTY = 1.0


def rated_games(games: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                by: tuple[str, ...] = (), key: str = "team_id", hot_rows: int = 100_000, keep: tuple[str, ...] = ()) -> DataFrame:
    """Games with ``home_rating`` and ``away_rating``, null for unknown sides; ``rating_col`` may have any type.

    Other columns of the games are dropped unless listed in ``keep``.

    With ``key='team'`` sides are matched by exact name instead of id.  When the
    ratings carry ``games_played``, teams with a large share of the games are salted
    in both lookups, within groups too.
    """
    home_key, away_key = ("home_id", "away_id") if key == "team_id" else ("home_team", "away_team")
    hot, team = None, skew.grouped_key(by, key).alias("_k")
    if "games_played" in ratings.columns:
        hot = skew.hot_keys_from_counts(ratings.select(team, "games_played"), "_k", "games_played", min_rows=hot_rows)
    r = ratings.select(team, F.col(rating_col).alias("_r"))
    facts = games.select(*by, *dict.fromkeys(["game_id", "home_id", "away_id", home_key, away_key, "home_pts", "away_pts", *keep]))
    for side, side_key in (("home", home_key), ("away", away_key)):
        facts = skew.salted_lookup(facts.withColumn("_side", skew.grouped_key(by, side_key)), r.withColumnRenamed("_r", f"{side}_rating"),
                                   "_side", "_k", hot, "game_id").drop("_side")
    return facts


def training_set(games: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                 by: tuple[str, ...] = (), key: str = "team_id", hot_rows: int = 100_000, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per game: ``*by, game_id, home_id, away_id, rating_diff, margin, *keep``.

    ``rating_diff`` is the home minus away rating when both sides are known and
    rated, else 0.0; ``margin`` is home minus away points, null if a score is
    missing.
    """
    return rated_games(games, ratings, rating_col, by, key, hot_rows, keep).select(
        *by, "game_id", "home_id", "away_id",
        F.coalesce(F.col("home_rating") - F.col("away_rating"), F.lit(0.0)).alias("rating_diff"),
        (F.col("home_pts") - F.col("away_pts")).alias("margin"), *keep,
    )


def ridge_fit(training: DataFrame, penalty: float = RIDGE_PENALTY, by: tuple[str, ...] = ()) -> DataFrame:
    """Fit per ``by`` group: ``*by, n, coef, intercept, rmse, r2`` (nulls when n = 0)."""
    y, x = F.col("margin"), F.col("rating_diff")
    sums = training.groupBy(*by).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_avgx(y, x).alias("_avgx"),
        F.regr_avgy(y, x).alias("_avgy"),
    )
    has_rows = F.col("n") > 0
    coef = F.when(has_rows, F.col("_sxy") / (F.col("_sxx") + F.lit(float(penalty))))
    fitted = sums.withColumn("coef", coef).withColumn(
        "intercept", F.when(has_rows, F.col("_avgy") - F.col("coef") * F.col("_avgx"))
    )
    sse = F.greatest(
        F.col("_syy") - 2.0 * F.col("coef") * F.col("_sxy") + F.col("coef") * F.col("coef") * F.col("_sxx"),
        F.lit(0.0),
    )
    return fitted.select(
        *by, F.col("n").cast("bigint").alias("n"), "coef", "intercept",
        F.when(has_rows, F.sqrt(sse / F.col("n"))).alias("rmse"),
        F.when(has_rows, F.when(F.col("_syy") == 0, F.lit(1.0)).otherwise(1.0 - sse / F.col("_syy"))).alias("r2"),
    )


def ridge_fit_several(training: DataFrame, features: list[str], penalty: float = RIDGE_PENALTY) -> DataFrame:
    """The ridge model of ``margin`` on several features: one row with ``n, intercept, terms, rmse, r2``.

    ``terms`` maps each feature to its coefficient.  One aggregate gives the centred sums of all pairs of
    columns; what is left is a linear system with a row per feature.  All are null without rows.
    """
    columns = [*features, "margin"]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = (training.filter(F.col("margin").isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means"),
                 F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("covariances")).first())
    schema = "n bigint, intercept double, terms map<string, double>, rmse double, r2 double"
    if not sums.n:
        return training.sparkSession.createDataFrame([(0, None, None, None, None)], schema)
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, sums.covariances):
        spread[i, j] = spread[j, i] = covariance * sums.n
    sxx, sxy, syy = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
    coefs = np.linalg.solve(sxx + penalty * np.eye(len(features)), sxy)
    sse = max(0.0, float(syy - 2 * coefs @ sxy + coefs @ sxx @ coefs))
    row = (sums.n, float(sums.means[-1] - coefs @ np.array(sums.means[:-1])), dict(zip(features, map(float, coefs))),
           (sse / sums.n) ** 0.5, 1 - sse / float(syy) if syy else 1.0)
    return training.sparkSession.createDataFrame([row], schema)


def coefficient_table(fits: DataFrame, key: str = "rating_col") -> DataFrame:
    """One row per model term: ``key, term, value``."""
    return fits.select(
        key, F.inline(F.array(
            F.struct(F.lit("rating_diff").alias("term"), F.col("coef").alias("value")),
            F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")),
        ))
    )


# DuckDB oracle over views games and a ratings view r(team_id, rating), the
# metrics written out from their definitions rather than the closed form.
RIDGE_FROM_TRAINING_SQL = """
WITH t AS ({training}),
f AS (
  SELECT count(margin) AS n,
         regr_sxy(margin, rating_diff) / (regr_sxx(margin, rating_diff) + 1.0) AS coef,
         regr_avgy(margin, rating_diff) AS my, regr_avgx(margin, rating_diff) AS mx,
         regr_syy(margin, rating_diff) AS syy
  FROM t WHERE margin IS NOT NULL)
SELECT n, coef, my - coef * mx AS intercept,
       sqrt((SELECT sum(pow(margin - (f.my - f.coef * f.mx) - f.coef * rating_diff, 2)) FROM t WHERE margin IS NOT NULL) / n) AS rmse,
       CASE WHEN syy = 0 THEN 1.0 ELSE 1 - (SELECT sum(pow(margin - (f.my - f.coef * f.mx) - f.coef * rating_diff, 2)) FROM t WHERE margin IS NOT NULL) / syy END AS r2
FROM f
"""

TRAINING_FROM_RATINGS_SQL = """
SELECT g.game_id, g.home_id, g.away_id,
       coalesce(h.rating - a.rating, 0.0) AS rating_diff, g.home_pts - g.away_pts AS margin
FROM games g LEFT JOIN ({ratings}) h ON h.team_id = g.home_id LEFT JOIN ({ratings}) a ON a.team_id = g.away_id
"""
