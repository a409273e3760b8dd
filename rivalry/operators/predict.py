"""Matchup predictions from ratings: by rating difference or by the ridge margin model.

The two predictors look teams up differently, on purpose:

* the baseline looks each side up by its name trimmed of white space, matched
  exactly against the stored (untrimmed) team names; when several ids share a
  name the highest id's rating is used; an unknown side rates 0.0;
* the ridge features look sides up by id; if either side is unknown the whole
  rating difference is 0.0, so such a matchup gets the intercept.

A zero margin goes to team 1; ``PredictedMargin`` is ``|m|`` rounded half-even to
2 decimals and ``Team1_WinMargin`` carries the sign, ``-0.0`` written as ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivalry.functions.numbers import round_half_even_2
from rivalry.functions.text import strip_ws
from rivalry.operators import skew

PREDICTION_COLUMNS = ["GameID", "Team1", "Team2", "PredictedWinner", "PredictedMargin", "Team1_WinMargin"]


def ratings_by_team_name(ratings: DataFrame, rating_col: str, key: str = "team_id",
                         by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, _name, _rating)``: one rating per stored name, the highest id's when ids share a name."""
    named = ratings.filter(F.col("team").isNotNull())
    if key == "team_id":
        # null ids (teams keyed by name) still take part, ranked below every real id
        order = F.coalesce(F.col("team_id"), F.lit(-(2 ** 63)).cast("bigint"))
        return named.groupBy(*by, F.col("team").alias("_name")).agg(
            F.max_by(F.col(rating_col), order).alias("_rating")
        )
    return named.select(*by, F.col("team").alias("_name"), F.col(rating_col).alias("_rating"))


def _hot_sides(matchups: DataFrame, one: Column, two: Column, hot_rows: int) -> DataFrame | None:
    """Lookup keys that many matchups share, over both sides in one pass (None when none is hot)."""
    keys = matchups.select(F.explode(F.array(one, two)).alias("_key"))
    return skew.find_hot(keys, "_key", min_rows=hot_rows)


def _lookup(df: DataFrame, names: DataFrame, side: str, by: tuple[str, ...], hot: DataFrame | None) -> DataFrame:
    probe = f"_{side}_probe"
    found = names.select(skew.grouped_key(by, "_name").alias(probe), F.col("_rating").alias(f"{side}_rating"))
    probed = df.withColumn(probe, strip_ws(F.col(side))).withColumn(probe, skew.grouped_key(by, probe))
    return skew.salted_lookup(probed, found, probe, probe, hot, "match_id").drop(probe)


def named_sides(matchups: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                key: str = "team_id", by: tuple[str, ...] = (), hot_rows: int = 100_000) -> DataFrame:
    """Matchups with ``team1_rating`` and ``team2_rating`` found by trimmed exact name, null if unknown.

    ``rating_col`` may have any type.  Names that a large share of matchups look up are salted.
    """
    names = ratings_by_team_name(ratings, rating_col, key, by)
    trimmed = matchups.withColumns({side: strip_ws(F.col(side)) for side in ("team1", "team2")})
    hot = _hot_sides(trimmed, skew.grouped_key(by, "team1"), skew.grouped_key(by, "team2"), hot_rows)
    return _lookup(_lookup(matchups, names, "team1", by, hot), names, "team2", by, hot)


def name_lookup(matchups: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                key: str = "team_id", by: tuple[str, ...] = (), hot_rows: int = 100_000) -> DataFrame:
    """Matchups with ``team1_rating`` and ``team2_rating`` found by trimmed exact name (0.0 if unknown)."""
    return named_sides(matchups, ratings, rating_col, key, by, hot_rows).withColumns(
        {side: F.coalesce(side, F.lit(0.0)) for side in ("team1_rating", "team2_rating")})


def id_sides(matchups: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                by: tuple[str, ...] = (), key: str = "team_id", hot_rows: int = 100_000) -> DataFrame:
    """Matchups with ``team1_rating`` and ``team2_rating`` found by id, null if unknown.

    With ``key='team'`` sides are looked up by their exact, untrimmed names (games
    files without ids).  ``rating_col`` may have any type.  Hot sides are salted.
    """
    one_key, two_key = ("team1_id", "team2_id") if key == "team_id" else ("team1", "team2")
    r = ratings.select(skew.grouped_key(by, key).alias("_k"), F.col(rating_col).alias("_r"))
    hot = _hot_sides(matchups, skew.grouped_key(by, one_key), skew.grouped_key(by, two_key), hot_rows)
    for side, side_key in (("team1", one_key), ("team2", two_key)):
        matchups = skew.salted_lookup(matchups.withColumn("_side", skew.grouped_key(by, side_key)), r.withColumnRenamed("_r", f"{side}_rating"),
                                      "_side", "_k", hot, "match_id").drop("_side")
    return matchups


def id_features(matchups: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                by: tuple[str, ...] = (), key: str = "team_id", hot_rows: int = 100_000) -> DataFrame:
    """Matchups with ``rating_diff`` = rating(team 1) - rating(team 2), 0.0 if either is unknown."""
    return (
        id_sides(matchups, ratings, rating_col, by, key, hot_rows)
        .withColumn("rating_diff", F.coalesce(F.col("team1_rating") - F.col("team2_rating"), F.lit(0.0)))
        .drop("team1_rating", "team2_rating")
    )


def outcome(game_id: Column, team1: Column, team2: Column, margin: Column) -> list[Column]:
    """The six prediction columns from a signed team-1 margin."""
    winner = F.when(margin >= 0, team1).otherwise(team2)
    predicted = round_half_even_2(F.abs(margin))
    signed = F.when(winner == team1, predicted).otherwise(-predicted) + F.lit(0.0)
    return [
        game_id.alias("GameID"), team1.alias("Team1"), team2.alias("Team2"),
        winner.alias("PredictedWinner"), predicted.alias("PredictedMargin"), signed.alias("Team1_WinMargin"),
    ]


def margin_outcome(margin: Column) -> list[Column]:
    """The prediction columns of a matchup from its margin alone, all three null without one; names play no part."""
    signed = F.when(margin >= 0, round_half_even_2(margin)).when(margin < 0, -round_half_even_2(-margin)) + F.lit(0.0)
    return [
        F.col("match_id").alias("GameID"), F.col("team1").alias("Team1"), F.col("team2").alias("Team2"),
        F.when(margin >= 0, F.col("team1")).when(margin < 0, F.col("team2")).alias("PredictedWinner"),
        F.abs(signed).alias("PredictedMargin"), signed.alias("Team1_WinMargin"),
    ]


def signed_margin(predictions: DataFrame) -> DataFrame:
    """Recompute ``Team1_WinMargin`` from ``PredictedWinner`` and ``PredictedMargin``.

    Positive when the winner is team 1, negative otherwise, ``-0.0`` written as
    ``0.0``.  An existing ``Team1_WinMargin`` is always replaced, so a stale or
    empty column carried from the input never survives.
    """
    if "PredictedMargin" not in predictions.columns:
        raise ValueError(f"predictions need PredictedMargin; found {predictions.columns}")
    pm = F.col("PredictedMargin")
    signed = F.when(F.col("PredictedWinner") == F.col("Team1"), pm).otherwise(-pm) + F.lit(0.0)
    return predictions.withColumn("Team1_WinMargin", signed)


def predict_baseline(matchups: DataFrame, ratings: DataFrame, rating_col: str = "rating_shrunk",
                     key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Neutral-site prediction: margin = team1 rating - team2 rating, looked up by trimmed name."""
    looked = name_lookup(matchups, ratings, rating_col, key, by)
    return looked.select(*by, *outcome(F.col("match_id"), F.col("team1"), F.col("team2"),
                                       F.col("team1_rating") - F.col("team2_rating")))


def predict_linear(matchups: DataFrame, ratings: DataFrame, fit: DataFrame,
                   rating_col: str = "rating_shrunk", by: tuple[str, ...] = (), key: str = "team_id") -> DataFrame:
    """Ridge prediction: margin = intercept + coef * rating_diff, the difference looked up by id.

    ``fit`` holds one model row (per ``by`` group); without groups it is
    broadcast, a size fixed at one row.
    """
    features = id_features(matchups, ratings, rating_col, by, key)
    model = fit.select(*by, "coef", "intercept")
    scored = features.join(model, list(by), "left") if by else features.crossJoin(F.broadcast(model))
    margin = F.col("intercept") + F.col("coef") * F.col("rating_diff")
    return scored.select(*by, *outcome(F.col("match_id"), F.col("team1"), F.col("team2"), margin))


def unrated_sides(matchups: DataFrame, teams: DataFrame) -> DataFrame:
    """Matchup sides the predictors cannot rate: ``match_id, side, team_id, team, name_found, id_found``."""
    sides = matchups.select("match_id", F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("team1_id").alias("team_id"), F.col("team1").alias("team")),
        F.struct(F.lit(2).alias("side"), F.col("team2_id").alias("team_id"), F.col("team2").alias("team")),
    )))
    names = teams.filter(F.col("team").isNotNull()).select(F.col("team").alias("_probe")).distinct() \
        .withColumn("name_found", F.lit(True))
    ids = teams.select(F.col("team_id").alias("_id")).withColumn("id_found", F.lit(True))
    return (
        sides.withColumn("_probe", strip_ws(F.col("team")))
        .join(names, "_probe", "left")
        .join(ids, F.col("team_id") == F.col("_id"), "left")
        .select("match_id", F.col("side").cast("int").alias("side"), "team_id", "team",
                F.coalesce("name_found", F.lit(False)).alias("name_found"),
                F.coalesce("id_found", F.lit(False)).alias("id_found"))
        .filter(~F.col("name_found") | ~F.col("id_found"))
    )
