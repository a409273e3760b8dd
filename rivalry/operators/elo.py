"""Elo ratings by rating period: all results of a month are judged by the ratings before it.

A team gains ``step`` times the mean of its actual minus its expected results.  What a
result is worth depends on all months before, so months are worked through in order,
each in one job that reads the ratings written after the month before.  A month's games
are collapsed to one row per pair of teams beforehand, whichever played at home: what one
of them gains over its expected results, the other loses.  The number of months does not
grow with the data, and every job's plan is short because it starts from files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivalry.functions.numbers import finite_or_null
from rivalry.operators import skew

FIRST_RATING = 1500.0
STEP = 32.0
RATINGS = "team_id bigint, rating double, n_games bigint"


def played_month(games: DataFrame) -> Column:
    return F.trunc(F.col("played_at").cast("date"), "month")


def _pairs(games: DataFrame) -> DataFrame:
    """``month, team_id, opponent_id, results, won`` with the lower id first: its wins, a draw being half a win."""
    margin = finite_or_null(F.col("home_pts")) - finite_or_null(F.col("away_pts"))
    sign = F.when(F.col("home_id") <= F.col("away_id"), F.signum(margin)).otherwise(-F.signum(margin))
    played = games.dropna(subset=["home_id", "away_id"]).select(
        played_month(games).alias("month"), F.least("home_id", "away_id").alias("team_id"), F.greatest("home_id", "away_id").alias("opponent_id"),
        ((sign + 1) / 2).alias("won"))
    # dealt as they are written, before they are added up, so that they move once
    return (played.dropna(subset=["won"]).repartition("month", "team_id").groupBy("month", "team_id", "opponent_id")
            .agg(F.count(F.lit(1)).alias("results"), F.sum("won").alias("won")))


class EloHistory:
    """Ratings of all teams after every month with games, written under ``path``."""

    def __init__(self, games: DataFrame, path: str, step: float = STEP, hot_rows: int = 100_000):
        self.spark, self.path, self.step = games.sparkSession, path, step
        _pairs(games).write.partitionBy("month").parquet(f"{path}/pairs")
        pairs = self.spark.read.schema("team_id bigint, opponent_id bigint, results bigint, won double, month date").parquet(f"{path}/pairs")
        self.months: list[date] = sorted(r.month for r in pairs.select("month").distinct().collect())
        # a pair is one row a month however often it met
        sides = pairs.select(F.explode(F.array("team_id", "opponent_id")).alias("team_id"))
        self.hot = skew.find_hot(sides, "team_id", min_rows=hot_rows)
        now = self.spark.createDataFrame([], RATINGS)
        for month in self.months:
            self._after(pairs.filter(F.col("month") == F.lit(month)), now).write.parquet(f"{path}/ratings/month={month}")
            now = self.spark.read.schema(RATINGS).parquet(f"{path}/ratings/month={month}")
        self.latest = now.select("team_id", "rating")

    def _after(self, pairs: DataFrame, before: DataFrame) -> DataFrame:
        rating = before.select("team_id", "rating")
        met = skew.salted_lookup(pairs, rating.withColumnRenamed("rating", "_opponent"), "opponent_id", "team_id", self.hot, "team_id")
        met = skew.salted_lookup(met, rating, "team_id", "team_id", self.hot, "opponent_id")
        own, opponent = (F.coalesce(c, F.lit(FIRST_RATING)) for c in ("rating", "_opponent"))
        surplus = F.col("won") - F.col("results") / (1 + F.pow(F.lit(10.0), (opponent - own) / 400))
        sides = met.withColumn("_surplus", surplus).select("results", F.inline(F.array(
            F.struct("team_id", F.col("_surplus").alias("surplus")), F.struct(F.col("opponent_id").alias("team_id"), (-F.col("_surplus")).alias("surplus")))))
        gains = sides.groupBy("team_id").agg((F.sum("surplus") / F.sum("results") * self.step).alias("_gain"), F.sum("results").alias("n_games"))
        return (rating.join(gains, "team_id", "full")
                .select("team_id", (F.coalesce("rating", F.lit(FIRST_RATING)) + F.coalesce("_gain", F.lit(0.0))).alias("rating"), "n_games"))

    def after_months(self) -> DataFrame:
        """``month, team_id, rating, n_games`` of every team rated by then; n_games is null in months without games."""
        if not self.months:
            return self.spark.createDataFrame([], f"month date, {RATINGS}")
        return self.spark.read.schema(f"{RATINGS}, month date").parquet(f"{self.path}/ratings")
