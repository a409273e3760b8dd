"""Opponents' means over games that count for both of their teams."""

import pytest
from pyspark.sql import functions as F

from rivalry.operators import ratings as rt
from rivalry.operators.team_rows import team_rows

# made-up games of two seasons: team 1 plays often, some games repeat, teams 6 and 7 play themselves
GAMES = [(season, 1, 2 + i % 9) for season in (1, 2) for i in range(25)] + [(1, i % 11, (i * i + 3) % 11) for i in range(60)]
GAMES += [(1, 6, 6), (2, 7, 7), (2, 7, 7), (1, None, 3), (None, 1, 2)] + [(2, 4, 5)] * 6


@pytest.fixture(scope="module")
def rows(spark):
    games = spark.createDataFrame(GAMES, "season int, home_id long, away_id long").select(
        "season", "home_id", "away_id", F.lit(1).alias("game_id"), F.col("home_id").cast("string").alias("home_team"),
        F.col("away_id").cast("string").alias("away_team"), F.lit(1.0).alias("home_pts"), F.lit(0.0).alias("away_pts"))
    return team_rows(games, ("season",))


@pytest.mark.parametrize("hot_rows", [1, 100_000])
@pytest.mark.parametrize("key, by", [("team_id", ()), ("team", ()), ("team_id", ("season",))])
def test_one_row_per_game_gives_the_strengths_of_both_directions(spark, rows, key, by, hot_rows):
    teams = rows.dropna(subset=[*by, key]).select(*by, key).distinct()
    base = teams.withColumn("rating_shrunk", (F.pmod(F.xxhash64(*by, key), F.lit(1000)) / 100).cast("double"))
    strengths = lambda edges, mutual: {tuple(r)[:-1]: r.strength for r in rt.sos_rounds(
        edges, base, rt.variants_table(spark, [(0.5, 3)]), key, by, hot_rows=hot_rows, mutual=mutual).select(*by, key, "strength").collect()}
    want = strengths(rt.schedule_edges(rows, key, by), False)
    assert want and strengths(rt.games_played_between(rows, key, by), True) == pytest.approx(want, abs=1e-9)


def test_games_are_not_shuffled_before_they_are_dealt(rows, shuffles):
    assert shuffles(lambda: rt.games_played_between(rows)) == 0
