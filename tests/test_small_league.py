"""Hand-derived values for a four-team league: statistics, ratings, ranks, model and predictions."""

import pytest
from pyspark.sql import functions as F

from league_rows import by_key
from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ranking as rk
from rivalry.plans import league

STATS = {
    "Ash": (4, 3, 1, 0.75, 24.75, 17.75, 7.0, 2, 2, 3.5, 10.5),
    "Birch": (3, 1, 2, 1 / 3, 22.0, 73 / 3, -7 / 3, 1, 2, 0.0, -3.5),
    "Cedar": (3, 1, 2, 1 / 3, 21.0, 61 / 3, 2 / 3, 1, 2, -14.0, 8.0),
    "Dogwood": (2, 0, 2, 0.0, 16.0, 27.5, -11.5, 2, 0, -11.5, 0.0),
}
MEASURES = ["games_played", "wins", "losses", "win_pct", "avg_points_for", "avg_points_against",
            "avg_margin", "home_games", "away_games", "home_avg_margin", "away_avg_margin"]

# team: (shrunk, w=0.3 one round, w=0.3 five rounds, w=0.5 five rounds)
RATINGS = {
    "Ash": (3.111111, 2.752183, 2.874573, 2.865076),
    "Cedar": (0.25, 0.145040, 0.227311, 0.327466),
    "Birch": (-0.875, -0.227778, -0.277349, 0.134720),
    "Dogwood": (-3.285714, -2.781548, -2.820446, -2.487884),
}


@pytest.mark.parametrize("key", ["team_id", "team"])
def test_team_stats_in_both_key_modes(small_games, key):
    stats = by_key(league.team_table(small_games, key=key), "team")
    assert set(stats) == set(STATS)
    for team, expected in STATS.items():
        got = tuple(stats[team][m] for m in MEASURES)
        assert got == pytest.approx(expected), team


@pytest.mark.parametrize("weight,rounds,column", [(0.3, 1, 1), (0.3, 5, 2), (0.5, 5, 3)])
def test_shrunk_and_schedule_ratings(small_games, weight, rounds, column):
    ratings = by_key(league.full_ratings(small_games, sos_weight=weight, sos_iters=rounds), "team")
    for team, expected in RATINGS.items():
        assert ratings[team]["rating_shrunk"] == pytest.approx(expected[0], abs=1e-6)
        assert ratings[team]["rating_sos"] == pytest.approx(expected[column], abs=1e-6)


def test_name_mode_gives_the_same_ratings(small_games):
    by_id = by_key(league.full_ratings(small_games), "team")
    by_name = by_key(league.full_ratings(small_games, key="team"), "team")
    for team in RATINGS:
        assert by_name[team]["rating_sos"] == pytest.approx(by_id[team]["rating_sos"])


def test_ranks_follow_the_rating(small_games):
    for col in ("rating_shrunk", "rating_sos"):
        ranks = rk.build_rankings(league.full_ratings(small_games), col).orderBy("Rank").collect()
        assert [r.Team for r in ranks] == ["Ash", "Cedar", "Birch", "Dogwood"]
        assert [r.Rank for r in ranks] == [1, 2, 3, 4]


@pytest.mark.parametrize("col,coef,intercept,rmse,r2", [
    ("rating_shrunk", 1.555035, -3.458849, 6.331630, 0.477093),
    ("rating_sos", 1.853218, -3.273154, 6.252331, 0.490109),
])
def test_ridge_fit(small_games, col, coef, intercept, rmse, r2):
    ratings = league.full_ratings(small_games)
    fit = md.ridge_fit(md.training_set(small_games, ratings, col)).first()
    assert fit.n == 6
    assert (fit.coef, fit.intercept, fit.rmse, fit.r2) == pytest.approx((coef, intercept, rmse, r2), abs=1e-6)


PREDICTED = {  # match: (baseline shrunk, baseline sos, linear shrunk, linear sos)
    101: (3.99, 3.15, 2.74, 2.57),
    102: (-3.54, -3.05, -8.96, -8.92),
    103: (3.11, 2.87, -3.46, -3.27),
    104: (0.0, 0.0, -3.46, -3.27),
    105: (2.86, 2.65, 0.99, 1.63),
}


@pytest.mark.parametrize("model,col,idx", [
    ("baseline", "rating_shrunk", 0), ("baseline", "rating_sos", 1),
    ("linear", "rating_shrunk", 2), ("linear", "rating_sos", 3),
])
def test_matchup_predictions(small_games, small_matchups, model, col, idx):
    ratings = league.full_ratings(small_games)
    if model == "baseline":
        preds = pr.predict_baseline(small_matchups, ratings, col)
    else:
        fit = md.ridge_fit(md.training_set(small_games, ratings, col))
        preds = pr.predict_linear(small_matchups, ratings, fit, col)
    rows = by_key(preds, "GameID")
    for match, expected in PREDICTED.items():
        r = rows[match]
        assert r["Team1_WinMargin"] == pytest.approx(expected[idx], abs=1e-9), match
        assert r["PredictedMargin"] == pytest.approx(abs(expected[idx]), abs=1e-9)
        assert r["PredictedWinner"] == (r["Team1"] if expected[idx] >= 0 else r["Team2"])
    assert rows[105]["Team1"] == " Ash "


def test_swapping_sides_negates_the_baseline_margin(small_games, small_matchups, spark):
    ratings = league.shrunk_ratings(small_games)
    swapped = small_matchups.select("match_id", F.col("team2_id").alias("team1_id"), F.col("team2").alias("team1"),
                                    F.col("team1_id").alias("team2_id"), F.col("team1").alias("team2"))
    a = by_key(pr.name_lookup(small_matchups, ratings), "match_id")
    b = by_key(pr.name_lookup(swapped, ratings), "match_id")
    for m in a:
        assert a[m]["team1_rating"] - a[m]["team2_rating"] == pytest.approx(-(b[m]["team1_rating"] - b[m]["team2_rating"]))


def test_linear_run_in_name_mode_does_not_trim(small_games, small_matchups):
    from rivalry.plans import runs
    games = small_games.withColumn("home_id", F.lit(None).cast("bigint")).withColumn("away_id", F.lit(None).cast("bigint"))
    out = runs.run(games, small_matchups, runs.RunSettings(model_type="linear"), key="team")
    rows = by_key(out.predictions, "GameID")
    for match in (101, 102, 103, 104):
        assert rows[match]["Team1_WinMargin"] == pytest.approx(PREDICTED[match][2], abs=1e-9)
    assert rows[105]["Team1_WinMargin"] == pytest.approx(-3.46)
    assert out.rankings.orderBy("Rank").first().Team == "Ash"
