"""Recent form and head-to-head margins against a plain walk through time."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.operators import form as fm
from rivalry.plans import form_jobs, runs

COLUMNS = "game_id long, home_id long, home_team string, away_id long, away_team string, home_pts double, away_pts double, played_at timestamp"
FIRST = datetime(2024, 1, 30)


@pytest.fixture(scope="module")
def busy_league():
    """Made-up games: equal start times, repeated rows, missing ids and scores, self-games, and team 1 in most games."""
    rng = random.Random(5)

    def team():
        return rng.choice([1, 1, 1, 2, 3, 4, None])

    rows = [(i, team(), "x", team(), "y", rng.choice([None, float("nan"), *map(float, range(9))]), float(rng.randint(0, 9)),
             FIRST + timedelta(days=rng.randint(0, 90))) for i in range(400)]
    return rows + rows[50:80]


def mean(values):
    return sum(values) / len(values) if values else 0.0


def brute_force(asked, games):
    results = [(t, o, at, a - b) for _, h, _, w, _, p, q, at in games if p is not None and q is not None and p == p
               for t, o, a, b in ((h, w, p, q), (w, h, q, p)) if t is not None]

    def form(team, at):
        times = sorted({when for t, _, when, _ in results if t == team and when < at})[-5:]
        return mean([m for t, _, when, m in results if t == team and when in times])

    return sorted(((i, h, w, round(form(h, at), 9), round(form(w, at), 9),
                    round(mean([m for t, o, when, m in results if t == h and o == w and w is not None and when < at]), 9))
                   for i, h, w, at in asked), key=repr)


@pytest.mark.parametrize("hot_rows", [10, 100_000])
def test_features_know_only_earlier_results(spark, busy_league, hot_rows):
    games = spark.createDataFrame(busy_league, COLUMNS)
    asked = games.select("game_id", "home_id", "away_id", "played_at")
    got = fm.form_features(asked, games, hot_rows).select("game_id", "home_id", "away_id", "home_form", "away_form", "h2h_margin")
    expected = brute_force([(i, h, w, at) for i, h, _, w, _, _, _, at in busy_league], busy_league)
    assert sorted(((r[0], r[1], r[2], *(round(v, 9) for v in r[3:])) for r in got.collect()), key=repr) == expected


def test_times_without_games(spark, busy_league):
    games = spark.createDataFrame(busy_league, COLUMNS)
    late, early = datetime(9999, 1, 1), FIRST - timedelta(days=1)
    asked = [(1, 1, 2, late), (2, 2, 1, late), (3, 9, 1, late), (4, 1, 2, early), (5, None, None, late)]
    got = fm.form_features(spark.createDataFrame(asked, "game_id long, home_id long, away_id long, played_at timestamp"), games)
    got = got.select("game_id", "home_id", "away_id", "home_form", "away_form", "h2h_margin").collect()
    assert sorted(((r[0], r[1], r[2], *(round(v, 9) for v in r[3:])) for r in got), key=repr) == brute_force(asked, busy_league)
    assert fm.form_features(games.limit(0), games.limit(0)).count() == 0


def test_run_solves_the_model_directly(spark, busy_league, small_matchups, scratch):
    games = spark.createDataFrame(busy_league, COLUMNS).replace(float("nan"), None)
    outputs = form_jobs.form_run(games, small_matchups)
    ratings = {r.team_id: r.rating_shrunk for r in outputs.ratings.collect()}
    known = {row[0]: row[3:] for row in brute_force([(i, g[1], g[3], g[7]) for i, g in enumerate(busy_league)], busy_league)}

    def features(home, away, form):
        diff = ratings[home] - ratings[away] if home in ratings and away in ratings else 0.0
        return [1.0, diff, form[0] - form[1], form[2]]

    scored = [(features(g[1], g[3], known[i]), g[5] - g[6]) for i, g in enumerate(busy_league) if g[5] is not None and g[5] == g[5]]
    x, y = np.array([f for f, _ in scored]), np.array([m for _, m in scored])
    # the penalty is a row of its own for each coefficient but the intercept
    coefs = np.linalg.lstsq(np.vstack([x, np.eye(4)[1:]]), np.r_[y, 0, 0, 0], rcond=None)[0]
    fit = outputs.fit.first()
    assert [fit.intercept, *(fit.terms[name] for name in form_jobs.FEATURES)] == pytest.approx(coefs.tolist())
    assert (fit.n, fit.rmse) == (len(y), pytest.approx(float(np.sqrt(np.mean((y - x @ coefs) ** 2)))))
    late = datetime(9999, 1, 1)
    asked = [(r.match_id, r.team1_id, r.team2_id, late) for r in small_matchups.collect()]
    expected = {i: float(np.dot(coefs, features(h, w, f))) for i, h, w, *f in brute_force(asked, busy_league)}
    got = {r.GameID: r for r in runs.publish_run(spark, outputs, scratch, "20270110_120000").collect()}
    assert {i: r.Team1_WinMargin for i, r in got.items()} == {i: pytest.approx(m, abs=0.00501) for i, m in expected.items()}
    assert all(r.PredictedWinner == (r.Team1 if expected[i] >= 0 else r.Team2) for i, r in got.items())
    assert runs.history_summary(spark, scratch).first().model_type == "form"


def test_results_are_dealt_by_team_once(spark, small_games, shuffles):
    games = small_games.withColumn("played_at", F.lit("2025-01-01").cast("timestamp"))
    sides = games.select(F.col("home_id").alias("team_id"), "played_at")
    assert shuffles(lambda: fm.recent_form(fm._results(games), sides)) == 1
