"""Elo ratings month by month against a plain loop, and the run built on them."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from rivalry.operators.elo import EloHistory
from rivalry.plans import elo_jobs

COLUMNS = "game_id long, home_id long, home_team string, away_id long, away_team string, home_pts double, away_pts double, played_at timestamp"


def plain_loop(games):
    """Ratings before each month, and (team, month, results, rating) after it."""
    months = defaultdict(list)
    for _, home, _, away, _, p, q, at in games:
        if None not in (home, away, p, q) and p == p and q == q:
            won = 1.0 if p > q else 0.5 if p == q else 0.0
            months[at.date().replace(day=1)] += [(home, away, won), (away, home, 1 - won)]
    ratings, before, rows = {}, {}, []
    for month in sorted(months):
        before[month], surplus = dict(ratings), defaultdict(list)
        for team, opponent, won in months[month]:
            surplus[team].append(won - 1 / (1 + 10 ** ((ratings.get(opponent, 1500) - ratings.get(team, 1500)) / 400)))
        for team, values in surplus.items():
            ratings[team] = ratings.get(team, 1500) + 32 * sum(values) / len(values)
            rows.append((team, month, len(values), round(ratings[team], 6)))
    return before, ratings, sorted(rows)


@pytest.fixture(scope="module")
def seasons():
    """Made-up games over five months, one of them without any; draws, self-games, repeats and missing values occur."""
    rng = random.Random(9)
    rows = [(i, rng.choice([1, 1, 2, 3, 4, None]), "x", rng.choice([1, 2, 3, 5]), "y", rng.choice([None, float("nan"), 1.0, 2.0, 3.0, 3.0]),
             float(rng.randint(1, 3)), datetime(2025, rng.choice([1, 2, 4, 5]), rng.randint(1, 28), 23)) for i in range(150)]
    return rows + rows[:10]


def test_first_month_by_hand(spark, scratch):
    # two even teams: the winner's surplus is 0.5, so it gains 16 points; then it is expected to win 0.548 games
    games = [(1, 1, "a", 2, "b", 3.0, 1.0, datetime(2025, 1, 5)), (2, 2, "b", 1, "a", 1.0, 1.0, datetime(2025, 2, 1))]
    rows = EloHistory(spark.createDataFrame(games, COLUMNS), scratch + "/elo").after_months().collect()
    got = {(r.month.month, r.team_id): r.rating for r in rows}
    change = 32 * (0.5 - 1 / (1 + 10 ** (-32 / 400)))
    assert got == {(1, 1): 1516, (1, 2): 1484, (2, 1): pytest.approx(1516 + change), (2, 2): pytest.approx(1484 - change)}


@pytest.mark.parametrize("hot_rows", [2, 100_000])
def test_history_equals_a_plain_loop(spark, seasons, scratch, hot_rows):
    history = EloHistory(spark.createDataFrame(seasons, COLUMNS), scratch + "/elo", hot_rows=hot_rows).after_months()
    got = history.filter("n_games is not null").select("team_id", "month", "n_games", "rating").collect()
    assert sorted((*r[:3], round(r.rating, 6)) for r in got) == plain_loop(seasons)[2]


def test_a_pair_is_one_row_whoever_plays_at_home(spark, scratch):
    games = [(1, 1, "a", 2, "b", 3.0, 1.0, datetime(2025, 1, 5)), (2, 2, "b", 1, "a", 4.0, 4.0, datetime(2025, 1, 6)), (3, 2, "b", 1, "a", 0.0, 1.0, datetime(2025, 1, 7))]
    history = EloHistory(spark.createDataFrame(games, COLUMNS), scratch + "/elo")
    assert [tuple(r)[:4] for r in spark.read.parquet(f"{history.path}/pairs").select("team_id", "opponent_id", "results", "won").collect()] == [(1, 2, 3, 2.5)]


def test_run_fits_on_ratings_before_each_month(spark, seasons, small_matchups, scratch):
    games = spark.createDataFrame(seasons, COLUMNS).replace(float("nan"), None)
    outputs = elo_jobs.elo_outputs(games, small_matchups, scratch)
    before, latest, _ = plain_loop(seasons)
    x, y = [], []
    for _, home, _, away, _, p, q, at in seasons:
        if p is not None and p == p:
            then = before[at.date().replace(day=1)]
            x.append(then.get(home, 1500) - then.get(away, 1500) if home and away else 0.0)
            y.append(p - q)
    coef = np.cov(x, y, bias=True)[0, 1] * len(x) / (np.var(x) * len(x) + 1)
    fit = outputs.fit.first()
    assert (fit.n, fit.coef, fit.intercept) == (len(x), pytest.approx(coef), pytest.approx(np.mean(y) - coef * np.mean(x)))
    margins = {r.GameID: r.Team1_WinMargin for r in outputs.predictions.collect()}
    for m in small_matchups.collect():
        diff = latest[m.team1_id] - latest[m.team2_id] if m.team1_id in latest and m.team2_id in latest else 0.0
        assert margins[m.match_id] == pytest.approx(fit.intercept + fit.coef * diff, abs=0.00501)
    assert [r.team_id for r in outputs.rankings.orderBy("Rank").collect()] == sorted(latest, key=lambda t: -latest[t])


def test_without_results_nothing_is_predicted(spark, small_matchups, scratch):
    games = spark.createDataFrame([(1, 1, "a", 2, "b", None, 1.0, datetime(2025, 1, 5))], COLUMNS)
    rows = elo_jobs.elo_outputs(games, small_matchups, scratch).predictions.collect()
    assert len(rows) == 5 and {tuple(r)[3:] for r in rows} == {(None, None, None)}
