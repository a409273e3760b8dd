"""Chosen run settings, ridge runs per upload folder, sweeps over schedule weights, and salted lookups within groups."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ratings as rt
from rivalry.plans import model_jobs, rating_jobs, stats_jobs, tuning_jobs, upload_jobs
from rivalry.sources.tables import League


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/sf0.001"


def test_default_settings_score_as_in_the_backtest(spark, path):
    scores = tuning_jobs.setting_scores(League(spark, path).games(), tuning_jobs.TUNED_SETTINGS, 2025, 2026).collect()
    expected = {r.model: r.mae for r in model_jobs.holdout_backtest(spark, path).collect()}
    got = {r.model_type: r.mae for r in scores if (r.alpha, r.rating_col) == (5.0, "rating_shrunk")}
    assert len(scores) == 12 and got == pytest.approx(expected)


def test_folders_predict_as_a_ridge_solved_for_each(spark, path):
    lines = upload_jobs._lines(spark, path)
    games, matchups, ratings = upload_jobs.batch_inputs(lines, upload_jobs._layouts(lines))
    fits, predictions = upload_jobs.batch_linear_predictions(games, matchups, ratings)
    by_id, by_name = {}, {}
    for r in sorted(ratings.collect(), key=lambda r: (r.team_id is not None, r.team_id or 0)):
        by_id[r.batch_id, r.team_id], by_name[r.batch_id, r.team] = r.rating_shrunk, r.rating_shrunk
    id_rated = {batch for batch, team in by_id if team is not None}

    def difference(batch, ids, one, two):
        found = by_id if ids else by_name
        sides = [None if side is None else found.get((batch, side)) for side in (one, two)]
        return 0.0 if None in sides else sides[0] - sides[1]

    points = defaultdict(list)
    for g in games.collect():
        if g.home_pts is not None and g.away_pts is not None:
            home, away = (g.home_id, g.away_id) if g.id_mode else (g.home_team, g.away_team)
            points[g.batch_id].append((difference(g.batch_id, g.id_mode, home, away), g.home_pts - g.away_pts))
    model = {}
    for batch, rows in points.items():
        x, y = np.array(rows).T
        coef = ((x - x.mean()) * (y - y.mean())).sum() / (((x - x.mean()) ** 2).sum() + 1)
        model[batch] = (len(rows), coef, y.mean() - coef * x.mean())
    assert {r.batch_id: (r.n, r.coef, r.intercept) for r in fits.collect() if r.n} == {k: pytest.approx(v) for k, v in model.items()}
    want = defaultdict(list)
    for m in matchups.collect():
        ids = m.id_mode and m.batch_id in id_rated
        one, two = (m.team1_id, m.team2_id) if ids else (m.team1, m.team2)
        _, coef, intercept = model[m.batch_id]
        want[m.batch_id, m.match_id].append(intercept + coef * difference(m.batch_id, ids, one, two))
    got = defaultdict(list)
    for p in predictions.collect():
        got[p.batch_id, p.GameID].append(p.Team1_WinMargin)
    assert {k: sorted(v) for k, v in got.items()} == {k: pytest.approx(sorted(v), abs=0.00501) for k, v in want.items()} and got


def test_schedule_sweeps_agree_with_single_ratings(spark, path):
    ratings = {r.team_id: r for r in rating_jobs.sos_ratings(spark, path).collect()}
    trace = {(r.round, r.team_id): r for r in rating_jobs.sos_round_trace(spark, path).collect()}
    sweep = {(r.sos_weight, r.sos_iters, r.team_id): r.rating_sos for r in rating_jobs.sos_parameter_sweep(spark, path).collect()}
    assert len(trace) == 6 * len(ratings) and len(sweep) == 16 * len(ratings)
    for team, r in ratings.items():
        assert trace[0, team].strength == sweep[0.5, 0, team] == sweep[0.0, 20, team] == pytest.approx(r.rating_shrunk)
        assert trace[5, team].strength == pytest.approx(r.rating_sos) and sweep[0.3, 5, team] == pytest.approx(r.rating_sos)
        assert trace[0, team].delta is None
        assert all(trace[k, team].delta == pytest.approx(trace[k, team].strength - trace[k - 1, team].strength) for k in range(1, 6))

    changes = {(r.sos_weight, r.round): r.max_change for r in rating_jobs.sos_convergence_report(spark, path).collect()}
    assert len(changes) == 80 and all(changes[0.0, k] == 0 for k in range(1, 21))
    for k in range(1, 6):
        assert changes[0.3, k] == pytest.approx(max(abs(trace[k, team].delta) for team in ratings))
    assert all(changes[w, k] <= w * changes[w, k - 1] + 1e-9 for w in (0.3, 0.5) for k in range(2, 21))


def test_estimates_and_name_variants_match_exact_values(spark, path):
    games = League(spark, path).games()
    sides = games.select("home_id", "home_team").union(games.select("away_id", "away_team")).toDF("id", "name")
    estimate = stats_jobs.team_count_estimate(spark, path).first()
    exact = sides.filter("id is not null").select("id").distinct().count()
    names = [r.name for r in sides.filter("trim(name) != ''").select("name").collect()]
    assert abs(estimate.approx_ids - exact) <= 0.05 * exact
    assert abs(estimate.approx_names - len(set(names))) <= 0.05 * len(set(names))
    spellings = defaultdict(set)
    for r in stats_jobs.team_name_variants(spark, path).collect():
        assert r.n_sides == names.count(r.name)
        spellings[r.folded].add(r.name)
    assert all(len(s) > 1 and len({"".join(n.split()).casefold() for n in s if n.isascii()}) <= 1 for s in spellings.values())

    ratings = sorted(r.rating_shrunk for r in rating_jobs.shrunk_ratings(spark, path).collect())
    deciles = rating_jobs.rating_deciles_approx(spark, path).collect()
    assert len(deciles) == 9
    for r in deciles:
        assert ratings[int(r.q * len(ratings)) - 2] <= r.rating <= ratings[int(r.q * len(ratings)) + 1]


def test_salted_lookups_within_groups_equal_plain_ones(spark):
    """Made-up league of two seasons in which team 1 plays every game; ids and seasons may be missing."""
    games = spark.createDataFrame(
        [(s, i, 1, "Ash", i % 5 + 2, "Other", 20.0 + i % 7, 18.0) for s in (1, 2) for i in range(60)]
        + [(1, 900, None, "Ash", 2, "Other", 3.0, 1.0), (None, 901, 1, "Ash", 2, "Other", 3.0, 1.0)],
        "season int, game_id long, home_id long, home_team string, away_id long, away_team string, home_pts double, away_pts double")
    ratings = spark.createDataFrame([(s, t, f"T{t}", 60, float(10 * s + t)) for s in (1, 2) for t in range(1, 6)] + [(1, None, None, 60, 99.0)],
                                    "season int, team_id long, team string, games_played long, rating_shrunk double")
    matchups = games.select("season", F.col("game_id").alias("match_id"), F.col("home_id").alias("team1_id"), F.col("home_team").alias("team1"),
                            F.col("away_id").alias("team2_id"), F.lit(" T3 ").alias("team2"))
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    for find, facts in ((md.rated_games, games), (pr.id_sides, matchups), (pr.named_sides, matchups)):
        plain, salted = (find(facts, ratings, by=("season",), hot_rows=n) for n in (100_000, 1))
        assert rows(plain) == rows(salted) and plain.count() == 122
    rated = {(r.season, r.game_id): (r.home_rating, r.away_rating) for r in md.rated_games(games, ratings, by=("season",), hot_rows=1).collect()}
    assert rated[2, 3] == (21.0, 25.0) and rated[2, 4] == (21.0, None)
    assert rated[1, 900] == (None, 12.0) and rated[None, 901] == (None, None)


def test_one_propagation_serves_every_weight_and_round_count(spark):
    # made-up league: team 4 is rated but has no rated opponent, opponent 9 is not rated
    ratings = {1: 3.0, 2: -1.0, 3: 4.0, 4: 8.0}
    edges = [(1, 2, 3), (2, 1, 3), (1, 3, 1), (3, 1, 1), (3, 4, 2), (4, 9, 1), (1, 9, 5)]
    settings = [(0.0, 3), (0.3, 2), (1.2, 7), (0.5, 0)]
    base = spark.createDataFrame(list(ratings.items()), "team_id long, rating_shrunk double")
    got = rt.sos_rounds(spark.createDataFrame(edges, "team_id long, opp long, n_games long"), base, rt.variants_table(spark, settings), trace=True).collect()
    want = {}
    for variant, (weight, rounds) in enumerate(settings):
        now = before = ratings
        for k in range(rounds + 1):
            if k:
                met = {t: [(n, before[o]) for team, o, n in edges if team == t and o in ratings] for t in ratings}
                now = {t: b + weight * (sum(n * s for n, s in met[t]) / sum(n for n, _ in met[t]) if met[t] else 0) for t, b in ratings.items()}
            want.update({(variant, k, t): (now[t], now[t] - before[t] if k else None) for t in ratings})
            before = now
    assert len(got) == len(want)
    for r in got:
        assert (r.strength, r.change) == pytest.approx(want[r.variant, r.round, r.team_id], abs=1e-9)


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_propagation_stays_within_groups(spark, hot_rows):
    # made-up seasons: the same teams meet in both, with other ratings; both tables come from the same rows
    met = [(season, team, opp, 1 + (team * opp) % 3) for season in (1, 2) for team in range(40) for opp in range(40) if (team + opp + season) % 7 == 0]
    edges = spark.createDataFrame(met, "season int, team_id long, opp long, n_games long")
    base = edges.groupBy("season", "team_id").agg((F.first("team_id") * F.first("season")).cast("double").alias("rating_shrunk"))
    got = rt.sos_rounds(edges, base, rt.variants_table(spark, [(0.5, 2)]), by=("season",), hot_rows=hot_rows).collect()
    start = now = {(season, team): float(team * season) for season, team, _, _ in met}
    for _ in range(2):
        sums = {}
        for season, team, opp, n in met:
            total, games = sums.get((season, team), (0.0, 0))
            sums[season, team] = total + n * now[season, opp], games + n
        now = {k: start[k] + 0.5 * total / games for k, (total, games) in sums.items()}
    assert {(r.season, r.team_id): pytest.approx(r.strength, abs=1e-9) for r in got} == now
