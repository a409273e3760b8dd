"""Laws of the statistics, ratings and ranks, plus checks on the physical plans."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as S
from pyspark.sql import functions as F

from league_rows import GAME_COLUMNS, by_key
from rivalry.operators import ranking as rk
from rivalry.operators import ratings as rt
from rivalry.operators.team_rows import team_rows
from rivalry.plans import league, rating_jobs, stats_jobs

maybe_score = S.one_of(S.none(), S.integers(0, 40).map(float))
maybe_id = S.one_of(S.none(), S.integers(1, 6))
game = S.tuples(maybe_id, maybe_id, maybe_score, maybe_score)


def brute_stats(games):
    """Per-team measures computed row by row in Python."""
    teams = {}
    for gid, (h, a, hp, ap) in enumerate(games):
        for tid, pf, pa, home in ((h, hp, ap, True), (a, ap, hp, False)):
            if tid is None:
                continue
            t = teams.setdefault(tid, {"n": 0, "w": 0, "sf": 0.0, "sa": 0.0, "home": [], "away": []})
            t["n"] += 1
            t["w"] += int(pf is not None and pa is not None and pf > pa)
            t["sf"] += pf or 0.0
            t["sa"] += pa or 0.0
            t["home" if home else "away"].append(None if pf is None or pa is None else pf - pa)
    out = {}
    for tid, t in teams.items():
        def side(ms):
            if not ms:
                return 0.0
            return None if any(m is None for m in ms) else sum(ms) / len(ms)
        out[tid] = (t["n"], t["w"], t["n"] - t["w"], (t["sf"] - t["sa"]) / t["n"], side(t["home"]), side(t["away"]))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(S.lists(game, min_size=1, max_size=25))
def test_team_stats_match_brute_force(spark, games):
    # made-up games; repeats, self-games, null ids and null scores all occur
    rows = [(i, h, f"T{h}", a, f"T{a}", hp, ap) for i, (h, a, hp, ap) in enumerate(games)]
    df = spark.createDataFrame(rows, GAME_COLUMNS)
    got = {r.team_id: (r.games_played, r.wins, r.losses, r.avg_margin, r.home_avg_margin, r.away_avg_margin)
           for r in league.team_table(df).collect()}
    want = brute_stats(games)
    assert set(got) == set(want)
    for tid in want:
        g, w = got[tid], want[tid]
        assert g[:3] == w[:3]
        assert g[3] == pytest.approx(w[3])
        for x, y in zip(g[4:], w[4:]):
            assert (x is None and y is None) or x == pytest.approx(y)


def test_counting_laws(spark, data_root):
    root = f"{data_root}/odd"
    games = spark.read.parquet(f"{root}/games.parquet")
    stats = stats_jobs.team_stats(spark, root)
    assert stats.filter(F.col("wins") + F.col("losses") != F.col("games_played")).count() == 0
    assert stats.filter(F.col("home_games") + F.col("away_games") != F.col("games_played")).count() == 0
    total = stats.agg(F.sum("games_played")).first()[0]
    nulls = games.agg(F.count_if(F.col("home_id").isNull()) + F.count_if(F.col("away_id").isNull())).first()[0]
    assert total == 2 * games.count() - nulls


def test_margins_balance_on_clean_keys(spark, data_root):
    games = spark.read.parquet(f"{data_root}/sf0.001/games.parquet").filter(
        F.col("home_id").isNotNull() & F.col("away_id").isNotNull())
    stats = league.team_table(games)
    assert stats.agg(F.sum(F.col("avg_margin") * F.col("games_played"))).first()[0] == pytest.approx(0.0, abs=1e-6)


def test_zero_weight_or_rounds_give_the_shrunk_rating(spark, small_games):
    for w, k in ((0.0, 5), (0.3, 0)):
        ratings = league.full_ratings(small_games, sos_weight=w, sos_iters=k)
        assert ratings.filter(F.abs(F.col("rating_sos") - F.col("rating_shrunk")) > 0).count() == 0


def test_salted_propagation_equals_plain(spark, data_root):
    games = spark.read.parquet(f"{data_root}/sf0.001/games.parquet")
    plain = by_key(league.full_ratings(games), "team_id")
    salted = by_key(league.full_ratings(games, hot_rows=1), "team_id")
    for tid, row in plain.items():
        assert salted[tid]["rating_sos"] == pytest.approx(row["rating_sos"], abs=1e-9)


def test_hot_keys_are_bounded_by_splits(spark):
    df = spark.range(10_000).select((F.when(F.col("id") < 4000, 7).otherwise(F.col("id"))).alias("k"))
    from rivalry.operators import skew
    hot = skew.hot_keys(df, ["k"], splits=10, min_rows=1).collect()
    assert [(r.k, r._n_salts) for r in hot] == [(7, 4)]


def test_ordinal_rank_within_groups_matches_sort(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        rows = [(g, i, float((i * 37) % 11)) for g in (1, 2, 3) for i in range(g * 40)]
        df = spark.createDataFrame(rows, "g int, team_id long, Rating double").withColumn("Team", F.lit(None).cast("string"))
        ranked = rk.ordinal_rank(df, rk.rating_order("Rating"), by=("g",)).collect()
        for g in (1, 2, 3):
            mine = sorted((r.Rank, r.team_id) for r in ranked if r.g == g)
            want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
            assert [t for _, t in mine] == [r[1] for r in want]
            assert [k for k, _ in mine] == list(range(1, len(want) + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rankings_do_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/sf0.001"
    first = [tuple(r) for r in rating_jobs.rankings_shrunk(spark, root).orderBy("Rank").collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = [tuple(r) for r in rating_jobs.rankings_shrunk(spark, root).orderBy("Rank").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert [r[0] for r in first] == list(range(1, len(first) + 1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_and_no_single_partition_window(spark, data_root):
    games = spark.read.parquet(f"{data_root}/sf0.001/games.parquet")
    ratings = league.shrunk_ratings(games)
    for df in (ratings, rk.build_rankings(ratings), rt.schedule_edges(team_rows(games))):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        # the only single-task step allowed is the offset sum over per-partition counts
        lines = plan.split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "keys=[_part" in lines[i + 1]


def test_scan_prunes_columns(spark, data_root):
    games = spark.read.parquet(f"{data_root}/sf0.001/games.parquet")
    plan = _plan(league.team_table(games))
    assert "notes" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_salted_training_set_equals_plain(spark, data_root):
    from rivalry.operators import model as md
    games = spark.read.parquet(f"{data_root}/sf0.001/games.parquet")
    ratings = league.shrunk_ratings(games)
    cols = ["game_id", "home_id", "away_id", "rating_diff", "margin"]
    plain = sorted(tuple(r) for r in md.training_set(games, ratings).select(*cols).collect())
    salted = sorted(tuple(r) for r in md.training_set(games, ratings, hot_rows=1).select(*cols).collect())
    assert salted == plain and len(plain) == games.count()


def test_salted_matchup_lookups_equal_plain(spark, data_root):
    from rivalry.operators import predict as pr
    root = f"{data_root}/odd"
    games = spark.read.parquet(f"{root}/games.parquet")
    matchups = spark.read.parquet(f"{root}/matchups.parquet")
    ratings = league.shrunk_ratings(games)
    for fn, cols in ((pr.name_lookup, ["match_id", "team1_rating", "team2_rating"]),
                     (pr.id_features, ["match_id", "team1_id", "team2_id", "rating_diff"])):
        plain = sorted(tuple(r) for r in fn(matchups, ratings).select(*cols).collect())
        salted = sorted(tuple(r) for r in fn(matchups, ratings, hot_rows=1).select(*cols).collect())
        assert salted == plain and len(plain) == matchups.count()


def test_rows_without_a_key_are_spread_over_tasks(spark):
    from rivalry.operators.skew import salted_lookup
    facts = spark.range(4000).selectExpr("id", "if(id % 2 = 0, null, id) as team")
    dim = spark.range(4000).selectExpr("id as key", "id * 2 as value")
    plain_joins = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain_joins}
    try:
        for k, v in plain_joins.items():
            spark.conf.set(k, v)
        rows = salted_lookup(facts, dim, "team", "key", None, "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.value) for r in rows) == [(i, None if i % 2 == 0 else 2 * i) for i in range(4000)]
    assert len({r.task for r in rows if r.team is None}) > 1
