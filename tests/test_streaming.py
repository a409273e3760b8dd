"""Streams over several micro-batches with a stop and restart, compared with the batch jobs."""

import pytest

from league_rows import GAME_COLUMNS
from rivalry.operators import ranking as rk
from rivalry.plans import league
from rivalry.sources import uploads as up
from rivalry.sources.tables import GAMES_SCHEMA, UPLOAD_LINES_SCHEMA
from rivalry.streaming import league_streams as ls
from rivalry.streaming import upload_stream as us
from pyspark.sql import functions as F

# Made-up game results for the test, delivered in three drops; the third holds
# a late repeat of an earlier game and a row with a missing score.
DROPS = [
    [(1, 1, "Ash", 2, "Birch", 30.0, 20.0), (2, 2, "Birch", 3, "Cedar", 25.0, 25.0)],
    [(3, 3, "Cedar", 1, "Ash", 10.0, 24.0), (4, 1, "Ash", 2, "Birch", 18.0, 21.0), (5, 4, "Dogwood", 3, "Cedar", 12.0, 28.0)],
    [(6, 4, "Dogwood", 1, "Ash", 20.0, 27.0), (1, 1, "Ash", 2, "Birch", 30.0, 20.0), (7, 2, None, None, "Elm", None, 3.0)],
]


def _drop(spark, folder, i):
    df = spark.createDataFrame(DROPS[i], GAME_COLUMNS)
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in GAMES_SCHEMA.fields])
    full.coalesce(1).write.mode("overwrite").parquet(f"{folder}/drop={i}")


def _all_games(spark):
    return spark.createDataFrame([g for d in DROPS for g in d], GAME_COLUMNS)


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("kind", ["stats", "rankings", "sos"])
def test_stream_survives_restart_and_equals_batch(spark, scratch, kind):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    start = {"stats": ls.start_team_stats, "rankings": ls.start_rankings, "sos": ls.start_sos}[kind]
    for i in range(2):
        _drop(spark, landing, i)
    start(ls.read_games_stream(spark, f"{landing}/*", max_files_per_trigger=1), out).awaitTermination()
    _drop(spark, landing, 2)
    start(ls.read_games_stream(spark, f"{landing}/*", max_files_per_trigger=1), out).awaitTermination()
    games = _all_games(spark)
    if kind == "stats":
        cols = ["team_id", "team", "games_played", "wins", "avg_margin", "home_avg_margin", "away_avg_margin"]
        assert _rows(ls.current_team_stats(spark, out), cols) == _rows(league.team_table(games), cols)
    elif kind == "rankings":
        cols = ["Rank", "team_id", "Team", "Rating"]
        assert _rows(ls.current_rankings(spark, out), cols) == _rows(rk.build_rankings(league.shrunk_ratings(games)), cols)
    else:
        cols = ["team_id", "team", "rating_shrunk", "rating_sos"]
        assert _rows(ls.current_sos(spark, out), cols) == _rows(league.full_ratings(games), cols)


def test_compacted_team_stats_equal_batch(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i in range(3):
        _drop(spark, landing, i)
    ls.start_team_stats(ls.read_games_stream(spark, f"{landing}/*", max_files_per_trigger=1), out,
                        compact_every=2).awaitTermination()
    cols = ["team_id", "team", "games_played", "wins", "avg_margin", "home_avg_margin", "away_avg_margin"]
    assert _rows(ls.current_team_stats(spark, out), cols) == _rows(league.team_table(_all_games(spark)), cols)
    assert spark.read.parquet(f"{out}/team_stats/base/commits").count() == 1


@pytest.mark.parametrize("start", [ls.start_team_stats, ls.start_rankings])
def test_team_streams_hold_no_state_in_memory(spark, scratch, start):
    _drop(spark, f"{scratch}/landing", 0)
    query = start(ls.read_games_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 2 and not query.lastProgress["stateOperators"]


def test_schedule_stream_keeps_pairs_in_files_and_compacts_them(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i in range(3):
        _drop(spark, landing, i)
    query = ls.start_sos(ls.read_games_stream(spark, f"{landing}/*", max_files_per_trigger=1), out, compact_every=2)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    cols = ["team_id", "team", "rating_shrunk", "rating_sos"]
    assert _rows(ls.current_sos(spark, out), cols) == _rows(league.full_ratings(_all_games(spark)), cols)
    assert spark.read.parquet(f"{out}/pairs/base/commits").count() == 1


def test_upload_stream_waits_for_late_headers(spark, scratch):
    # made-up upload: the data lines of file 1 arrive one drop before its header
    files = [
        [(1, 10, "Train.csv", 2, "Ash,Birch,3,1", None), (2, 10, "Derbies.csv", 1, "Team1,Team2", None)],
        [(1, 10, "Train.csv", 1, "HomeTeam,AwayTeam,HomePts,AwayPts", None), (1, 10, "Train.csv", 3, "Birch,Ash,NA,2", None)],
        [(1, 10, "Train.csv", 4, "Cedar,Ash,4,4\r", None), (3, 11, "Train.csv", 1, "HomeTeam,AwayTeam", None),
         (3, 11, "Train.csv", 2, "Ash,Birch", None)],
    ]
    landing, out = f"{scratch}/lines", f"{scratch}/out"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/drop={i}")
        if i == 1:
            us.start_upload_ingest(us.read_lines_stream(spark, f"{landing}/*", 1), out).awaitTermination()
    us.start_upload_ingest(us.read_lines_stream(spark, f"{landing}/*", 1), out).awaitTermination()
    got = sorted(tuple(r) for r in us.ingested_games(spark, out).collect())
    all_lines = up.clean_lines(spark.createDataFrame([r for f in files for r in f], UPLOAD_LINES_SCHEMA))
    want = sorted(tuple(r) for r in up.game_rows(all_lines, up.file_layouts(all_lines)).collect())
    assert got == want and len(got) == 3
    rejected = [r.file_id for r in spark.read.parquet(f"{out}/rejected").collect()]
    assert rejected == [3]
