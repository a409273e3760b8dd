"""Input that once went wrong: huge ids, odd scores, stray quotes, files without a header, runs without rows or ids."""

import pytest
from pyspark.sql import functions as F

from rivalry.functions.csvtext import csv_fields, strip_carriage_return
from rivalry.functions.numbers import lenient_id, lenient_integral
from rivalry.operators import stats
from rivalry.operators.team_rows import team_rows
from rivalry.plans import runs
from rivalry.sources import uploads
from rivalry.sources.csv_files import read_games_csv
from rivalry.sources.tables import UPLOAD_LINES_SCHEMA, read_games


def _values(spark, texts, fn):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fn(F.col("t"))).collect()]


def test_ids_are_exact(spark):
    texts = ["9007199254740993", "9210000000000000000", "68.0", "2.5", "1e2", "1e30", " 7 ", "x"]
    assert _values(spark, texts, lenient_id) == [9007199254740993, 9210000000000000000, 68, None, 100, None, 7, None]
    assert _values(spark, ["1e30", "2.5"], lenient_integral) == [1e30, None]


@pytest.mark.parametrize("line, fields", [
    ('Ash,O"Brien,3,1', ["Ash", 'O"Brien', "3", "1"]),
    ('"a,b",,"say ""hi""",', ["a,b", "", 'say "hi"', ""]),
    ("", [""]),
    (",".join(['"x,y"'] * 20_000), ["x,y"] * 20_000),
])
def test_fields_of_a_line(spark, line, fields):
    assert _values(spark, [line], csv_fields) == [fields]


def test_one_carriage_return_goes(spark):
    assert _values(spark, ["a\r", "a\r\r", "a"], strip_carriage_return) == ["a", "a\r", "a"]


def test_a_file_without_header_is_rejected(spark):
    rows = [(1, 5, "Train.csv", 1, "", None), (1, 5, "Train.csv", 2, "a,b", None)]
    layouts = uploads.file_layouts(uploads.clean_lines(spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)))
    assert [(r.file_id, r.headers) for r in uploads.rejected_files(layouts).collect()] == [(1, [])]
    assert [(r.batch_id, r.status) for r in uploads.batch_choice(layouts).collect()] == [(5, "no_matchup_file")]


def test_equal_headers_take_the_last_column(spark, scratch):
    spark.createDataFrame([("HomeTeam,hometeam,AwayTeam,HomePts,AwayPts",), ("old,Ash,Birch,3,NaN",)], "v string") \
        .coalesce(1).write.text(f"{scratch}/games")
    assert [(r.home_team, r.home_score, r.away_score) for r in read_games_csv(spark, f"{scratch}/games").collect()] == [("Ash", 3.0, None)]


def _league(spark, folder, games, matchups):
    games.write.parquet(f"{folder}/games.parquet")
    matchups.write.parquet(f"{folder}/matchups.parquet")


def test_scores_that_are_no_numbers_are_missing(spark, scratch, small_games):
    small_games.withColumn("home_pts", F.when(F.col("game_id") == 1, float("nan")).otherwise(F.col("home_pts"))).write.parquet(f"{scratch}/g")
    assert [r.home_pts for r in read_games(spark, f"{scratch}/g").filter("game_id = 1").collect()] == [None]


@pytest.mark.parametrize("model", ["baseline", "linear"])
def test_runs_without_ids_or_rows(spark, scratch, small_games, small_matchups, model):
    settings = runs.RunSettings(model_type=model)
    _league(spark, f"{scratch}/names", small_games.drop("home_id", "away_id"), small_matchups)
    assert runs.run_and_publish(spark, f"{scratch}/names", settings, f"{scratch}/out", "20270101_000000").count() == 5
    _league(spark, f"{scratch}/none", small_games, small_matchups.limit(0))
    assert runs.run_and_publish(spark, f"{scratch}/none", settings, f"{scratch}/out2", "20270101_000000").count() == 0


def test_export_keeps_names_as_written(spark, scratch):
    names = ["", "two\nlines", 'a "quoted", name', " padded "]
    rows = [(i, n, n, n, 1.0, 1.0) for i, n in enumerate(names)]
    runs.write_predictions_csv(spark.createDataFrame(rows, "GameID long, Team1 string, Team2 string, PredictedWinner string, PredictedMargin double, Team1_WinMargin double"), f"{scratch}/p")
    assert [r.Team1 for r in runs.read_predictions_csv(spark, f"{scratch}/p").orderBy("GameID").collect()] == names


def test_raw_team_rows_are_hashed_not_sorted(small_games):
    plan = stats.team_stats(team_rows(small_games))._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate" in line][-1]  # the lowest in the tree reads the raw rows
    assert "HashAggregate" in first
