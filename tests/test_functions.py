"""Column functions and a dirty upload carried through to ratings."""

import pytest
from pyspark.sql import functions as F

from rivalry.functions.csvtext import csv_fields, missing_to_null
from rivalry.functions.numbers import lenient_double, lenient_integral, round_half_even_2
from rivalry.functions.text import is_blank, normalize_header, strip_ws
from rivalry.operators import predict as pr
from rivalry.plans import upload_jobs
from rivalry.sources.tables import UPLOAD_LINES_SCHEMA


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_numbers(spark):
    assert _one(spark, ["12", " 12 ", "1e2", "+3", ".5", "72.0"], lenient_double) == [12.0, 12.0, 100.0, 3.0, 0.5, 72.0]
    assert _one(spark, ["abc", "1,000", "1d", "1f", "0x10", "NaN", "1e999", "", None], lenient_double) == [None] * 9
    assert _one(spark, ["68.0", "2.5", "7"], lenient_integral) == [68.0, None, 7.0]


def test_missing_tokens(spark):
    tokens = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
              "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
    assert _one(spark, tokens + ["Na", " NA"], missing_to_null) == [None] * len(tokens) + ["Na", " NA"]


def test_half_even_rounding(spark):
    got = _one(spark, [0.125, 0.285, 1.015, 2.675, 8.345], round_half_even_2, "double")
    assert got == [0.12, 0.28, 1.01, 2.68, 8.35]


def test_narrow_loss_goes_to_team2_with_zero_margins(spark):
    df = spark.createDataFrame([(1, "A", "B", -0.004)], "g long, t1 string, t2 string, m double")
    r = df.select(*pr.outcome(F.col("g"), F.col("t1"), F.col("t2"), F.col("m"))).first()
    assert r.PredictedWinner == "B" and r.PredictedMargin == 0.0
    assert str(r.Team1_WinMargin) == "0.0"


def test_white_space_and_headers(spark):
    assert _one(spark, [" Ash\t", "　Ash ", None], strip_ws) == ["Ash", "Ash", None]
    assert _one(spark, ["", " \t", "a", None], is_blank) == [True, True, False, True]
    assert _one(spark, [" Home Team ", "away-team", "HOME_PTS"], normalize_header) == ["home_team", "away_team", "home_pts"]


def test_csv_fields(spark):
    got = _one(spark, ['a,"b, c","d ""e""",,f '], csv_fields)
    assert got == [["a", "b, c", 'd "e"', "", "f "]]


def test_dirty_upload_to_name_mode_ratings(spark):
    # made-up upload: alias headers, no id columns, an unparseable home score
    lines = ["Home Team,away-team,HOME_PTS,Away Score", "Ash,Birch,30,20", "Ash,Birch,abc,15", "Birch,Ash,10,10"]
    raw = spark.createDataFrame([(1, 1, "Train.csv", i + 1, line, None) for i, line in enumerate(lines)],
                                UPLOAD_LINES_SCHEMA)
    ranks = {r.Team: r for r in upload_jobs.file_rankings(raw).collect()}
    assert ranks["Birch"].Rating == pytest.approx(0.625) and ranks["Ash"].Rating == pytest.approx(-0.625)
    assert ranks["Birch"].Rank == 1 and ranks["Ash"].team_id is None
