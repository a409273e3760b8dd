"""End-to-end runs: publishing, reruns, exports and batched run requests."""

import pytest
from pyspark.sql import functions as F

from league_rows import MATCHUP_COLUMNS
from rivalry.operators import predict as pr
from rivalry.plans import league, runs
from rivalry.sources.tables import MissingColumnsError, read_games


def test_publish_history_replaces_a_rerun_stamp(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    for stamp in ("20270110_120000", "20270110_130000", "20270110_120000"):
        runs.run_and_publish(spark, root, runs.RunSettings(), scratch, stamp)
    hist = spark.read.parquet(f"{scratch}/history/predictions")
    per_stamp = {r.run_id: r["count"] for r in hist.groupBy(F.col("run_id").cast("string").alias("run_id")).count().collect()}
    n = spark.read.parquet(f"{root}/matchups.parquet").count()
    assert per_stamp == {"20270110_120000": n, "20270110_130000": n}
    latest = runs.read_predictions_csv(spark, f"{scratch}/latest/predictions_csv")
    assert latest.count() == n
    ranks = runs.read_rankings(spark, f"{scratch}/latest/rankings")
    assert ranks.columns == ["Rank", "Team", "Rating"]


def test_csv_export_keeps_white_space_and_quotes(spark, small_games, scratch):
    # made-up team names with padding, commas and quotes
    matchups = spark.createDataFrame(
        [(1, 1, " Ash, Jr ", 2, 'Birch "B"'), (2, 3, "Cedar", 4, "Dogwood\t")], MATCHUP_COLUMNS)
    preds = pr.predict_baseline(matchups, league.shrunk_ratings(small_games))
    runs.write_predictions_csv(preds, f"{scratch}/csv")
    back = {r.GameID: r for r in runs.read_predictions_csv(spark, f"{scratch}/csv").collect()}
    assert back["1"].Team1 == " Ash, Jr " and back["1"].Team2 == 'Birch "B"'
    assert back["2"].Team2 == "Dogwood\t"
    for r in back.values():
        assert "E" not in r.PredictedMargin and r.Team1_WinMargin != "-0.0"
        float(r.PredictedMargin)
    text = "".join(spark.read.text(f"{scratch}/csv").rdd.map(lambda r: r.value + "\n").collect())
    assert text.startswith("GameID,Team1,Team2,PredictedWinner,PredictedMargin,Team1_WinMargin")


def test_missing_required_column_stops_the_run(spark, scratch, small_games):
    small_games.drop("away_pts").write.parquet(f"{scratch}/games.parquet")
    with pytest.raises(MissingColumnsError, match="away_pts"):
        read_games(spark, f"{scratch}/games.parquet")


def test_invalid_settings_are_refused(small_games, small_matchups):
    with pytest.raises(ValueError):
        runs.run(small_games, small_matchups, runs.RunSettings(model_type="elo"))
