"""Headed CSV files conformed by header alias, and the signed margin step."""

import os

import pytest

from league_rows import GAME_COLUMNS, MATCHUP_COLUMNS
from rivalry.operators import predict as pr
from rivalry.plans import league, runs
from rivalry.sources import csv_files as cf


def _write(scratch, name, text):
    path = f"{scratch}/{name}"
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_games_csv_by_alias_in_name_mode(spark, scratch):
    # made-up games file: alias headers, an unparseable score, a quoted comma
    path = _write(scratch, "Train.csv",
                  'Home Team,away-team,HOME_PTS,Away Score\r\nAsh,Birch,30,20\r\nAsh,Birch,abc,15\r\n'
                  '"Birch, B",Ash,NA,10\r\n')
    games = cf.read_games_csv(spark, path)
    assert games.columns[:4] == ["home_team", "away_team", "home_score", "away_score"]
    assert not cf.id_mode(games)
    assert "Home Team" in games.columns and "away-team" in games.columns
    rows = games.collect()
    assert rows[1].home_score is None and rows[1].away_score == 15.0
    assert rows[2].home_team == "Birch, B" and rows[2].home_score is None
    stats = {r.team: r for r in league.team_table(cf.to_games(games), key="team").collect()}
    assert stats["Ash"].games_played == 3


def test_alias_priority_and_missing_role(spark, scratch):
    # made-up matchups file where both "id" and "GameID" are present
    path = _write(scratch, "Derbies.csv", "id,GameID,Team A,Team B,Team1_WinMargin\n1,101,Ash,Birch,\n")
    m = cf.read_matchups_csv(spark, path).first()
    assert m.match_id == "101" and m.team1 == "Ash" and m.team2 == "Birch"
    bad = spark.createDataFrame([("Ash", "Birch", "3")], "HomeTeam string, AwayTeam string, HomePts string")
    with pytest.raises(ValueError, match="away_score"):
        cf.conform_games(bad)


def test_one_id_column_means_name_mode(spark):
    df = spark.createDataFrame([("1", "Ash", "Birch", "3", "1")],
                               "HomeID string, HomeTeam string, AwayTeam string, HomePts string, AwayPts string")
    games = cf.conform_games(df)
    assert not cf.id_mode(games)
    assert cf.to_games(games).first().home_id is None


def test_signed_margin_replaces_a_stale_column(spark):
    df = spark.createDataFrame([("A", "B", "B", 2.5, None), ("A", "B", "A", 0.0, 9.0)],
                               "Team1 string, Team2 string, PredictedWinner string, PredictedMargin double, Team1_WinMargin double")
    got = [r.Team1_WinMargin for r in pr.signed_margin(df).collect()]
    assert got == [-2.5, 0.0] and str(got[1]) == "0.0"
    with pytest.raises(ValueError):
        pr.signed_margin(df.drop("PredictedMargin"))


# made-up league in files: padded, quoted and broken names, aliases in odd order, junk cells, CRLF line ends
GAMES_FILE = ('Away Team,GameID,homeid,AwayID,HomeTeam,home-pts,AwayPts,HomeTeam\r\n'
              'Birch,2,1,2,ignored,30,20," Ash, Jr "\r\n'
              '"Two\nLines",1,2,3,ignored,25,2.5e1,"Bir""ch"""\r\n'
              '" Ash, Jr ",3,3,1,ignored,NA,24,"Two\nLines"\r\n')
MATCHUPS_FILE = ('Team B,id,GameID,Team A,Team1_ID,Team2_ID,Team1_WinMargin\n'
                 'Birch,x,m-1,"Two\nLines",3,2,\n'
                 'None,y,007," Ash, Jr ",1,,\n')


def test_run_from_two_files(spark, scratch):
    games = [(2, 1, " Ash, Jr ", 2, "Birch", 30.0, 20.0), (1, 2, 'Bir"ch"', 3, "Two\nLines", 25.0, 25.0),
             (3, 3, "Two\nLines", 1, " Ash, Jr ", None, 24.0)]
    matchups = [("m-1", 3, "Two\nLines", 2, "Birch"), ("007", 1, " Ash, Jr ", None, None)]
    for settings in (runs.RunSettings(), runs.RunSettings(model_type="linear", rating_col="rating_sos")):
        expected = runs.run(spark.createDataFrame(games, GAME_COLUMNS),
                            spark.createDataFrame(matchups, MATCHUP_COLUMNS.replace("match_id long", "match_id string")), settings)
        got = runs.run_csv_files(spark, _write(scratch, "Train.csv", GAMES_FILE), _write(scratch, "Derbies.csv", MATCHUPS_FILE),
                                 settings, f"{scratch}/out", "20270110_120000")
        assert dict(got.dtypes)["GameID"] == "string"
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.predictions.collect()))
    assert {r.GameID for r in runs.read_predictions_csv(spark, f"{scratch}/out/latest/predictions_csv").collect()} == {"m-1", "007"}
    assert {r.Team for r in runs.read_rankings(spark, f"{scratch}/out/latest/rankings").collect()} == {" Ash, Jr ", 'Bir"ch"', "Two\nLines"}


def test_run_stops_before_writing_when_a_column_is_missing(spark, scratch):
    bad = _write(scratch, "Bad.csv", "HomeTeam,AwayTeam,HomePts\nAsh,Birch,3\n")
    with pytest.raises(ValueError, match=r"away_score.*awaypts.*HomePts"):
        runs.run_csv_files(spark, bad, _write(scratch, "Derbies.csv", MATCHUPS_FILE), runs.RunSettings(), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_files_without_ids_run_by_name(spark, scratch):
    games = _write(scratch, "Train.csv", "HomeTeam,AwayTeam,HomePts,AwayPts\nAsh,Birch,30,20\nBirch,Ash,10,12\n")
    matchups = _write(scratch, "Test.csv", "Home,Away\n Ash ,Birch\n")
    row = runs.run_csv_files(spark, games, matchups, runs.RunSettings(), f"{scratch}/out").first()
    # Ash leads by 10 and 2 points in two games: 6 a game, shrunk by 2 / 7
    assert (row.GameID, row.Team1, row.PredictedWinner, row.PredictedMargin) == (None, " Ash ", " Ash ", 3.43)
