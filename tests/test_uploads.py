"""The upload ingest against a brute-force Python reading of the same lines."""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from rivalry.plans import upload_jobs
from rivalry.sources import uploads as up
from rivalry.sources.tables import UPLOAD_LINES_SCHEMA, read_upload_lines

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_number(text, integral):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.match(t):
        return None
    v = float(t)
    if not math.isfinite(v) or (integral and v != math.floor(v)):
        return None
    return v


def py_roles(headers, train):
    aliases = up.GAME_ROLE_ALIASES if train else up.MATCHUP_ROLE_ALIASES
    norm = [h.strip().lower().replace(" ", "_").replace("-", "_") for h in headers]
    found = {}
    for role, names in aliases.items():
        for name in names:
            hits = [i for i, n in enumerate(norm) if n == name]
            if hits:
                found[role] = hits[-1] + 1
                break
    return found


def py_ingest(rows):
    """Brute-force reading: {file_id: (name, batch, roles, [(line_no, fields)])}."""
    files = {}
    for r in rows:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line == "":
            continue
        f = files.setdefault(r["file_id"], [r["file_name"], r["batch_id"], None, []])
        fields = next(csv.reader([line]))
        if r["line_no"] == 1:
            f[2] = fields
        else:
            f[3].append((r["line_no"], fields))
    return files


def py_game_rows(files):
    out = {}
    for fid, (name, batch, headers, lines) in files.items():
        if name != "Train.csv" or headers is None:
            continue
        roles = py_roles(headers, True)
        if not set(up.GAME_REQUIRED) <= set(roles):
            continue
        id_mode = "home_id" in roles and "away_id" in roles

        def cell(fields, role):
            pos = roles.get(role)
            if pos is None or pos > len(fields):
                return None
            v = fields[pos - 1]
            return None if v in MISSING else v

        for line_no, fields in lines:
            hid = py_number(cell(fields, "home_id"), True) if id_mode else None
            aid = py_number(cell(fields, "away_id"), True) if id_mode else None
            out[(fid, line_no)] = (
                batch, id_mode, None if hid is None else int(hid), cell(fields, "home_team"),
                None if aid is None else int(aid), cell(fields, "away_team"),
                py_number(cell(fields, "home_score"), False), py_number(cell(fields, "away_score"), False),
            )
    return out


# Made-up upload folders for the test: alias headers, quoted commas, CRLF
# endings, a blank last line, junk cells and a file missing a required column.
MADE_UP = [
    (1, 10, "Train.csv", ["Home Team,away-team,HOME_PTS,Away Score\r", "Ash,Birch,30,20\r",
                          "Ash,Birch,abc,15\r", "Birch,Ash,10,10\r", "\r"]),
    (2, 10, "Derbies.csv", ["id,GameID,Team A,Team B", "7,101,Ash,Birch", "8,102,\"Birch, Jr\",Ash"]),
    (3, 11, "Train.csv", ["HomeID,HomeTeam,AwayID,AwayTeam,HomePts,AwayPts,Extra",
                          "1, Ash ,2,\"Birch \"\"B\"\"\",+3,1e2,x", "68.0,NA,2.5,Cedar, 12 ,1d,y",
                          "0x10,#N/A,3,Dogwood,1,000"]),
    (4, 11, "Test.csv", ["Team1,Team2,Team1_ID,Team2_ID", "Ash,Birch,1,2"]),
    (5, 12, "Train.csv", ["HomeTeam,AwayTeam,HomePts", "Ash,Birch,3"]),
    (6, 12, "Predictions.csv", ["Team1,Team2", "Ash,Birch"]),
    (7, 13, "Test.csv", ["TeamA,TeamB", "Ash,Birch"]),
    (8, 13, "Predictions.csv", ["home,away,match_id,gameid", "Ash,Birch,9,10"]),
]


@pytest.fixture(scope="module")
def made_up_lines(spark):
    rows = [(fid, batch, name, i + 1, line, None) for fid, batch, name, lines in MADE_UP
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)


def test_game_rows_match_brute_force_on_made_up_files(made_up_lines):
    lines = up.clean_lines(made_up_lines)
    got = {(r.file_id, r.line_no): (r.batch_id, r.id_mode, r.home_id, r.home_team, r.away_id, r.away_team,
                                    r.home_score, r.away_score)
           for r in up.game_rows(lines, up.file_layouts(lines)).collect()}
    want = py_game_rows(py_ingest([r.asDict() for r in made_up_lines.collect()]))
    assert got == want
    assert got[(1, 3)][6] is None and got[(1, 3)][7] == 15.0
    assert got[(3, 2)][2:] == (1, " Ash ", 2, 'Birch "B"', 3.0, 100.0)
    assert got[(3, 3)][2] == 68 and got[(3, 3)][4] is None and got[(3, 3)][7] is None


def test_header_roles_take_alias_priority_and_last_duplicate(made_up_lines):
    roles = {(r.file_id, r.role): (r.header, r.position)
             for r in up.header_roles(up.file_headers(up.clean_lines(made_up_lines))).collect()}
    assert roles[(2, "match_id")] == ("GameID", 2)
    assert roles[(8, "match_id")] == ("gameid", 4)
    assert roles[(1, "away_team")] == ("away-team", 2)


def test_rejected_files_and_batch_choice(made_up_lines):
    layouts = up.file_layouts(up.clean_lines(made_up_lines))
    rejected = {r.file_id: r.missing_roles for r in up.rejected_files(layouts).collect()}
    assert rejected == {5: ["away_score"]}
    choice = {r.batch_id: (r.train_file_id, r.derby_file_id, r.status) for r in up.batch_choice(layouts).collect()}
    assert choice == {10: (1, 2, "ok"), 11: (3, 4, "ok"), 12: (5, 6, "rejected_file"), 13: (None, 7, "no_train_file")}


def test_matchup_rows_keep_match_id_text(made_up_lines):
    lines = up.clean_lines(made_up_lines)
    rows = {(r.file_id, r.line_no): r for r in up.matchup_rows(lines, up.file_layouts(lines)).collect()}
    assert rows[(2, 3)].match_id == "102" and rows[(2, 3)].team1 == "Birch, Jr"
    assert rows[(4, 2)].id_mode and rows[(4, 2)].team2_id == 2
    assert rows[(8, 2)].match_id == "10"


def test_cell_values_cover_every_found_role(made_up_lines):
    lines = up.clean_lines(made_up_lines)
    cells = {(r.file_id, r.line_no, r.role): (r.text, r.number)
             for r in up.cell_values(lines, up.file_layouts(lines)).collect()}
    assert cells[(3, 2, "home_score")] == ("+3", 3.0)
    assert cells[(3, 4, "home_id")] == ("0x10", None)
    assert cells[(3, 4, "home_team")] == (None, None)
    assert cells[(2, 2, "team1")] == ("Ash", None)


def test_game_rows_match_brute_force_on_tables(spark, data_root):
    path = f"{data_root}/sf0.001/upload_lines.parquet"
    raw = read_upload_lines(spark, path)
    lines = up.clean_lines(raw)
    got = {(r.file_id, r.line_no): (r.batch_id, r.id_mode, r.home_id, r.home_team, r.away_id, r.away_team,
                                    r.home_score, r.away_score)
           for r in up.game_rows(lines, up.file_layouts(lines)).collect()}
    want = py_game_rows(py_ingest([r.asDict() for r in raw.collect()]))
    assert got == want


def test_file_rankings_are_complete_per_file(spark, data_root):
    ranks = upload_jobs.file_rankings(read_upload_lines(spark, f"{data_root}/sf0.001/upload_lines.parquet"))
    per_file = ranks.groupBy("file_id").agg(F.count("*").alias("n"), F.min("Rank").alias("lo"),
                                           F.max("Rank").alias("hi"), F.countDistinct("Rank").alias("d")).collect()
    assert per_file
    for r in per_file:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_salted_line_join_equals_plain(spark, data_root):
    raw = read_upload_lines(spark, f"{data_root}/sf0.001/upload_lines.parquet")
    lines = up.clean_lines(raw)
    layouts = up.file_layouts(lines)
    plain = sorted(tuple(r) for r in up.game_rows(lines, layouts).collect())
    salted = sorted(tuple(r) for r in up.game_rows(lines, layouts, hot_rows=1).collect())
    assert salted == plain and plain
