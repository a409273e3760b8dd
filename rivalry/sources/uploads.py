"""Ingest of CSV files uploaded line by line: header roles, cell values, game and matchup rows.

Upload folders (batches) hold a training file of played games (``Train.csv``)
and one or more matchup files.  Headers vary: case, spaces, hyphens, aliases,
column order and extra columns.  The ingest

1. cleans lines (one trailing carriage return removed, empty lines ignored),
2. splits the header line of each file into fields and resolves each canonical
   role to a column by alias priority (the last of several equal headers wins),
3. builds one *layout* row per file: headers, role positions, missing required
   roles, whether ids are present,
4. joins every data line with its file's layout and cuts the role cells out,
   turning missing-value tokens into nulls and coercing numbers leniently.

The layout is one row per file, so the only large join is lines with layouts on
``file_id``; a file holding a large share of all lines is salted by line number,
found from the line counts the layouts carry.  Everything is a Spark expression; no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivalry.functions.csvtext import csv_fields, missing_to_null, strip_carriage_return
from rivalry.functions.numbers import lenient_double, lenient_id, lenient_integral
from rivalry.functions.text import normalize_header
from rivalry.operators import skew

TRAIN_FILE = "Train.csv"
# Matchup file names in the order a run prefers them.
MATCHUP_FILES = ["Derbies.csv", "Test.csv", "Predictions.csv"]

# Roles of a games file and their normalised header aliases, in priority order.
GAME_ROLE_ALIASES = {
    "home_team": ["hometeam", "home_team"],
    "away_team": ["awayteam", "away_team"],
    "home_score": ["homepts", "home_pts", "homescore", "home_score"],
    "away_score": ["awaypts", "away_pts", "awayscore", "away_score"],
    "home_id": ["homeid", "home_id"],
    "away_id": ["awayid", "away_id"],
}
# Roles of a matchup file and their normalised header aliases, in priority order.
MATCHUP_ROLE_ALIASES = {
    "team1": ["team1", "teama", "home", "team_a"],
    "team2": ["team2", "teamb", "away", "team_b"],
    "match_id": ["gameid", "matchid", "id", "game_id", "match_id"],
    "team1_id": ["team1id", "team1_id"],
    "team2_id": ["team2id", "team2_id"],
}
GAME_REQUIRED = ["home_team", "away_team", "home_score", "away_score"]
MATCHUP_REQUIRED = ["team1", "team2"]

SCORE_ROLES = {"home_score", "away_score"}
ID_ROLES = {"home_id", "away_id", "team1_id", "team2_id"}
ALL_ROLES = list(GAME_ROLE_ALIASES) + list(MATCHUP_ROLE_ALIASES)

GAMES_KIND, MATCHUPS_KIND = "games", "matchups"


def file_kind(file_name: Column) -> Column:
    return F.when(file_name == TRAIN_FILE, F.lit(GAMES_KIND)).otherwise(F.lit(MATCHUPS_KIND))


def clean_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines without their trailing carriage return; empty lines dropped, except a first line, which stands for its file."""
    return (
        upload_lines.select("file_id", "batch_id", "file_name", "line_no",
                            strip_carriage_return(F.col("line")).alias("line"))
        .filter((F.col("line") != "") | (F.col("line_no") == 1))
    )


def alias_table(spark) -> DataFrame:
    """Fixed table ``(kind, role, alias, priority)``; a few dozen rows, safe to broadcast."""
    rows = [(GAMES_KIND, role, alias, i) for role, aliases in GAME_ROLE_ALIASES.items() for i, alias in enumerate(aliases)]
    rows += [(MATCHUPS_KIND, role, alias, i) for role, aliases in MATCHUP_ROLE_ALIASES.items()
             for i, alias in enumerate(aliases)]
    return spark.createDataFrame(rows, "kind string, role string, alias string, priority int")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, batch_id, file_name, kind, headers``."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_id", "batch_id", "file_name", file_kind(F.col("file_name")).alias("kind"),
        F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(csv_fields(F.col("line"))).alias("headers"),
    )


def header_roles(headers: DataFrame) -> DataFrame:
    """One row per found role: ``file_id, file_name, role, header, position`` (1-based)."""
    spark = headers.sparkSession
    cols = headers.select("file_id", "file_name", "kind", F.posexplode("headers").alias("pos0", "header"))
    aliases = F.broadcast(alias_table(spark).withColumnRenamed("alias", "norm"))
    matched = cols.withColumn("norm", normalize_header(F.col("header"))).join(aliases, ["kind", "norm"])
    best = F.min(F.struct(F.col("priority"), (-F.col("pos0")).alias("neg_pos"), F.col("header")))
    return (
        matched.groupBy("file_id", "file_name", "role").agg(best.alias("_best"))
        .select("file_id", "file_name", "role", F.col("_best.header").alias("header"),
                (1 - F.col("_best.neg_pos")).cast("int").alias("position"))
    )


def _required(kind: Column) -> Column:
    return F.when(kind == GAMES_KIND, F.array(*[F.lit(r) for r in GAME_REQUIRED])) \
        .otherwise(F.array(*[F.lit(r) for r in MATCHUP_REQUIRED]))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: headers, a ``pos_<role>`` column per role, missing roles, id mode and line count."""
    headers = file_headers(lines)
    roles = header_roles(headers)
    positions = roles.groupBy("file_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("position"))).alias(f"pos_{r}") for r in ALL_ROLES]
    )
    line_counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    layout = headers.join(positions, "file_id", "left").join(line_counts, "file_id", "left")
    found = F.array_compact(F.array(*[F.when(F.col(f"pos_{r}").isNotNull(), F.lit(r)) for r in ALL_ROLES]))
    missing = F.array_sort(F.array_except(_required(F.col("kind")), found))
    id_mode = F.when(
        F.col("kind") == GAMES_KIND, F.col("pos_home_id").isNotNull() & F.col("pos_away_id").isNotNull()
    ).otherwise(F.col("pos_team1_id").isNotNull() & F.col("pos_team2_id").isNotNull())
    return layout.withColumns({
        "missing_roles": missing,
        "accepted": F.size(missing) == 0,
        "id_mode": id_mode,
    })


def _cell(fields: Column, role: str) -> Column:
    pos = F.col(f"pos_{role}")
    return F.when(pos.isNotNull(), missing_to_null(F.try_element_at(fields, pos)))


def _id_cell(fields: Column, role: str) -> Column:
    """An id cell as a whole number, only for files in id mode."""
    return F.when(F.col("id_mode"), lenient_id(_cell(fields, role)))


def data_lines(lines: DataFrame, layouts: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Data lines (line 2 on) joined with their file layout, fields split.

    Files holding a large share of all lines (known from the layouts' line
    counts) are salted by line number, so one huge file is parsed by many tasks.
    """
    hot = skew.hot_keys_from_counts(layouts.select("file_id", "n_lines"), "file_id", "n_lines", min_rows=hot_rows)
    data = lines.filter(F.col("line_no") > 1).select("file_id", "line_no", "line")
    joined = skew.salted_lookup(data, layouts.drop("headers", "n_lines"), "file_id", "file_id", hot, "line_no", "inner")
    return joined.withColumn("_fields", csv_fields(F.col("line")))


def cell_values(lines: DataFrame, layouts: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """One row per data line and found role: ``file_id, line_no, role, text, number``."""
    rows = data_lines(lines, layouts, hot_rows)
    cells = []
    for role in ALL_ROLES:
        text = _cell(F.col("_fields"), role)
        if role in SCORE_ROLES:
            number = lenient_double(text)
        elif role in ID_ROLES:
            number = lenient_integral(text)
        else:
            number = F.lit(None).cast("double")
        kind = GAMES_KIND if role in GAME_ROLE_ALIASES else MATCHUPS_KIND
        present = F.col(f"pos_{role}").isNotNull() & (F.col("kind") == kind)
        cells.append(F.when(present, F.struct(F.lit(role).alias("role"), text.alias("text"), number.alias("number"))))
    return rows.select("file_id", "line_no", F.inline(F.array_compact(F.array(*cells))))


def game_rows(lines: DataFrame, layouts: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Canonical game rows of accepted training files (scores and ids coerced leniently)."""
    accepted = layouts.filter((F.col("file_name") == TRAIN_FILE) & F.col("accepted"))
    rows = data_lines(lines, accepted, hot_rows)
    f = F.col("_fields")
    return rows.select(
        "file_id", "batch_id", "line_no", "id_mode",
        _id_cell(f, "home_id").alias("home_id"), _cell(f, "home_team").alias("home_team"),
        _id_cell(f, "away_id").alias("away_id"), _cell(f, "away_team").alias("away_team"),
        lenient_double(_cell(f, "home_score")).alias("home_score"),
        lenient_double(_cell(f, "away_score")).alias("away_score"),
    )


def matchup_rows(lines: DataFrame, layouts: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Canonical matchup rows of accepted matchup files; the match id stays text."""
    accepted = layouts.filter(F.col("file_name").isin(*MATCHUP_FILES) & F.col("accepted"))
    rows = data_lines(lines, accepted, hot_rows)
    f = F.col("_fields")
    return rows.select(
        "file_id", "batch_id", "line_no", _cell(f, "match_id").alias("match_id"), "id_mode",
        _id_cell(f, "team1_id").alias("team1_id"), _cell(f, "team1").alias("team1"),
        _id_cell(f, "team2_id").alias("team2_id"), _cell(f, "team2").alias("team2"),
    )


def rejected_files(layouts: DataFrame) -> DataFrame:
    """Training and matchup files lacking a required role, with the roles missing and headers found."""
    return layouts.filter(
        F.col("file_name").isin(TRAIN_FILE, *MATCHUP_FILES) & ~F.col("accepted")
    ).select("file_id", "batch_id", "file_name", "missing_roles", "headers")


def batch_choice(layouts: DataFrame) -> DataFrame:
    """Per folder: the training file, the preferred matchup file, and whether a run can use them."""
    priority = F.array_position(F.array(*[F.lit(n) for n in MATCHUP_FILES]), F.col("file_name"))
    per_batch = layouts.groupBy("batch_id").agg(
        F.min(F.when(F.col("file_name") == TRAIN_FILE, F.col("file_id"))).alias("train_file_id"),
        F.min(F.when(priority > 0, F.struct(priority.alias("p"), F.col("file_id").alias("f")))).alias("_derby"),
    ).withColumn("derby_file_id", F.col("_derby.f"))
    ok = layouts.select("file_id", "accepted")
    t = ok.select(F.col("file_id").alias("train_file_id"), F.col("accepted").alias("_train_ok"))
    d = ok.select(F.col("file_id").alias("derby_file_id"), F.col("accepted").alias("_derby_ok"))
    status = (
        F.when(F.col("train_file_id").isNull(), F.lit("no_train_file"))
        .when(F.col("derby_file_id").isNull(), F.lit("no_matchup_file"))
        .when(~F.col("_train_ok") | ~F.col("_derby_ok"), F.lit("rejected_file"))
        .otherwise(F.lit("ok"))
    )
    return (
        per_batch.join(t, "train_file_id", "left").join(d, "derby_file_id", "left")
        .select("batch_id", "train_file_id", "derby_file_id", status.alias("status"))
    )
