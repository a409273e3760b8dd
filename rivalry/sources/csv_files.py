"""Headed CSV files of games or matchups, conformed to the canonical columns.

``read_games_csv`` and ``read_matchups_csv`` read a folder of CSV files that
share one header with Spark's reader, every column as text and missing-value
tokens as nulls.  ``conform_games`` and ``conform_matchups`` then map headers
to canonical roles by alias priority and coerce numbers leniently; they accept
any DataFrame, for example one read from a table with custom column names.
A missing required role raises ``ValueError`` naming the aliases expected and
the columns found.  Source columns are kept, except those replaced by a
canonical column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.functions.csvtext import missing_to_null
from rivalry.functions.numbers import lenient_double, lenient_id
from rivalry.sources.uploads import (
    GAME_REQUIRED,
    GAME_ROLE_ALIASES,
    MATCHUP_REQUIRED,
    MATCHUP_ROLE_ALIASES,
)


# a games file may number its games; the names of such a column are those of a matchup's id
GAME_FILE_ALIASES = {**GAME_ROLE_ALIASES, "game_id": MATCHUP_ROLE_ALIASES["match_id"]}


def normalized(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def resolve_roles(columns: list[str], aliases: dict[str, list[str]], required: list[str], table: str) -> dict[str, int]:
    """Role -> column position: the first alias present wins; among equal headers the last wins."""
    norm = [normalized(c) for c in columns]
    found: dict[str, int] = {}
    for role, names in aliases.items():
        for alias in names:
            hits = [i for i, n in enumerate(norm) if n == alias]
            if hits:
                found[role] = hits[-1]
                break
    missing = [r for r in required if r not in found]
    if missing:
        expected = {r: aliases[r] for r in missing}
        raise ValueError(f"{table}: cannot find required column(s) {missing}; "
                         f"expected one of {expected}; found columns {list(columns)}")
    return found


def _conform(df: DataFrame, aliases, required, numbers: dict[str, str], table: str) -> DataFrame:
    roles = resolve_roles(df.columns, aliases, required, table)
    # rename positionally first: column names are case-insensitive in Spark
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    canonical = {}
    for role, pos in roles.items():
        col = F.col(f"_c{pos}").cast("string")
        kind = numbers.get(role)
        if kind == "double":
            canonical[role] = lenient_double(col)
        elif kind == "long":
            canonical[role] = lenient_id(col)
        else:
            canonical[role] = F.col(f"_c{pos}")
    taken = {r.lower() for r in canonical}
    kept = [F.col(f"_c{i}").alias(name) for i, name in enumerate(df.columns) if name.lower() not in taken]
    return positional.select(*[c.alias(r) for r, c in canonical.items()], *kept)


def conform_games(df: DataFrame) -> DataFrame:
    """Games with canonical ``home_team, away_team, home_score, away_score`` and optional team and game ids."""
    numbers = {"home_score": "double", "away_score": "double", "home_id": "long", "away_id": "long", "game_id": "long"}
    return _conform(df, GAME_FILE_ALIASES, GAME_REQUIRED, numbers, "games")


def conform_matchups(df: DataFrame) -> DataFrame:
    """Matchups with canonical ``team1, team2`` and optional ``match_id`` (as read) and ids."""
    numbers = {"team1_id": "long", "team2_id": "long"}
    return _conform(df, MATCHUP_ROLE_ALIASES, MATCHUP_REQUIRED, numbers, "matchups")


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Every column as text, white space kept, missing-value tokens as nulls.

    ``line_breaks`` says that quoted cells may hold line breaks.  Each file is then read by one task;
    without it, Spark splits large files.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": line_breaks}
    header = spark.read.options(**options).csv(path).first()  # read as data: Spark would rename equal headers
    names = [name if name is not None else f"_c{i}" for i, name in enumerate(header or [])]
    schema = ", ".join(f"_c{i} string" for i in range(len(names)))
    positional = spark.read.options(**options).option("header", "true").schema(schema).csv(path)
    return positional.select(*[missing_to_null(F.col(f"_c{i}")).alias(n) for i, n in enumerate(names)])


def read_games_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    return conform_games(read_csv_text(spark, path, line_breaks))


def read_matchups_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    return conform_matchups(read_csv_text(spark, path, line_breaks))


def id_mode(games: DataFrame) -> bool:
    """Teams are keyed by id only when both id columns are present."""
    return {"home_id", "away_id"} <= set(games.columns)


def _column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    return (F.col(name) if name in df.columns else F.lit(None).cast(kind)).alias(name)


def to_games(conformed: DataFrame) -> DataFrame:
    """Conformed games in the operators' columns.

    Ids are kept only when both id columns exist (id mode); otherwise teams are
    keyed by name.  Game ids order the name choice for a team id; without them
    the smallest name on the home side is taken.
    """
    ids = id_mode(conformed)
    return conformed.select(
        _column_or_null(conformed, "game_id", "bigint"),
        (F.col("home_id") if ids else F.lit(None).cast("bigint")).alias("home_id"),
        F.col("home_team"),
        (F.col("away_id") if ids else F.lit(None).cast("bigint")).alias("away_id"),
        F.col("away_team"),
        F.col("home_score").alias("home_pts"),
        F.col("away_score").alias("away_pts"),
    )


def to_matchups(conformed: DataFrame) -> DataFrame:
    """Conformed matchups in the operators' columns; match ids stay text, missing columns are null."""
    kinds = {"match_id": "string", "team1_id": "bigint", "team1": "string", "team2_id": "bigint", "team2": "string"}
    return conformed.select(*[_column_or_null(conformed, name, kind) for name, kind in kinds.items()])
