"""Declared schemas and readers for the league tables.

Readers check a file's own schema for the required columns first (a metadata
read) and then scan with the declared schema, so a missing required column stops
the job with the names expected and found instead of silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivalry.functions.numbers import finite_or_null

GAMES_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("home_id", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_id", T.LongType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_pts", T.DoubleType()),
    T.StructField("away_pts", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MATCHUPS_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_day", T.StringType()),
    T.StructField("team1_conf", T.StringType()),
    T.StructField("team1_id", T.LongType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2_conf", T.StringType()),
    T.StructField("team2_id", T.LongType()),
    T.StructField("team2", T.StringType()),
    T.StructField("team1_win_margin", T.DoubleType()),
])

RUN_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("rating_col", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("sos_weight", T.DoubleType()),
    T.StructField("sos_iters", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

GAMES_REQUIRED = ["home_team", "away_team", "home_pts", "away_pts"]
MATCHUPS_REQUIRED = ["team1", "team2"]


class MissingColumnsError(ValueError):
    """A table lacks a column the job cannot run without."""


def require_columns(found: list[str], required: list[str], table: str) -> None:
    lower = {c.lower() for c in found}
    missing = [c for c in required if c.lower() not in lower]
    if missing:
        raise MissingColumnsError(
            f"{table}: missing required column(s) {missing}; expected {required}, found {list(found)}"
        )


def _read(spark: SparkSession, path: str, schema: T.StructType, required: list[str], table: str) -> DataFrame:
    require_columns(spark.read.parquet(path).columns, required, table)
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path for a file stream over a table, whether it is one parquet file or a folder of them.

    The file stream source only accepts folders or globs, so the table name is
    given as a one-character glob that matches exactly that path.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Games log with the declared schema; stops if a team or score column is missing."""
    return without_odd_scores(_read(spark, path, GAMES_SCHEMA, GAMES_REQUIRED, "games"))


def without_odd_scores(games: DataFrame) -> DataFrame:
    """Scores that are not finite numbers count as missing."""
    return games.withColumns({c: finite_or_null(F.col(c)) for c in ("home_pts", "away_pts")})


def has_team_ids(spark: SparkSession, path: str) -> bool:
    """Whether a games table has both id columns, so that its teams are keyed by id and not by name."""
    return {"home_id", "away_id"} <= {c.lower() for c in spark.read.parquet(path).columns}


def read_matchups(spark: SparkSession, path: str) -> DataFrame:
    """Matchups to predict with the declared schema; stops if a team column is missing."""
    return _read(spark, path, MATCHUPS_SCHEMA, MATCHUPS_REQUIRED, "matchups")


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, RUN_REQUESTS_SCHEMA, ["request_id"], "run_requests")


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, UPLOAD_LINES_SCHEMA, ["file_id", "file_name", "line_no", "line"], "upload_lines")


class League:
    """The tables of one league folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def games(self) -> DataFrame:
        return read_games(self.spark, table_path(self.root, "games"))

    def matchups(self) -> DataFrame:
        return read_matchups(self.spark, table_path(self.root, "matchups"))

    def run_requests(self) -> DataFrame:
        return read_run_requests(self.spark, table_path(self.root, "run_requests"))

    def upload_lines(self) -> DataFrame:
        return read_upload_lines(self.spark, table_path(self.root, "upload_lines"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))
