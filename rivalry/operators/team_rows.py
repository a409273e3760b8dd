"""Team-perspective rows: every game seen once from each side.

A game becomes a home row and a mirrored away row in a single scan
(``inline`` over a two-element array), so later aggregates group by one team
column instead of scanning the games twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_ROW_COLUMNS = [
    "game_id", "team_id", "team", "opponent_id", "opponent", "is_home", "points_for", "points_against",
]


def team_rows(games: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per game: ``game_id, team_id, team, opponent_id, opponent, is_home, points_for, points_against``.

    Values are copied unchanged: null ids, names and scores stay null, names are
    not trimmed, and repeated games give repeated rows.  ``by`` columns (such as
    season) are carried on both rows.
    """
    home = F.struct(
        F.col("game_id").alias("game_id"),
        F.col("home_id").alias("team_id"),
        F.col("home_team").alias("team"),
        F.col("away_id").alias("opponent_id"),
        F.col("away_team").alias("opponent"),
        F.lit(True).alias("is_home"),
        F.col("home_pts").alias("points_for"),
        F.col("away_pts").alias("points_against"),
    )
    away = F.struct(
        F.col("game_id").alias("game_id"),
        F.col("away_id").alias("team_id"),
        F.col("away_team").alias("team"),
        F.col("home_id").alias("opponent_id"),
        F.col("home_team").alias("opponent"),
        F.lit(False).alias("is_home"),
        F.col("away_pts").alias("points_for"),
        F.col("home_pts").alias("points_against"),
    )
    return games.select(*by, F.inline(F.array(home, away)))


TEAM_GAME_ROWS_SQL = """
SELECT game_id, home_id AS team_id, home_team AS team, away_id AS opponent_id, away_team AS opponent,
       TRUE AS is_home, home_pts AS points_for, away_pts AS points_against FROM games
UNION ALL
SELECT game_id, away_id, away_team, home_id, home_team, FALSE, away_pts, home_pts FROM games
"""
