"""Jobs over the games log: team rows, team lists, statistics and data-quality reports.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
league's tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.functions.text import fold_name, is_blank
from rivalry.operators import stats as st
from rivalry.operators.team_rows import TEAM_ROW_COLUMNS, team_rows
from rivalry.sources.tables import League


def team_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every game split into a home row and a mirrored away row."""
    return team_rows(League(spark, root).games()).select(*TEAM_ROW_COLUMNS)


def teams_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Each team id with the name chosen for it."""
    return st.teams_by_id(team_rows(League(spark, root).games()))


def teams_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exact team names, blanks dropped."""
    return st.teams_by_name(team_rows(League(spark, root).games()))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return st.team_stats(team_rows(League(spark, root).games()))


def game_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games per team in total, at home and away."""
    return _stats(spark, root).select("team_id", "games_played", "home_games", "away_games")


def scoring_averages(spark: SparkSession, root: str) -> DataFrame:
    """Points scored and conceded per game, null-skipping sums over all games."""
    return _stats(spark, root).select("team_id", "avg_points_for", "avg_points_against")


def win_loss_records(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses (draws and unscored games included) and win share."""
    return _stats(spark, root).select("team_id", "games_played", "wins", "losses", "win_pct")


def average_margins(spark: SparkSession, root: str) -> DataFrame:
    """Average margin from separately summed points for and against."""
    return _stats(spark, root).select("team_id", "games_played", "avg_margin")


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Mean margin at home and away (0.0 without games, null with an unscored game)."""
    return _stats(spark, root).select("team_id", "home_avg_margin", "away_avg_margin")


def team_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-team statistics table keyed by id."""
    return _stats(spark, root)


def team_stats_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The per-team statistics table keyed by exact name."""
    return st.team_stats_by_name(team_rows(League(spark, root).games()))


def team_stats_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The statistics table computed within each season."""
    return st.team_stats(team_rows(League(spark, root).games(), by=("season",)), by=("season",))


def games_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row counting repeats, missing scores and ids, blank names, self-games and draws."""
    games = League(spark, root).games()
    counts = games.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("home_pts").isNull() | F.col("away_pts").isNull()).alias("n_null_score"),
        F.count_if(F.col("home_id").isNull() | F.col("away_id").isNull()).alias("n_null_id"),
        F.count_if(is_blank(F.col("home_team")) | is_blank(F.col("away_team"))).alias("n_blank_name"),
        F.count_if(F.col("home_id") == F.col("away_id")).alias("n_self_games"),
        F.count_if(F.col("home_pts") == F.col("away_pts")).alias("n_draws"),
    )
    distinct = games.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return counts.crossJoin(distinct).select(
        "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated_rows"),
        "n_null_score", "n_null_id", "n_blank_name", "n_self_games", "n_draws",
    )


def id_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Team ids seen under two or more exact names, with the name the ratings show."""
    rows = team_rows(League(spark, root).games())
    pairs = rows.filter(F.col("team_id").isNotNull() & F.col("team").isNotNull()).select("team_id", "team").distinct()
    multi = (
        pairs.groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("team")).alias("names"))
        .filter(F.col("n_names") >= 2)
    )
    chosen = st.teams_by_id(rows).select("team_id", F.col("team").alias("chosen"))
    return multi.join(chosen, "team_id").select("team_id", "n_names", "names", "chosen")


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Exact names that collide once white space, case and Unicode form are ignored."""
    rows = team_rows(League(spark, root).games())
    names = (
        rows.filter(~is_blank(F.col("team")))
        .groupBy("team").agg(F.count(F.lit(1)).alias("n_sides"))
        .withColumn("folded", fold_name(F.col("team")))
    )
    shared = names.groupBy("folded").agg(F.count(F.lit(1)).alias("_spellings")).filter(F.col("_spellings") >= 2)
    return names.join(shared, "folded").select("folded", F.col("team").alias("name"), "n_sides")


def team_count_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct team ids and exact names (HyperLogLog++, 1% relative error)."""
    rows = team_rows(League(spark, root).games())
    return rows.agg(
        F.approx_count_distinct("team_id", 0.01).alias("approx_ids"),
        F.approx_count_distinct(F.when(~is_blank(F.col("team")), F.col("team")), 0.01).alias("approx_names"),
    )


GAMES_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM games)) AS n_distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games)) AS n_repeated_rows,
       count(*) FILTER (WHERE home_pts IS NULL OR away_pts IS NULL) AS n_null_score,
       count(*) FILTER (WHERE home_id IS NULL OR away_id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE home_team IS NULL OR NOT {st.not_blank_sql("home_team")}
                           OR away_team IS NULL OR NOT {st.not_blank_sql("away_team")}) AS n_blank_name,
       count(*) FILTER (WHERE home_id = away_id) AS n_self_games,
       count(*) FILTER (WHERE home_pts = away_pts) AS n_draws
FROM games
"""

ID_NAME_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT team_id, team FROM (
    SELECT home_id AS team_id, home_team AS team FROM games UNION ALL SELECT away_id, away_team FROM games)
  WHERE team_id IS NOT NULL AND team IS NOT NULL),
c AS ({st.TEAMS_BY_ID_SQL})
SELECT p.team_id, count(*) AS n_names, list_sort(list(p.team)) AS names, any_value(c.team) AS chosen
FROM p JOIN c USING (team_id) GROUP BY p.team_id HAVING count(*) >= 2
"""

GAME_COUNTS_SQL = f"SELECT team_id, games_played, home_games, away_games FROM ({st.TEAM_STATS_SQL})"
SCORING_AVERAGES_SQL = f"SELECT team_id, avg_points_for, avg_points_against FROM ({st.TEAM_STATS_SQL})"
WIN_LOSS_RECORDS_SQL = f"SELECT team_id, games_played, wins, losses, win_pct FROM ({st.TEAM_STATS_SQL})"
AVERAGE_MARGINS_SQL = f"SELECT team_id, games_played, avg_margin FROM ({st.TEAM_STATS_SQL})"
HOME_AWAY_SPLITS_SQL = f"SELECT team_id, home_avg_margin, away_avg_margin FROM ({st.TEAM_STATS_SQL})"
