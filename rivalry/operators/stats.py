"""Per-team statistics from team rows: counts, record, scoring averages, margins, splits.

All measures of a team come out of one ``groupBy().agg()`` whose functions are
all declarative aggregates, so Spark combines them map-side before the shuffle:
a team that plays in a third of all games still sends one partial row per
input partition.

Semantics kept on purpose:

* a draw, and a game with any missing score, is a loss for both teams;
* sums of points skip nulls separately, but the divisor counts every game, so a
  missing score lowers the averages and ``avg_margin`` is not ``avg(pf - pa)``;
* the home and away mean margins are 0.0 without games on that side and null if
  any game on that side lacks a score;
* a team's name (id mode) is taken from its home rows with a name, smallest
  game id first, then smallest name; failing that, the same over its away rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivalry.functions.text import is_blank

MEASURE_COLUMNS = [
    "games_played", "wins", "losses", "win_pct", "avg_points_for", "avg_points_against",
    "avg_margin", "home_games", "away_games", "home_avg_margin", "away_avg_margin",
]


_FIRST_GAMES = ["_first_home", "_first_away"]


def partials_by_name(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial measures per team id and name; every buffer has a fixed width, so this stays a hash aggregate.

    A null game id sorts before all others.
    """
    order = F.coalesce(F.col("game_id"), F.lit(-(2**63)))
    firsts = [F.min(F.when(side, order)).alias(name) for side, name in zip((F.col("is_home"), ~F.col("is_home")), _FIRST_GAMES)]
    return rows.filter(F.col("team_id").isNotNull()).groupBy(*by, "team_id", "team").agg(*firsts, *partial_measures())


def merged_by_name(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of several ``partials_by_name`` as one row per team id and name."""
    return partials.groupBy(*by, "team_id", "team").agg(*[F.min(c).alias(c) for c in _FIRST_GAMES], *merge_partials())


def _best_name() -> Column:
    """The name of a team id from its few rows per name: home before away, then the earliest game, then the name."""
    home = F.col("_first_home").isNotNull()
    key = F.struct(F.when(home, F.lit(0)).otherwise(F.lit(1)), F.coalesce(*_FIRST_GAMES), F.col("team").alias("team"))
    return F.min(F.when(F.col("team").isNotNull(), key)).getField("team").alias("team")


PARTIAL_COUNTS = ["_n", "_home_n", "_wins", "_home_unscored", "_away_unscored"]
PARTIAL_SUMS = ["_s_for", "_s_against", "_home_sum", "_away_sum"]


def partial_measures() -> list[Column]:
    """Aggregates over team rows that later merge by summing."""
    pf, pa, home = F.col("points_for"), F.col("points_against"), F.col("is_home")
    unscored = pf.isNull() | pa.isNull()
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(home).alias("_home_n"),
        F.count_if((pf > pa) & ~unscored).alias("_wins"),
        F.sum(pf).alias("_s_for"),
        F.sum(pa).alias("_s_against"),
        F.sum(F.when(home, pf - pa)).alias("_home_sum"),
        F.sum(F.when(~home, pf - pa)).alias("_away_sum"),
        F.count_if(home & unscored).alias("_home_unscored"),
        F.count_if(~home & unscored).alias("_away_unscored"),
    ]


def merge_partials() -> list[Column]:
    """Combine partial rows (for example per team and opponent) into per-team partials."""
    return [F.sum(c).alias(c) for c in PARTIAL_COUNTS + PARTIAL_SUMS]


def _side_mean(games: Column, unscored: Column, total: Column) -> Column:
    return F.when(games == 0, F.lit(0.0)).when(unscored > 0, F.lit(None).cast("double")).otherwise(total / games)


def final_measures() -> list[Column]:
    """The eleven measures from merged partials."""
    n = F.col("_n")
    s_for = F.coalesce(F.col("_s_for"), F.lit(0.0))
    s_against = F.coalesce(F.col("_s_against"), F.lit(0.0))
    away_n = n - F.col("_home_n")
    return [
        n.alias("games_played"),
        F.col("_wins").alias("wins"),
        (n - F.col("_wins")).alias("losses"),
        (F.col("_wins") / n).alias("win_pct"),
        (s_for / n).alias("avg_points_for"),
        (s_against / n).alias("avg_points_against"),
        ((s_for - s_against) / n).alias("avg_margin"),
        F.col("_home_n").alias("home_games"),
        away_n.alias("away_games"),
        _side_mean(F.col("_home_n"), F.col("_home_unscored"), F.col("_home_sum")).alias("home_avg_margin"),
        _side_mean(away_n, F.col("_away_unscored"), F.col("_away_sum")).alias("away_avg_margin"),
    ]


def team_stats(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics keyed by team id: ``*by, team_id, team`` and the eleven measures.

    Rows with a null team id are skipped; the other side of such a game still counts.
    """
    return stats_of_partials(partials_by_name(rows, by), by)


def stats_of_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``team_stats`` from the rows of ``partials_by_name``, of one or several parts of the games."""
    return (
        partials.groupBy(*by, "team_id")
        .agg(_best_name(), *merge_partials())
        .select(*by, "team_id", "team", *final_measures())
    )


def team_stats_by_name(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics keyed by the exact name; null, empty and white-space names are dropped."""
    return (
        rows.filter(~is_blank(F.col("team")))
        .groupBy(*by, "team")
        .agg(*partial_measures())
        .select(*by, "team", *final_measures())
    )


def teams_by_id(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every non-null team id with its chosen name (null if it never has one)."""
    return partials_by_name(rows, by).groupBy(*by, "team_id").agg(_best_name())


def teams_by_name(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct exact names from both sides, blanks dropped."""
    return rows.select(*by, "team").filter(~is_blank(F.col("team"))).distinct()


# Unicode White_Space, the set that Java's (?U)\s matches, as a DuckDB regex class.
WS_CLASS_SQL = r"\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def not_blank_sql(col: str) -> str:
    """DuckDB predicate: the value has a character outside Unicode white space."""
    return f"regexp_matches({col}, '[^{WS_CLASS_SQL}]')"



# DuckDB oracle over a view named games.  The name rule and every measure are
# written out independently of the Spark expressions above.
_TEAM_ROWS_CTE = """
r AS (
  SELECT game_id, home_id AS team_id, home_team AS team, TRUE AS is_home,
         home_pts AS pf, away_pts AS pa FROM games
  UNION ALL
  SELECT game_id, away_id, away_team, FALSE, away_pts, home_pts FROM games)
"""

_MEASURES_SQL = """
  count(*) AS games_played,
  count(*) FILTER (WHERE pf > pa) AS wins,
  count(*) - count(*) FILTER (WHERE pf > pa) AS losses,
  (count(*) FILTER (WHERE pf > pa))::DOUBLE / count(*) AS win_pct,
  coalesce(sum(pf), 0) / count(*) AS avg_points_for,
  coalesce(sum(pa), 0) / count(*) AS avg_points_against,
  (coalesce(sum(pf), 0) - coalesce(sum(pa), 0)) / count(*) AS avg_margin,
  count(*) FILTER (WHERE is_home) AS home_games,
  count(*) FILTER (WHERE NOT is_home) AS away_games,
  CASE WHEN count(*) FILTER (WHERE is_home) = 0 THEN 0.0
       WHEN count(*) FILTER (WHERE is_home AND (pf IS NULL OR pa IS NULL)) > 0 THEN NULL
       ELSE avg(pf - pa) FILTER (WHERE is_home) END AS home_avg_margin,
  CASE WHEN count(*) FILTER (WHERE NOT is_home) = 0 THEN 0.0
       WHEN count(*) FILTER (WHERE NOT is_home AND (pf IS NULL OR pa IS NULL)) > 0 THEN NULL
       ELSE avg(pf - pa) FILTER (WHERE NOT is_home) END AS away_avg_margin
"""

_NAME_CHOICE_SQL = """
  arg_min(team, (CASE WHEN is_home THEN 0 ELSE 1 END, game_id, team)) FILTER (WHERE team IS NOT NULL) AS team
"""

TEAMS_BY_ID_SQL = f"""
WITH {_TEAM_ROWS_CTE}
SELECT team_id, {_NAME_CHOICE_SQL} FROM r WHERE team_id IS NOT NULL GROUP BY team_id
"""

TEAMS_BY_NAME_SQL = f"""
WITH {_TEAM_ROWS_CTE}
SELECT DISTINCT team FROM r WHERE team IS NOT NULL AND {not_blank_sql("team")}
"""

TEAM_STATS_SQL = f"""
WITH {_TEAM_ROWS_CTE}
SELECT team_id, {_NAME_CHOICE_SQL}, {_MEASURES_SQL}
FROM r WHERE team_id IS NOT NULL GROUP BY team_id
"""

TEAM_STATS_BY_NAME_SQL = f"""
WITH {_TEAM_ROWS_CTE}
SELECT team, {_MEASURES_SQL}
FROM r WHERE team IS NOT NULL AND {not_blank_sql("team")}
GROUP BY team
"""

TEAM_STATS_BY_SEASON_SQL = f"""
WITH r AS (
  SELECT season, game_id, home_id AS team_id, home_team AS team, TRUE AS is_home,
         home_pts AS pf, away_pts AS pa FROM games
  UNION ALL
  SELECT season, game_id, away_id, away_team, FALSE, away_pts, home_pts FROM games)
SELECT season, team_id, {_NAME_CHOICE_SQL}, {_MEASURES_SQL}
FROM r WHERE team_id IS NOT NULL GROUP BY season, team_id
"""
