"""Jobs that rate and rank teams: shrunk ratings, schedule strength, rankings, sweeps.

Defaults throughout: shrinkage ``alpha = 5``, schedule weight ``w = 0.3`` and
``5`` propagation rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.operators import ranking as rk
from rivalry.operators import ratings as rt
from rivalry.operators import stats as st
from rivalry.operators.team_rows import team_rows
from rivalry.plans import league
from rivalry.session import materialize
from rivalry.sources.orders_league import ORDERS_LEAGUE_GAMES_SQL
from rivalry.sources.orders_league import orders_league_games as build_orders_league
from rivalry.sources.tables import League

SHRINKAGE_SWEEP_ALPHAS = [0.0, 2.5, 5.0, 10.0, 20.0]
SOS_SWEEP_WEIGHTS = [0.0, 0.3, 0.5, 1.2]
SOS_SWEEP_ROUNDS = [0, 1, 5, 20]
CONVERGENCE_ROUNDS, STOPPED_BELOW = 20, 1e-6
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def shrunk_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average margin shrunk toward zero for teams with few games."""
    return league.shrunk_ratings(League(spark, root).games()).select(
        "team_id", "team", "games_played", "rating", "rating_shrunk")


def shrinkage_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk ratings for several shrinkage strengths from one aggregation."""
    stats = league.team_table(League(spark, root).games())
    alphas = spark.createDataFrame([(a,) for a in SHRINKAGE_SWEEP_ALPHAS], "alpha double")
    return stats.crossJoin(F.broadcast(alphas)).select(
        "alpha", "team_id", "games_played",
        rt.shrink(F.col("games_played"), F.col("avg_margin"), F.col("alpha")).alias("rating_shrunk"),
    )


def opponent_strength(spark: SparkSession, root: str) -> DataFrame:
    """One round of schedule adjustment with the opponent mean spelled out."""
    games = League(spark, root).games()
    base = materialize(league.shrunk_ratings(games).select("team_id", "rating_shrunk"))
    means = rt.opponent_means(rt.schedule_edges(team_rows(games)), base)
    return base.join(means, "team_id", "left").select(
        "team_id",
        F.coalesce(F.col("n_rated_games"), F.lit(0)).cast("bigint").alias("n_rated_games"),
        "opp_mean",
        (F.col("rating_shrunk") + rt.DEFAULT_SOS_WEIGHT * F.coalesce(F.col("opp_mean"), F.lit(0.0))).alias("rating_sos_1"),
    )


def sos_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk rating plus weight times mean opponent strength, over five rounds."""
    return league.full_ratings(League(spark, root).games()).select("team_id", "team", "rating_shrunk", "rating_sos")


def _strength_rounds(spark, root, settings, trace=False):
    games = League(spark, root).games()
    base = materialize(league.shrunk_ratings(games).select("team_id", "rating_shrunk"))
    variants = rt.variants_table(spark, settings)
    rounds = rt.sos_rounds(rt.games_played_between(team_rows(games)), base, variants, trace=trace, mutual=True)
    return rounds.join(F.broadcast(variants), "variant")


def sos_round_trace(spark: SparkSession, root: str) -> DataFrame:
    """Strength of every team after each round 0..5 and its change from the round before."""
    trace = _strength_rounds(spark, root, [(rt.DEFAULT_SOS_WEIGHT, rt.DEFAULT_SOS_ITERS)], trace=True)
    prev = trace.select((F.col("round") + 1).alias("round"), "team_id", F.col("strength").alias("_prev"))
    return trace.join(prev, ["round", "team_id"], "left").select(
        "round", "team_id", "strength", (F.col("strength") - F.col("_prev")).alias("delta"))


def sos_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Schedule-adjusted ratings for a grid of weights and round counts, all settings in one loop."""
    grid = [(w, k) for w in SOS_SWEEP_WEIGHTS for k in SOS_SWEEP_ROUNDS]
    return _strength_rounds(spark, root, grid).select(
        "sos_weight", "sos_iters", "team_id", F.col("strength").alias("rating_sos"))


def sos_convergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Largest strength change of any team per schedule weight and round; 0.0 once propagation has stopped."""
    trace = _strength_rounds(spark, root, [(w, CONVERGENCE_ROUNDS) for w in SOS_SWEEP_WEIGHTS], trace=True)
    largest = trace.filter("round > 0").groupBy("sos_weight", "round").agg(F.max(F.abs("change")).alias("max_change"))
    return largest.withColumn("max_change", F.when(F.col("max_change") < STOPPED_BELOW, 0.0).otherwise(F.col("max_change")))


def ratings_full(spark: SparkSession, root: str) -> DataFrame:
    """Team statistics plus raw, shrunk and schedule-adjusted ratings."""
    return league.full_ratings(League(spark, root).games()).select(
        "team_id", "team", *st.MEASURE_COLUMNS, "rating", "rating_shrunk", "rating_sos")


def ratings_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk and schedule-adjusted ratings keyed by exact name."""
    return league.full_ratings(League(spark, root).games(), key="team").select(
        "team", "games_played", "rating_shrunk", "rating_sos")


def season_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk and schedule-adjusted ratings within each season."""
    return league.full_ratings(League(spark, root).games(), by=("season",)).select(
        "season", "team_id", "team", "games_played", "rating_shrunk", "rating_sos")


def rating_deciles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the shrunk rating (Greenwald-Khanna, 0.01% rank error)."""
    ratings = league.shrunk_ratings(League(spark, root).games())
    q = ratings.agg(F.percentile_approx("rating_shrunk", DECILES, 10000).alias("_v"))
    return q.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(d) for d in DECILES]).alias("q"), F.col("_v").alias("rating"))))


def rankings_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """All teams ranked 1..N by shrunk rating."""
    return rk.build_rankings(league.shrunk_ratings(League(spark, root).games()), "rating_shrunk")


def rankings_sos(spark: SparkSession, root: str) -> DataFrame:
    """All teams ranked 1..N by schedule-adjusted rating."""
    return rk.build_rankings(league.full_ratings(League(spark, root).games()), "rating_sos")


def rankings_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Teams keyed by exact name ranked by shrunk rating."""
    return rk.build_rankings_by_name(league.shrunk_ratings(League(spark, root).games(), key="team"))


def rankings_sos_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Teams keyed by exact name ranked by schedule-adjusted rating, as for games files without ids."""
    ratings = league.full_ratings(League(spark, root).games(), key="team")
    return rk.build_rankings_by_name(ratings, "rating_sos")


def season_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked within each season by that season's shrunk rating."""
    ratings = league.shrunk_ratings(League(spark, root).games(), by=("season",))
    return rk.build_rankings(ratings, "rating_shrunk", by=("season",))


def rank_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far schedule adjustment moves each team in the ranking."""
    ratings = materialize(league.full_ratings(League(spark, root).games()))
    shrunk = rk.build_rankings(ratings, "rating_shrunk").select("team_id", "Team", F.col("Rank").alias("rank_shrunk"))
    sos = rk.build_rankings(ratings, "rating_sos").select("team_id", F.col("Rank").alias("rank_sos"))
    return shrunk.join(sos, "team_id").select(
        "team_id", "Team", "rank_shrunk", "rank_sos", (F.col("rank_shrunk") - F.col("rank_sos")).alias("shift"))


def orders_league_games(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in games built from the shared order book."""
    lg = League(spark, root)
    return build_orders_league(lg.table("orders"), lg.table("customer"))


def orders_league_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in league ranked by shrunk rating."""
    games = orders_league_games(spark, root)
    return rk.build_rankings(league.shrunk_ratings(games), "rating_shrunk")


# ---- DuckDB oracles (views: games) -------------------------------------------------

def shrunk_sql(alpha: float = 5.0, stats_sql: str = st.TEAM_STATS_SQL) -> str:
    return (f"SELECT team_id, team, games_played, avg_margin AS rating, "
            f"(games_played / (games_played + {float(alpha)})) * avg_margin AS rating_shrunk FROM ({stats_sql})")


def sos_sql(alpha: float = 5.0, weight: float = 0.3, rounds: int = 5) -> str:
    """Strength after ``rounds`` rounds, one CTE per round, means taken over team rows."""
    ctes = [
        f"b AS (SELECT team_id, team, rating_shrunk AS b FROM ({shrunk_sql(alpha)}))",
        "e AS (SELECT home_id AS team_id, away_id AS opp FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL"
        " UNION ALL SELECT away_id, home_id FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL)",
        "s0 AS (SELECT team_id, b AS s FROM b)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"s{k} AS (SELECT b.team_id, b.b + {float(weight)} * coalesce(m.m, 0.0) AS s FROM b LEFT JOIN "
            f"(SELECT e.team_id, avg(p.s) AS m FROM e JOIN s{k - 1} p ON p.team_id = e.opp GROUP BY e.team_id) m "
            f"ON m.team_id = b.team_id)"
        )
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT b.team_id, b.team, b.b AS rating_shrunk, s{rounds}.s AS rating_sos "
            f"FROM b JOIN s{rounds} ON s{rounds}.team_id = b.team_id")


def rankings_sql(ratings_sql: str, rating: str) -> str:
    return (f"SELECT row_number() OVER (ORDER BY round({rating}, 9) DESC, team ASC NULLS LAST, team_id ASC) AS Rank, "
            f"team_id, team AS Team, {rating} AS Rating FROM ({ratings_sql})")


SHRUNK_RATINGS_SQL = shrunk_sql()
SOS_RATINGS_SQL = sos_sql()
RANKINGS_SHRUNK_SQL = rankings_sql(SHRUNK_RATINGS_SQL, "rating_shrunk")
RANKINGS_SOS_SQL = rankings_sql(SOS_RATINGS_SQL, "rating_sos")
SHRUNK_BY_NAME_SQL = (
    "SELECT team, games_played, (games_played / (games_played + 5.0)) * avg_margin AS rating_shrunk "
    f"FROM ({st.TEAM_STATS_BY_NAME_SQL})"
)
RANKINGS_BY_NAME_SQL = (
    "SELECT row_number() OVER (ORDER BY round(rating_shrunk, 9) DESC, team ASC) AS Rank, team AS Team, "
    f"rating_shrunk AS Rating FROM ({SHRUNK_BY_NAME_SQL})"
)
SHRINKAGE_SWEEP_SQL = (
    "SELECT a.alpha, s.team_id, s.games_played, (s.games_played / (s.games_played + a.alpha)) * s.avg_margin "
    f"AS rating_shrunk FROM ({st.TEAM_STATS_SQL}) s CROSS JOIN (VALUES (0.0), (2.5), (5.0), (10.0), (20.0)) a(alpha)"
)
RANK_SHIFT_SQL = f"""
WITH a AS ({RANKINGS_SHRUNK_SQL}), b AS ({RANKINGS_SOS_SQL})
SELECT a.team_id, a.Team, a.Rank AS rank_shrunk, b.Rank AS rank_sos, a.Rank - b.Rank AS shift
FROM a JOIN b USING (team_id)
"""

_ID_EDGES_SQL = ("SELECT home_id AS team_id, away_id AS opp FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL "
                 "UNION ALL SELECT away_id, home_id FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL")

OPPONENT_STRENGTH_SQL = f"""
WITH b AS ({SHRUNK_RATINGS_SQL}), e AS ({_ID_EDGES_SQL}),
m AS (SELECT e.team_id, count(*) AS n, avg(o.rating_shrunk) AS m FROM e JOIN b o ON o.team_id = e.opp GROUP BY e.team_id)
SELECT b.team_id, coalesce(m.n, 0) AS n_rated_games, m.m AS opp_mean,
       b.rating_shrunk + 0.3 * coalesce(m.m, 0.0) AS rating_sos_1
FROM b LEFT JOIN m ON m.team_id = b.team_id
"""


def sos_by_name_sql(weight: float = 0.3, rounds: int = 5) -> str:
    """Schedule strength with teams and opponents keyed by exact (non-blank) name."""
    nb = st.not_blank_sql
    ctes = [
        f"b AS (SELECT team, games_played, rating_shrunk AS b FROM ({SHRUNK_BY_NAME_SQL}))",
        f"e AS (SELECT home_team AS team, away_team AS opp FROM games WHERE {nb('home_team')} AND {nb('away_team')}"
        f" UNION ALL SELECT away_team, home_team FROM games WHERE {nb('home_team')} AND {nb('away_team')})",
        "s0 AS (SELECT team, b AS s FROM b)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"s{k} AS (SELECT b.team, b.b + {float(weight)} * coalesce(m.m, 0.0) AS s FROM b LEFT JOIN "
            f"(SELECT e.team, avg(p.s) AS m FROM e JOIN s{k - 1} p ON p.team = e.opp GROUP BY e.team) m "
            f"ON m.team = b.team)"
        )
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT b.team, b.games_played, b.b AS rating_shrunk, s{rounds}.s AS rating_sos "
            f"FROM b JOIN s{rounds} ON s{rounds}.team = b.team")


RATINGS_BY_NAME_SQL = sos_by_name_sql()
ORDERS_LEAGUE_RANKINGS_SQL = f"WITH games AS ({ORDERS_LEAGUE_GAMES_SQL}) SELECT * FROM ({RANKINGS_SHRUNK_SQL})"

RANKINGS_SOS_BY_NAME_SQL = (
    "SELECT row_number() OVER (ORDER BY round(rating_sos, 9) DESC, team ASC) AS Rank, team AS Team, "
    f"rating_sos AS Rating FROM ({RATINGS_BY_NAME_SQL})"
)

SEASON_SHRUNK_SQL = (
    "SELECT season, team_id, team, games_played, (games_played / (games_played + 5.0)) * avg_margin AS rating_shrunk "
    f"FROM ({st.TEAM_STATS_BY_SEASON_SQL})"
)


def season_sos_sql(weight: float = 0.3, rounds: int = 5) -> str:
    """Schedule strength within each season: opponents' strengths come from the same season."""
    ctes = [
        f"b AS (SELECT season, team_id, team, games_played, rating_shrunk AS b FROM ({SEASON_SHRUNK_SQL}))",
        "e AS (SELECT season, home_id AS team_id, away_id AS opp FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL"
        " UNION ALL SELECT season, away_id, home_id FROM games WHERE home_id IS NOT NULL AND away_id IS NOT NULL)",
        "s0 AS (SELECT season, team_id, b AS s FROM b)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"s{k} AS (SELECT b.season, b.team_id, b.b + {float(weight)} * coalesce(m.m, 0.0) AS s FROM b LEFT JOIN "
            f"(SELECT e.season, e.team_id, avg(p.s) AS m FROM e JOIN s{k - 1} p "
            f"ON p.season = e.season AND p.team_id = e.opp GROUP BY e.season, e.team_id) m "
            f"ON m.season = b.season AND m.team_id = b.team_id)"
        )
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT b.season, b.team_id, b.team, b.games_played, b.b AS rating_shrunk, s{rounds}.s AS rating_sos "
            f"FROM b JOIN s{rounds} ON s{rounds}.season = b.season AND s{rounds}.team_id = b.team_id")


SEASON_RATINGS_SQL = season_sos_sql()
SEASON_RANKINGS_SQL = (
    "SELECT season, row_number() OVER (PARTITION BY season ORDER BY round(rating_shrunk, 9) DESC, "
    "team ASC NULLS LAST, team_id ASC) AS Rank, team_id, team AS Team, rating_shrunk AS Rating "
    f"FROM ({SEASON_SHRUNK_SQL})"
)
