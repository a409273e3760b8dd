"""Ratings: the shrunk average margin and the strength-of-schedule adjustment.

``rating_shrunk = (n / (n + alpha)) * avg_margin`` pulls teams with few games
toward zero.  The schedule-adjusted strength is propagated over the schedule
graph: ``s_0 = b`` and ``s_{k+1}(t) = b(t) + w * mean(s_k(opponent))`` over the
team's games with a known opponent, all teams updating together from round k,
each round adding to the shrunk rating ``b`` rather than the previous strength.
There is no convergence test and no re-centring, whatever the weight.

Scale notes.  A round is linear, so the strength is a sum of powers: with ``e_0 =
b`` and ``e_{j+1}(t) = mean(e_j(opponent))``, ``s_k = e_0 + w e_1 + ... + w^k e_k``.
The means ``e_j`` do not depend on the weight.  They are propagated once for all
settings that start from the same ratings, however many weights and round
counts there are.  The games are moved once, to where they stay while the means
move (see ``schedule_grid``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivalry.functions.text import is_blank
from rivalry.operators.schedule_grid import opponent_means_by_round

DEFAULT_ALPHA = 5.0
DEFAULT_SOS_WEIGHT = 0.3
DEFAULT_SOS_ITERS = 5


def check_alpha(alpha: float) -> float:
    if alpha is None or alpha < 0:
        raise ValueError(f"alpha must be >= 0, got {alpha}")
    return float(alpha)


def shrink(games_played: Column, avg_margin: Column, alpha: float | Column) -> Column:
    """``(n / (n + alpha)) * avg_margin``, evaluated in this order in double precision."""
    alpha_col = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return (games_played / (games_played + alpha_col)) * avg_margin


def add_ratings(stats: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Append ``rating`` (the average margin) and ``rating_shrunk`` to a team statistics table."""
    check_alpha(alpha)
    return stats.withColumns({
        "rating": F.col("avg_margin"),
        "rating_shrunk": shrink(F.col("games_played"), F.col("avg_margin"), alpha),
    })


def _is_edge(key: str) -> tuple[str, Column]:
    """The opponent's column, and whether a team row links two known teams."""
    if key == "team_id":
        return "opponent_id", F.col("team_id").isNotNull() & F.col("opponent_id").isNotNull()
    return "opponent", ~is_blank(F.col("team")) & ~is_blank(F.col("opponent"))


def schedule_edges(rows: DataFrame, key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Collapsed schedule graph ``(*by, key, opp, n_games)`` from team rows.

    In id mode (``key='team_id'``) rows with a null team or opponent id are not
    edges; in name mode (``key='team'``) blank names on either end are not.
    A repeated pairing counts once per game, a self-game links a team to itself.
    """
    opp, valid = _is_edge(key)
    return (
        rows.filter(valid)
        .groupBy(*by, key, F.col(opp).alias("opp"))
        .agg(F.count(F.lit(1)).alias("n_games"))
    )


def games_played_between(rows: DataFrame, key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    """The same graph as ``(*by, key, opp, n_games)`` with one row per game, which counts for both teams."""
    opp, valid = _is_edge(key)
    return rows.filter(F.col("is_home") & valid).select(*by, key, F.col(opp).alias("opp"), F.lit(1).alias("n_games"))


def variants_table(spark, settings: list[tuple[float, int]]) -> DataFrame:
    """A variants table ``(variant, sos_weight, sos_iters)`` from ``(weight, rounds)`` pairs."""
    for _, rounds in settings:
        if rounds < 0:
            raise ValueError(f"rounds must be >= 0, got {rounds}")
    return spark.createDataFrame(
        [(i, float(w), int(k)) for i, (w, k) in enumerate(settings)],
        "variant long, sos_weight double, sos_iters int",
    )


def sos_rounds(
    edges: DataFrame,
    base: DataFrame,
    variants: DataFrame,
    key: str = "team_id",
    by: tuple[str, ...] = (),
    trace: bool = False,
    hot_rows: int = 100_000,
    start: str | None = None,
    mutual: bool = False,
) -> DataFrame:
    """Strengths ``(variant, round, *by, key, strength, change)`` for every variant's last round.

    ``variants`` is a small parameter table ``(variant, sos_weight, sos_iters)``:
    all variants share one propagation, as long as the one with the most rounds.
    ``base`` holds ``(*by, key, rating_shrunk)``, one row per team; it is read more
    than once, so pass a written (checkpointed) table.  When the shrunk rating
    itself differs between variants, ``start`` names the column of both tables
    that tells which ratings a variant starts from.  With ``trace`` every round
    0..sos_iters of every variant is returned.  ``change`` is what the round added
    to the strength, null for round 0.  Groups whose teams can't have more than
    ``hot_rows`` pairs are not cut into cells.  ``edges`` link a team to an opponent;
    when ``mutual``, each also links the opponent to the team.
    """
    keys = [*by, key]
    starts = [start] if start else []
    params = variants.select("variant", *starts, "sos_weight", "sos_iters")
    wanted = params.collect()  # one row per setting
    if any(r["sos_iters"] is None or r["sos_iters"] < 0 for r in wanted):
        raise ValueError("sos_iters must be >= 0")
    rounds: dict = {}  # per table of ratings to start from
    for r in wanted:
        rounds[r[start] if start else None] = max(r["sos_iters"], rounds.get(r[start] if start else None, 0))
    if max(rounds.values(), default=0) == 0:
        teams = base.select(*starts, *keys, F.array("rating_shrunk").alias("_means"))
    else:
        if start:
            rated = base.groupBy(*keys).agg(*[F.max(F.when(F.col(start) == value, F.col("rating_shrunk"))).alias(f"_rating{i}")
                                              for i, value in enumerate(rounds)])
        else:
            rated = base.select(*keys, F.col("rating_shrunk").alias("_rating0"))
        teams = opponent_means_by_round(edges, rated, list(rounds.values()), key, by, hot_rows, mutual)
        if start:
            teams = teams.withColumn(start, F.element_at(F.array(*[F.lit(value) for value in rounds]), F.col("_start") + 1))
    settings = F.broadcast(params)
    runs = teams.join(settings, start) if start else teams.crossJoin(settings)
    runs = runs.withColumn("round", F.explode(F.sequence(F.lit(0), F.col("sos_iters"))) if trace else F.col("sos_iters"))
    weight = F.col("sos_weight")
    strength = F.aggregate(F.reverse(F.slice("_means", 1, F.col("round") + 1)), F.lit(0.0), lambda later, mean: mean + weight * later)
    change = F.when(F.col("round") > 0, F.pow(weight, F.col("round")) * F.element_at("_means", F.col("round") + 1))
    return runs.select("variant", F.col("round").cast("int").alias("round"), *keys, strength.alias("strength"), change.alias("change"))


def opponent_means(edges: DataFrame, base: DataFrame, key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    """One round's opponent mean of the shrunk rating: ``(*by, key, n_rated_games, opp_mean)``."""
    keys = [*by, key]
    opp = base.select(*by, F.col(key).alias("opp"), F.col("rating_shrunk").alias("s_opp"))
    return (
        edges.join(opp, [*by, "opp"])
        .groupBy(*keys)
        .agg(F.sum("n_games").alias("n_rated_games"),
             (F.sum(F.col("n_games") * F.col("s_opp")) / F.sum("n_games")).alias("opp_mean"))
    )


def add_sos_rating(
    ratings: DataFrame,
    rows: DataFrame,
    weight: float = DEFAULT_SOS_WEIGHT,
    rounds: int = DEFAULT_SOS_ITERS,
    key: str = "team_id",
    by: tuple[str, ...] = (),
    hot_rows: int = 100_000,
) -> DataFrame:
    """Append ``rating_sos`` to a ratings table, propagated over the schedule in ``rows``."""
    keys = [*by, key]
    variants = variants_table(ratings.sparkSession, [(weight, rounds)])
    strengths = sos_rounds(
        games_played_between(rows, key, by), ratings.select(*keys, "rating_shrunk"),
        variants, key=key, by=by, hot_rows=hot_rows, mutual=True,
    )
    return ratings.join(strengths.select(*keys, F.col("strength").alias("rating_sos")), keys, "left")
