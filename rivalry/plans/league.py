"""Composition of the operators into the rating tables a run needs.

``games`` is any DataFrame with the canonical game columns ``game_id, home_id,
home_team, away_id, away_team, home_pts, away_pts`` (plus ``by`` columns such as
``season`` or ``file_id`` when ratings are computed per group).  Id mode keys
teams by id and names them by the first-home-appearance rule; name mode keys
them by the exact name, for game files without id columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivalry.operators import ratings as rt
from rivalry.operators import stats as st
from rivalry.operators.team_rows import team_rows
from rivalry.session import materialize


def team_table(games: DataFrame, key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    rows = team_rows(games, by)
    return st.team_stats(rows, by) if key == "team_id" else st.team_stats_by_name(rows, by)


def shrunk_ratings(games: DataFrame, alpha: float = rt.DEFAULT_ALPHA, key: str = "team_id",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Team statistics plus ``rating`` and ``rating_shrunk``."""
    return rt.add_ratings(team_table(games, key, by), alpha)


def full_ratings(games: DataFrame, alpha: float = rt.DEFAULT_ALPHA, sos_weight: float = rt.DEFAULT_SOS_WEIGHT,
                 sos_iters: int = rt.DEFAULT_SOS_ITERS, key: str = "team_id", by: tuple[str, ...] = (),
                 hot_rows: int = 100_000) -> DataFrame:
    """Team statistics plus ``rating``, ``rating_shrunk`` and ``rating_sos``.

    The shrunk table is written once and read by both the propagation and the
    final join, so the games are aggregated a single time.
    """
    base = materialize(shrunk_ratings(games, alpha, key, by))
    return rt.add_sos_rating(base, team_rows(games, by), sos_weight, sos_iters, key, by, hot_rows)


def ratings_for(games: DataFrame, rating_col: str, alpha: float = rt.DEFAULT_ALPHA,
                sos_weight: float = rt.DEFAULT_SOS_WEIGHT, sos_iters: int = rt.DEFAULT_SOS_ITERS,
                key: str = "team_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Ratings with ``rating_col``; schedule strength is only computed when it is asked for."""
    if rating_col == "rating_sos":
        return full_ratings(games, alpha, sos_weight, sos_iters, key, by)
    if rating_col != "rating_shrunk":
        raise ValueError(f"rating_col must be rating_shrunk or rating_sos, got {rating_col!r}")
    return shrunk_ratings(games, alpha, key, by)
