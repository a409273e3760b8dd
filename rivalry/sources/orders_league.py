"""A stand-in league derived from an order book: customers are teams, orders are games.

Each order becomes one game whose home team is the ordering customer and whose
away team is picked by a fixed arithmetic rule over the customer count; the
scores mix a per-team strength with the order value.  The rule is deterministic,
so the same tables always give the same league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oracle text of the rule, usable in DuckDB over views named orders and customer.
ORDERS_LEAGUE_GAMES_SQL = """
WITH n AS (SELECT count(*) AS n FROM customer),
g AS (
  SELECT o_orderkey AS game_id, CAST(o_orderdate AS DATE) AS game_date, o_custkey AS home_id,
         (o_custkey + 1 + (o_orderkey * 7919) % (n - 1)) % n AS away_id,
         CAST(floor(o_totalprice) AS BIGINT) AS p
  FROM orders CROSS JOIN n)
SELECT game_id, game_date, home_id, h.c_name AS home_team, away_id, a.c_name AS away_team,
       CAST(23 + home_id % 23 + p % 31 AS DOUBLE) AS home_pts,
       CAST(20 + away_id % 23 + (game_id * 17) % 31 AS DOUBLE) AS away_pts
FROM g JOIN customer h ON h.c_custkey = home_id JOIN customer a ON a.c_custkey = away_id
"""


def orders_league_games(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """One game per order: ``game_id, game_date, home_id, home_team, away_id, away_team, home_pts, away_pts``.

    The customer count enters as a one-row aggregate joined to every order, so no
    value passes through the driver.
    """
    n = customer.agg(F.count(F.lit(1)).alias("n_customers"))
    g = (
        orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
        .crossJoin(F.broadcast(n))
        .select(
            F.col("o_orderkey").alias("game_id"),
            F.to_date("o_orderdate").alias("game_date"),
            F.col("o_custkey").alias("home_id"),
            ((F.col("o_custkey") + 1 + (F.col("o_orderkey") * 7919) % (F.col("n_customers") - 1))
             % F.col("n_customers")).alias("away_id"),
            F.floor("o_totalprice").cast("bigint").alias("p"),
        )
    )
    names = customer.select("c_custkey", "c_name")
    home = names.select(F.col("c_custkey").alias("home_id"), F.col("c_name").alias("home_team"))
    away = names.select(F.col("c_custkey").alias("away_id"), F.col("c_name").alias("away_team"))
    return (
        g.join(home, "home_id").join(away, "away_id")
        .select(
            "game_id", "game_date", "home_id", "home_team", "away_id", "away_team",
            (23 + F.col("home_id") % 23 + F.col("p") % 31).cast("double").alias("home_pts"),
            (20 + F.col("away_id") % 23 + (F.col("game_id") * 17) % 31).cast("double").alias("away_pts"),
        )
    )
