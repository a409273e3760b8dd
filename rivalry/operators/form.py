"""Recent form and head-to-head margins as they were known before a game began.

Results are collapsed to one row per team and start time, and asked times join the
same time line, so that a window over it sees only strictly earlier results: a game
sees neither itself nor its repeats nor games that start with it.

A team that plays a large part of all games would make one window partition of that
size.  Its time line is cut into months; what a month needs of the months before it
(the latest results, or running totals) is one small row per team and month.  Only
such teams are cut, at most ``splits`` of them, so these rows are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivalry.functions.numbers import finite_or_null
from rivalry.operators import skew
from rivalry.operators.team_rows import team_rows
from rivalry.session import materialize

FORM_TIMES = 5
AFTER_ALL_GAMES = "9999-01-01 00:00:00"  # a time by which every game counts
_MONTH = "_month"


def _results(games: DataFrame) -> DataFrame:
    """Team rows with their start time and margin, null unless both scores are numbers."""
    margin = finite_or_null(F.col("points_for")) - finite_or_null(F.col("points_against"))
    return team_rows(games, ("played_at",)).select("team_id", "opponent_id", "played_at", margin.alias("margin"))


def _timeline(results: DataFrame, asked: DataFrame, keys: list[str], hot_rows: int) -> tuple[DataFrame, bool]:
    """One row per key and time with ``points`` and ``results`` (0 where something is only asked), and the month for hot keys.

    Also says whether any key is hot.
    """
    line = materialize(
        results.select(*keys, "played_at", "margin").unionByName(asked.select(*keys, "played_at", F.lit(None).cast("double").alias("margin")))
        .dropna(subset=keys).groupBy(*keys, "played_at").agg(F.sum("margin").alias("points"), F.count("margin").alias("results")))
    hot = skew.hot_keys(line, keys, min_rows=hot_rows).collect()  # at most `splits` rows
    if not hot:
        # always 0, but not a constant to the optimizer, for which rows dealt by team and month would not be dealt by team
        return line.withColumn(_MONTH, F.pmod(F.xxhash64(*keys), F.lit(1)).cast("int")), False
    hot_keys = line.sparkSession.createDataFrame(hot).select(*keys, F.lit(True).alias("_hot"))
    month = F.when(F.col("_hot"), F.year("played_at") * 12 + F.month("played_at")).otherwise(0)
    return line.join(F.broadcast(hot_keys), keys, "left").withColumn(_MONTH, month).drop("_hot"), True


def _earlier_months(by_month: DataFrame, keys: list[str], carried: Column) -> DataFrame:
    """``carried`` over the months before each month of the hot keys; a row per key and month."""
    before = Window.partitionBy(*keys).orderBy(_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(by_month.select(*keys, _MONTH, carried.over(before).alias("_earlier")))


def recent_form(results: DataFrame, asked: DataFrame, times: int = FORM_TIMES, hot_rows: int = 100_000) -> DataFrame:
    """``team_id, played_at, form``: the mean margin at the team's ``times`` latest start times with results before ``played_at``."""
    line, any_hot = _timeline(results, asked, ["team_id"], hot_rows)
    line = line.repartition("team_id", _MONTH).withColumn("_has", F.col("results") > 0)
    latest = Window.partitionBy("team_id", _MONTH, "_has").orderBy("played_at").rowsBetween(1 - times, 0)
    before = Window.partitionBy("team_id", _MONTH).orderBy("played_at").rowsBetween(Window.unboundedPreceding, -1)
    line = line.withColumn("_latest", F.when(F.col("_has"), F.collect_list(F.struct("points", "results")).over(latest)))
    known = line.withColumn("_known", F.last("_latest", ignorenulls=True).over(before))
    none = F.array().cast("array<struct<points: double, results: bigint>>")
    seen = F.coalesce("_known", none)
    if any_hot:
        tails = (line.filter(F.col(_MONTH) > 0).groupBy("team_id", _MONTH)
                 .agg(F.coalesce(F.max_by("_latest", F.when(F.col("_has"), F.col("played_at"))), none).alias("_tail")))
        known = known.join(_earlier_months(tails, ["team_id"], F.collect_list("_tail")), ["team_id", _MONTH], "left")
        seen = F.concat(F.coalesce(F.flatten("_earlier"), none), seen)
    seen = F.when(F.size(seen) > times, F.slice(seen, -times, times)).otherwise(seen)

    def total(field: str) -> Column:
        return F.aggregate(F.transform("_seen", lambda s: s[field].cast("double")), F.lit(0.0), lambda a, b: a + b)

    return (known.withColumn("_seen", seen)
            .select("team_id", "played_at", F.try_divide(total("points"), total("results")).alias("form")))


def head_to_head(results: DataFrame, asked: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """``team_id, opponent_id, played_at, h2h``: the mean margin of all results between the two before ``played_at``."""
    keys = ["team_id", "opponent_id"]
    line, any_hot = _timeline(results, asked, keys, hot_rows)
    before = Window.partitionBy(*keys, _MONTH).orderBy("played_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"points": F.coalesce(F.sum("points").over(before), F.lit(0.0)), "results": F.coalesce(F.sum("results").over(before), F.lit(0))}
    known = line.withColumns({f"_{name}": total for name, total in sums.items()})
    points, n = F.col("_points"), F.col("_results")
    if any_hot:
        months = line.filter(F.col(_MONTH) > 0).groupBy(*keys, _MONTH).agg(F.sum("points").alias("p"), F.sum("results").alias("n"))
        earlier = _earlier_months(months, keys, F.collect_list(F.struct("p", "n")))
        known = known.join(earlier, [*keys, _MONTH], "left")
        carried = F.coalesce(F.col("_earlier"), F.array().cast("array<struct<p: double, n: bigint>>"))
        points = points + F.aggregate(carried, F.lit(0.0), lambda a, m: a + F.coalesce(m["p"], F.lit(0.0)))
        n = n + F.aggregate(carried, F.lit(0).cast("bigint"), lambda a, m: a + m["n"])
    return known.select(*keys, "played_at", F.try_divide(points, n).alias("h2h"))


def form_features(asked: DataFrame, games: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """``asked`` with ``home_form``, ``away_form`` and ``h2h_margin``, each 0.0 where nothing is known.

    ``asked`` has home_id, away_id and played_at; only results of ``games`` from before that time count.
    Its own columns are kept, and so are repeated rows.
    """
    results = _results(games)
    home, away = (F.col(c).alias("team_id") for c in ("home_id", "away_id"))
    sides = asked.select("played_at", home).unionByName(asked.select("played_at", away))
    form = materialize(recent_form(results, sides, hot_rows=hot_rows).filter("form is not null"))
    pairs = head_to_head(results, asked.select("played_at", home, F.col("away_id").alias("opponent_id")), hot_rows).filter("h2h is not null")

    def of(side: str) -> DataFrame:
        return form.select(F.col("team_id").alias(f"{side}_id"), "played_at", F.col("form").alias(f"{side}_form"))

    pairs = pairs.select(F.col("team_id").alias("home_id"), F.col("opponent_id").alias("away_id"), "played_at", F.col("h2h").alias("h2h_margin"))
    return (asked.join(of("home"), ["home_id", "played_at"], "left").join(of("away"), ["away_id", "played_at"], "left")
            .join(pairs, ["home_id", "away_id", "played_at"], "left").na.fill(0.0, ["home_form", "away_form", "h2h_margin"]))


PREGAME_FEATURES_SQL = """
WITH g AS (SELECT row_number() OVER () AS r, * FROM games),
t AS (SELECT home_id AS team, away_id AS opp, played_at, home_pts - away_pts AS m FROM games
      UNION ALL SELECT away_id, home_id, played_at, away_pts - home_pts FROM games),
v AS (SELECT * FROM t WHERE m IS NOT NULL AND NOT isnan(m) AND team IS NOT NULL),
slots AS (SELECT team, played_at, sum(m) AS s, count(*) AS n FROM v GROUP BY ALL),
rolled AS (SELECT team, played_at, lead(played_at) OVER w AS next_at,
                  sum(s) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) / sum(n) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form
           FROM slots WINDOW w AS (PARTITION BY team ORDER BY played_at)),
h AS (SELECT r, avg(v.m) AS h2h FROM g JOIN v ON v.team = g.home_id AND v.opp = g.away_id AND v.played_at < g.played_at GROUP BY r)
SELECT game_id, home_id, away_id, coalesce(a.form, 0.0) AS home_form, coalesce(b.form, 0.0) AS away_form, coalesce(h2h, 0.0) AS h2h_margin
FROM g LEFT JOIN rolled a ON a.team = home_id AND a.played_at < g.played_at AND (a.next_at IS NULL OR a.next_at >= g.played_at)
       LEFT JOIN rolled b ON b.team = away_id AND b.played_at < g.played_at AND (b.next_at IS NULL OR b.next_at >= g.played_at)
       LEFT JOIN h USING (r)
"""
