"""How many teams played in any range of months, from one stored sketch per month.

A month's sketch estimates its set of team ids in a few dozen KB, however many games it
had.  Sketches unite and intersect, so any range is answered from them alone, and a new
month adds one row without rereading games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivalry.session import work_dir
from rivalry.sources.tables import League

SKETCH_BITS = 13  # 8,192 kept hashes: sets up to that size are exact, larger ones have a standard error of about 1.1 %
SUMMARY = "teams binary, month date"


def monthly_summaries(games: DataFrame) -> DataFrame:
    """``month, teams``: a sketch of the team ids that played in each month."""
    month = F.trunc(F.col("played_at").cast("date"), "month").alias("month")
    sides = games.select(month, F.explode(F.array("home_id", "away_id")).alias("team_id"))
    return sides.groupBy("month").agg(F.theta_sketch_agg("team_id", SKETCH_BITS).alias("teams"))


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store a part per month, replacing those that are stored already."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def active_teams(spark: SparkSession, path: str) -> DataFrame:
    """``from_month, to_month, active_teams, returning_teams`` for every range of the stored months.

    Returning teams also played before the range.  Months without games count as months.
    """
    stored = spark.read.schema(SUMMARY).parquet(path)
    months = stored.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month")).join(stored, "month", "left")
    # a row per month of the calendar, so one task is enough
    before = F.theta_union_agg("teams", F.lit(SKETCH_BITS)).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    starts = months.select(F.col("month").alias("from_month"), before.alias("earlier"))
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    ranges = (starts.select("from_month").join(months.withColumnRenamed("month", "to_month"), F.col("from_month") <= F.col("to_month"))
              .select("from_month", "to_month", F.theta_union_agg("teams", F.lit(SKETCH_BITS)).over(so_far).alias("active")))
    returning = F.theta_sketch_estimate(F.theta_intersection("active", "earlier"))
    return ranges.join(starts, "from_month").select(
        "from_month", "to_month", F.coalesce(F.theta_sketch_estimate("active"), F.lit(0)).alias("active_teams"),
        F.coalesce(returning, F.lit(0)).alias("returning_teams"))


def active_team_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly summaries of all games, and answer every range of months from them."""
    path = f"{work_dir(spark, 'active_team_ranges')}/summaries"
    write_summaries(monthly_summaries(League(spark, root).games()), path)
    return active_teams(spark, path)
