"""End-to-end runs: rate, rank, predict, and publish under a run stamp.

A run reads games and matchups, computes the ratings its settings ask for,
ranks every team, predicts every matchup with the baseline (rating difference)
or the linear (ridge) model, and publishes:

``history/<table>/run_id=<stamp>/``  one copy per stamp; rerunning a stamp
                                     replaces all that it published, so a run
                                     stopped half-way is simply rerun
``runs/<stamp>/predictions_csv/``    the headed CSV export, ordered by GameID
``latest/<table>/``                  the last run's outputs, overwritten

Stamps have the form ``yyyyMMdd_HHmmss``.  Rankings do not depend on the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivalry.operators import model as md
from rivalry.operators import predict as pr
from rivalry.operators import ranking as rk
from rivalry.operators import ratings as rt
from rivalry.plans import league
from rivalry.session import materialize, work_dir
from rivalry.sources import csv_files as cf
from rivalry.sources.tables import League, has_team_ids, table_path

MODEL_TYPES = ("baseline", "linear")
RATING_COLUMNS = ("rating_shrunk", "rating_sos")

RANKINGS_EXPORT_SCHEMA = T.StructType([
    T.StructField("Rank", T.LongType()),
    T.StructField("Team", T.StringType()),
    T.StructField("Rating", T.DoubleType()),
])

PREDICTIONS_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in pr.PREDICTION_COLUMNS])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class RunSettings:
    model_type: str = "baseline"
    rating_col: str = "rating_shrunk"
    alpha: float = rt.DEFAULT_ALPHA
    sos_weight: float = rt.DEFAULT_SOS_WEIGHT
    sos_iters: int = rt.DEFAULT_SOS_ITERS

    def problems(self) -> list[str]:
        """Names of the settings that make the run impossible, in a fixed order."""
        bad = []
        if self.model_type not in MODEL_TYPES:
            bad.append("model_type")
        if self.rating_col not in RATING_COLUMNS:
            bad.append("rating_col")
        if self.alpha is None or self.alpha < 0:
            bad.append("alpha")
        if self.sos_iters is None or self.sos_iters < 0:
            bad.append("sos_iters")
        return bad


@dataclass
class RunOutputs:
    ratings: DataFrame
    rankings: DataFrame
    predictions: DataFrame
    summary: DataFrame
    fit: DataFrame | None = None
    settings: RunSettings = RunSettings()


def run_stamp(now: datetime | None = None) -> str:
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


def summary_row(games: DataFrame, matchups: DataFrame, rankings: DataFrame) -> DataFrame:
    """One row: games read, matchups predicted, teams ranked."""
    return (
        games.agg(F.count(F.lit(1)).alias("n_games"))
        .crossJoin(matchups.agg(F.count(F.lit(1)).alias("n_matchups")))
        .crossJoin(rankings.agg(F.count(F.lit(1)).alias("n_teams_ranked")))
    )


def run(games: DataFrame, matchups: DataFrame, settings: RunSettings = RunSettings(),
        key: str = "team_id") -> RunOutputs:
    """Rate, rank and predict with one set of settings; nothing is written.

    ``key='team'`` runs in name mode, as for a games file without id columns:
    teams are keyed by exact name, rankings have no ids, and the linear model
    looks matchup sides up by their exact (untrimmed) names.
    """
    problems = settings.problems()
    if problems:
        raise ValueError(f"invalid run settings {problems}: {settings}")
    col = settings.rating_col
    ratings = materialize(league.ratings_for(
        games, col, settings.alpha, settings.sos_weight, settings.sos_iters, key=key))
    if key == "team":
        ratings = ratings.withColumn("team_id", F.lit(None).cast("bigint"))
        rankings = rk.build_rankings_by_name(ratings, col)
    else:
        rankings = rk.build_rankings(ratings, col)
    fit = None
    if settings.model_type == "baseline":
        predictions = pr.predict_baseline(matchups, ratings, col)
    else:
        fit = md.ridge_fit(md.training_set(games, ratings, col, key=key)).withColumn("rating_col", F.lit(col))
        predictions = pr.predict_linear(matchups, ratings, fit, col, key=key)
    return RunOutputs(ratings, rankings, predictions, summary_row(games, matchups, rankings), fit, settings)


def margin_text(c: Column) -> Column:
    """Plain decimal text for a margin: no exponent, and ``0.0`` rather than ``-0.0``."""
    return F.when(F.abs(c) < 1e7, (c + F.lit(0.0)).cast("string")).otherwise(c.cast("decimal(38,2)").cast("string"))


def predictions_as_text(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        F.col("GameID").cast("string").alias("GameID"), "Team1", "Team2", "PredictedWinner",
        margin_text(F.col("PredictedMargin")).alias("PredictedMargin"),
        margin_text(F.col("Team1_WinMargin")).alias("Team1_WinMargin"),
    )


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Headed CSV folder ordered by GameID; white space kept, fields with commas or quotes quoted."""
    (predictions_as_text(predictions.orderBy("GameID"))
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export as text; empty names and names with line breaks come back as written."""
    as_written = {"multiLine": "true", "emptyValue": "", "nullValue": "\u0000"}
    return spark.read.schema(PREDICTIONS_TEXT_SCHEMA).options(**CSV_OPTIONS, **as_written).csv(path)


def rankings_export(rankings: DataFrame) -> DataFrame:
    return rankings.select(F.col("Rank").cast("bigint"), "Team", F.col("Rating").cast("double"))


def write_rankings(rankings: DataFrame, path: str) -> None:
    rankings_export(rankings).write.mode("overwrite").parquet(path)


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RANKINGS_EXPORT_SCHEMA).parquet(path)


def _write_history(df: DataFrame, hist: str, table: str, run_id: str) -> None:
    # the stamp's own folder is overwritten, also by a run without rows
    df.write.mode("overwrite").parquet(f"{hist}/{table}/run_id={run_id}")


def read_history(spark: SparkSession, out_dir: str, table: str, run_id: str | None = None) -> DataFrame:
    """A published table of all stamps, or of one: ``predictions``, ``rankings``, ``summary`` or ``model_fit``."""
    kept = spark.read.schema(HISTORY_SCHEMAS[table] + ", run_id string").parquet(f"{out_dir}/history/{table}")
    return kept if run_id is None else kept.filter(F.col("run_id") == run_id)


def _published_predictions(spark: SparkSession, out_dir: str, run_id: str, outputs: RunOutputs) -> DataFrame:
    """A stamp's predictions; match ids are kept as text and come back in the run's own type."""
    kind = outputs.predictions.schema["GameID"].dataType
    preds = read_history(spark, out_dir, "predictions", run_id).withColumn("GameID", F.col("GameID").cast(kind))
    return preds.select(*pr.PREDICTION_COLUMNS)


def publish(spark: SparkSession, outputs: RunOutputs, out_dir: str, run_id: str) -> None:
    """Write the run's part of the history, its CSV export and the latest copies."""
    hist = f"{out_dir}/history"
    _write_history(outputs.predictions.withColumn("GameID", F.col("GameID").cast("string")), hist, "predictions", run_id)
    _write_history(rankings_export(outputs.rankings), hist, "rankings", run_id)
    settings = {"model_type": F.lit(outputs.settings.model_type), "rating_col": F.lit(outputs.settings.rating_col)}
    _write_history(outputs.summary.withColumns(settings), hist, "summary", run_id)
    fit = spark.createDataFrame([], HISTORY_SCHEMAS["model_fit"])
    if outputs.fit is not None:  # what a model doesn't have is null
        fit = fit.unionByName(outputs.fit, allowMissingColumns=True)
    _write_history(fit, hist, "model_fit", run_id)
    # exports are made from the written history, so nothing upstream is recomputed
    preds = _published_predictions(spark, out_dir, run_id, outputs)
    write_predictions_csv(preds, f"{out_dir}/runs/{run_id}/predictions_csv")
    write_predictions_csv(preds, f"{out_dir}/latest/predictions_csv")
    write_rankings(read_history(spark, out_dir, "rankings", run_id), f"{out_dir}/latest/rankings")


def run_and_publish(spark: SparkSession, root: str, settings: RunSettings, out_dir: str,
                    run_id: str | None = None, key: str | None = None) -> DataFrame:
    """A full run over the league folder ``root``; returns the published predictions.

    ``key`` is ``team_id`` or ``team``; by default teams are keyed by exact name when the games table lacks an id column.
    """
    lg = League(spark, root)
    key = key or ("team_id" if has_team_ids(spark, table_path(root, "games")) else "team")
    return publish_run(spark, run(lg.games(), lg.matchups(), settings, key), out_dir, run_id)


def run_csv_files(spark: SparkSession, games_path: str, matchups_path: str, settings: RunSettings, out_dir: str,
                  run_id: str | None = None) -> DataFrame:
    """A full run over two CSV files with header lines (or folders of such files); returns the published predictions.

    Columns are found by header alias, whatever their order; a missing required one stops the run before
    anything is written.  Match ids may be any text.  Without both team id columns, teams are keyed by exact name.
    """
    games = cf.read_games_csv(spark, games_path)
    matchups = cf.to_matchups(cf.read_matchups_csv(spark, matchups_path))
    # text is parsed once; the run reads the games several times
    outputs = run(materialize(cf.to_games(games)), materialize(matchups), settings, "team_id" if cf.id_mode(games) else "team")
    return publish_run(spark, outputs, out_dir, run_id)


def publish_run(spark: SparkSession, outputs: RunOutputs, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Publish under ``run_id`` (by default the present time) and return the predictions read back."""
    run_id = run_id or run_stamp()
    publish(spark, outputs, out_dir, run_id)
    return _published_predictions(spark, out_dir, run_id, outputs)


HISTORY_SCHEMAS = {
    "predictions": "GameID string, Team1 string, Team2 string, PredictedWinner string, PredictedMargin double, Team1_WinMargin double",
    "rankings": "Rank bigint, Team string, Rating double",
    "summary": "n_games bigint, n_matchups bigint, n_teams_ranked bigint, model_type string, rating_col string",
    "model_fit": "rating_col string, n bigint, coef double, intercept double, rmse double, r2 double, "
                 "terms map<string, double>",
}


# ---- jobs -----------------------------------------------------------------------------

def baseline_run(spark: SparkSession, root: str) -> DataFrame:
    """Default run: shrunk ratings, baseline predictions, published."""
    return run_and_publish(spark, root, RunSettings(), work_dir(spark, "baseline_run"))


def baseline_sos_run(spark: SparkSession, root: str) -> DataFrame:
    """Run on schedule-adjusted ratings with baseline predictions, published."""
    return run_and_publish(spark, root, RunSettings(rating_col="rating_sos"), work_dir(spark, "baseline_sos_run"))


def linear_shrunk_run(spark: SparkSession, root: str) -> DataFrame:
    """Run with the ridge model on shrunk ratings; the fit is published with the run."""
    return run_and_publish(spark, root, RunSettings(model_type="linear"), work_dir(spark, "linear_shrunk_run"))


def linear_sos_run(spark: SparkSession, root: str) -> DataFrame:
    """Run with the ridge model on schedule-adjusted ratings; the fit is published with the run."""
    settings = RunSettings(model_type="linear", rating_col="rating_sos")
    return run_and_publish(spark, root, settings, work_dir(spark, "linear_sos_run"))


def name_mode_linear_run(spark: SparkSession, root: str) -> DataFrame:
    """Run with the ridge model and teams keyed by exact name, as for games without id columns."""
    return run_and_publish(spark, root, RunSettings(model_type="linear"), work_dir(spark, "name_mode_linear_run"), key="team")


def history_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per published stamp: its settings, the rows that are kept under it, and its model fit (null without a model)."""
    def kept(table: str, name: str) -> DataFrame:
        return read_history(spark, out_dir, table).groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    fits = read_history(spark, out_dir, "model_fit").select("run_id", "n", "coef", "intercept", "rmse", "r2")
    return (read_history(spark, out_dir, "summary").select("run_id", "model_type", "rating_col", "n_games")
            .join(kept("predictions", "n_matchups"), "run_id", "left").join(kept("rankings", "n_teams_ranked"), "run_id", "left")
            .na.fill(0, ["n_matchups", "n_teams_ranked"]).join(fits, "run_id", "left"))


def published_diff(spark: SparkSession, out_dir: str, before: str, after: str) -> DataFrame:
    """The predictions that two published runs don't hold equally often, as whole rows with ``n_before`` and ``n_after``.

    ``change`` is ``removed`` or ``added`` if only one of the runs has the match id, else ``changed``.
    """
    counts = [F.count_if(F.col("run_id") == stamp).alias(name) for stamp, name in ((before, "n_before"), (after, "n_after"))]
    both = read_history(spark, out_dir, "predictions").filter(F.col("run_id").isin(before, after))
    held = both.groupBy(*pr.PREDICTION_COLUMNS).agg(*counts)
    match = Window.partitionBy("GameID")
    change = (F.when(F.sum("n_after").over(match) == 0, "removed").when(F.sum("n_before").over(match) == 0, "added").otherwise("changed"))
    return held.withColumn("change", change).filter("n_before != n_after").select("change", *pr.PREDICTION_COLUMNS, "n_before", "n_after")


HISTORY_RUNS = [
    ("20270110_120000", RunSettings()),
    ("20270110_130000", RunSettings(rating_col="rating_sos")),
    ("20270110_140000", RunSettings(model_type="linear")),
    ("20270110_150000", RunSettings(model_type="linear", rating_col="rating_sos")),
    ("20270110_120000", RunSettings()),
]


def run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish a run of each kind, repeat the first, and summarise the history."""
    out_dir = work_dir(spark, "run_history_summary")
    for stamp, settings in HISTORY_RUNS:
        run_and_publish(spark, root, settings, out_dir, stamp)
    return history_summary(spark, out_dir)


PUBLISH_HISTORY_STAMPS = ["20270110_120000", "20270110_130000", "20270110_120000"]


def publish_history(spark: SparkSession, root: str) -> DataFrame:
    """Three default runs, the last rerunning the first stamp; returns the prediction history."""
    out_dir = work_dir(spark, "publish_history")
    for stamp in PUBLISH_HISTORY_STAMPS:
        run_and_publish(spark, root, RunSettings(), out_dir, stamp)
    return (read_history(spark, out_dir, "predictions").withColumn("GameID", F.col("GameID").cast("bigint"))
            .select("run_id", *pr.PREDICTION_COLUMNS))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Games read, matchups predicted and teams ranked by the default run."""
    lg = League(spark, root)
    games = lg.games()
    teams = league.team_table(games).select("team_id")
    return summary_row(games, lg.matchups(), teams)


def predictions_export(spark: SparkSession, root: str) -> DataFrame:
    """Baseline predictions written as a headed CSV folder and read back as text."""
    lg = League(spark, root)
    path = f"{work_dir(spark, 'predictions_export')}/predictions_csv"
    write_predictions_csv(pr.predict_baseline(lg.matchups(), league.shrunk_ratings(lg.games())), path)
    return read_predictions_csv(spark, path)


def rankings_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk-rating rankings written with the export columns and read back with their schema."""
    lg = League(spark, root)
    path = f"{work_dir(spark, 'rankings_export')}/rankings"
    write_rankings(rk.build_rankings(league.shrunk_ratings(lg.games())), path)
    return read_rankings(spark, path)


# ---- DuckDB oracles (views: games, matchups): what each run returns -------------------

def _oracles():
    from rivalry.plans import model_jobs, rating_jobs

    rankings = f"SELECT Rank, Team, Rating FROM ({rating_jobs.RANKINGS_SHRUNK_SQL})"
    history = " UNION ALL ".join(
        f"SELECT '{stamp}' AS run_id, * FROM ({model_jobs.PREDICT_BASELINE_SHRUNK_SQL})"
        for stamp in sorted(set(PUBLISH_HISTORY_STAMPS)))
    return (model_jobs.PREDICT_BASELINE_SHRUNK_SQL, model_jobs.PREDICT_BASELINE_SOS_SQL,
            model_jobs.PREDICT_LINEAR_SHRUNK_SQL, model_jobs.PREDICT_LINEAR_SOS_SQL, history, rankings)


(BASELINE_RUN_SQL, BASELINE_SOS_RUN_SQL, LINEAR_SHRUNK_RUN_SQL, LINEAR_SOS_RUN_SQL,
 PUBLISH_HISTORY_SQL, RANKINGS_EXPORT_ROUNDTRIP_SQL) = _oracles()

RUN_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM games) AS n_games, (SELECT count(*) FROM matchups) AS n_matchups,
       (SELECT count(DISTINCT t) FROM (SELECT home_id AS t FROM games UNION ALL SELECT away_id FROM games)) AS n_teams_ranked
"""
