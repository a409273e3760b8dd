"""Run history, name-keyed linear runs and folder rankings agree with the jobs they are made of."""

from pyspark.sql import functions as F

from rivalry.plans import model_jobs, runs, upload_jobs


def test_history_has_one_row_per_stamp(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = {r.run_id: r for r in runs.run_history_summary(spark, root).collect()}
    assert sorted(rows) == sorted({stamp for stamp, _ in runs.HISTORY_RUNS})
    counts = runs.run_summary(spark, root).first()
    fit = model_jobs.ridge_fit(spark, root).first()
    for stamp, settings in runs.HISTORY_RUNS:
        r = rows[stamp]
        assert (r.model_type, r.rating_col) == (settings.model_type, settings.rating_col)
        assert (r.n_games, r.n_matchups) == (counts.n_games, counts.n_matchups)
        assert (r.coef is None) == (settings.model_type == "baseline")
    assert abs(rows["20270110_140000"].coef - fit.coef) < 1e-9


def test_name_keyed_run_ignores_ids(spark, scratch, small_games, small_matchups):
    for name, games in (("ids", small_games), ("names", small_games.drop("home_id", "away_id"))):
        games.write.parquet(f"{scratch}/{name}/games.parquet")
        small_matchups.withColumn("team1_id", F.lit(None).cast("long")).write.parquet(f"{scratch}/{name}/matchups.parquet")
    with_ids, without = (sorted(map(tuple, runs.name_mode_linear_run(spark, f"{scratch}/{n}").collect())) for n in ("ids", "names"))
    assert with_ids == without and len(without) == 5


def test_folder_rankings_are_those_of_the_chosen_file(spark, data_root):
    root = f"{data_root}/sf0.001"
    chosen = upload_jobs.batch_file_choice(spark, root).filter("status = 'ok'")
    expected = (upload_jobs.upload_file_rankings(spark, root).join(chosen, F.col("file_id") == F.col("train_file_id"))
                .select("batch_id", "Rank", "team_id", "Team", F.round("Rating", 9)))
    got = upload_jobs.upload_batch_rankings(spark, root).select("batch_id", "Rank", "team_id", "Team", F.round("Rating", 9))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())) and got.count()


def test_a_rerun_replaces_everything_its_stamp_published(spark, scratch, small_games, small_matchups):
    stamp = "20270110_120000"
    runs.publish_run(spark, runs.run(small_games, small_matchups, runs.RunSettings(model_type="linear")), scratch, stamp)
    first = runs.history_summary(spark, scratch).first()
    assert (first.model_type, first.n_matchups, first.n) == ("linear", 5, 6) and first.coef is not None
    again = runs.publish_run(spark, runs.run(small_games.filter("game_id < 4"), small_matchups.limit(0)), scratch, stamp)
    assert again.count() == 0 and runs.read_history(spark, scratch, "predictions").count() == 0
    assert runs.read_predictions_csv(spark, f"{scratch}/latest/predictions_csv").count() == 0
    summary = runs.history_summary(spark, scratch).collect()
    assert [tuple(r) for r in summary] == [(stamp, "baseline", "rating_shrunk", 3, 0, 3, None, None, None, None, None)]
    assert runs.read_rankings(spark, f"{scratch}/latest/rankings").count() == 3


def test_difference_of_two_published_runs(spark, scratch, small_games, small_matchups):
    """A repeated, a changed, an added and a removed prediction."""
    again = small_matchups.filter("match_id = 101")
    first = runs.run(small_games, small_matchups.union(again))
    second = runs.run(small_games, small_matchups.filter("match_id != 102").replace("Fir", "Ash").union(again.withColumn("match_id", F.lit(200).cast("long"))))
    runs.publish_run(spark, first, scratch, "20270110_120000")
    runs.publish_run(spark, second, scratch, "20270110_130000")
    rows = runs.published_diff(spark, scratch, "20270110_120000", "20270110_130000").collect()
    assert sorted((r.change, r.GameID, r.Team2, r.n_before, r.n_after) for r in rows) == [
        ("added", "200", "Birch", 0, 1), ("changed", "101", "Birch", 2, 1), ("changed", "104", "Ash", 0, 1), ("changed", "104", "Fir", 1, 0),
        ("removed", "102", "Cedar", 1, 0)]
    assert runs.published_diff(spark, scratch, "20270110_120000", "20270110_120000").count() == 0
