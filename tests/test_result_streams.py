"""Weekly totals and scored predictions: the same outcome however the stream is cut, with a stop and restart."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rivalry.sources.tables import GAMES_SCHEMA
from rivalry.streaming import result_streams as rs
from rivalry.streaming.league_streams import read_delivered_games, read_games_stream


def game(i, played_at, after, home=None, away=None, notes=None):
    return (i, played_at.year, played_at, played_at + after, 1, "Ash", None, "Birch", home, away, "scorebot", notes)


@pytest.fixture(scope="module")
def feed():
    """Made-up results in the order they were recorded: late ones, repeats, corrections and missing scores."""
    rng, first = random.Random(3), datetime(2026, 3, 2)
    rows = []
    for i in range(200):
        played_at = first + timedelta(days=rng.randint(0, 120), hours=rng.randint(0, 23))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            after = timedelta(days=rng.choice([0, 0, 1, 29, 30, 31, 36, 45]), hours=rng.choice([0, 1]))
            rows.append(game(i, played_at, after, *(rng.choice([None, 1.0, 2.0, 5.0]) for _ in range(2))))
    rows += rows[:40]
    return sorted(rows, key=lambda r: (r[3], r[0]))


def run_in_drops(spark, rows, drops, folder, read, start):
    """Deliver the rows in that many files, with a stop and restart before the last."""
    size = -(-len(rows) // drops)
    for i in range(drops):
        spark.createDataFrame(rows[i * size:(i + 1) * size], GAMES_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/drop={i}")
        if i >= drops - 2:
            start(read(spark, f"{folder}/landing/*", 1), f"{folder}/out").awaitTermination()


@pytest.mark.parametrize("drops", [1, 4])
def test_weekly_totals(spark, feed, scratch, drops):
    run_in_drops(spark, feed, drops, scratch, read_delivered_games, rs.start_weekly_totals)
    expected = {}
    for r in set(feed):
        week = (r[2] - timedelta(days=r[2].weekday())).date()
        late = r[3] >= datetime.combine(week, datetime.min.time()) + timedelta(days=37)
        totals = expected.setdefault(week, [0, 0.0, 0, 0.0])
        totals[2 * late] += 1
        totals[2 * late + 1] += (r[8] or 0) + (r[9] or 0)
    got = {r.week: list(r)[1:] for r in rs.weekly_totals(spark, f"{scratch}/out").collect()}
    assert got == expected and sum(t[2] for t in expected.values()) > 0
    late_rows = spark.read.parquet(f"{scratch}/out/late_rows")
    assert late_rows.count() == sum(t[2] for t in expected.values())


def test_a_week_closes_thirty_days_after_its_end(spark):
    sunday = datetime(2026, 3, 8, 23)
    rows = [game(1, sunday, datetime(2026, 4, 7, 23, 59, 59) - sunday, 1.0, 2.0), game(2, sunday, datetime(2026, 4, 8) - sunday, 4.0, float("nan"))]
    assert [tuple(r) for r in rs.week_shares(spark.createDataFrame(rows, GAMES_SCHEMA)).collect()] == [(date(2026, 3, 2), 1, 3.0, 1, 4.0)]


@pytest.mark.parametrize("drops", [1, 4])
def test_each_prediction_is_scored_once(spark, feed, scratch, drops):
    run_in_drops(spark, feed, drops, scratch, read_games_stream, rs.start_scoring)
    fixtures = spark.createDataFrame(feed, GAMES_SCHEMA).select(*rs.FIXTURE).distinct().withColumn("predicted_margin", F.lit(1.5))
    got = {r.game_id: tuple(r)[4:] for r in rs.scored_predictions(fixtures, f"{scratch}/out").collect()}
    expected = {}
    for i in {r[0] for r in feed}:
        results = sorted((r[3], r[8], r[9]) for r in feed if r[0] == i and None not in (r[8], r[9]) and r[3] <= r[2] + timedelta(days=30))
        margin = results[0][1] - results[0][2] if results else None
        expected[i] = (1.5, "scored", margin, abs(margin - 1.5)) if results else (1.5, "unanswered", None, None)
    assert got == expected and {e[1] for e in expected.values()} == {"scored", "unanswered"}
