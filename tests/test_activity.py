"""Team counts of month ranges from sketches against exact sets."""

import random
from datetime import date, datetime

import pytest

from rivalry.plans import activity_jobs as aj

COLUMNS = "home_id long, away_id long, played_at timestamp"
MONTHS = [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]


@pytest.mark.parametrize("n_games,n_teams,error", [(300, 60, 0), (60_000, 40_000, 0.05)])
def test_ranges_equal_sets(spark, scratch, n_games, n_teams, error):
    rng = random.Random(n_games)
    # made-up games, none of them in December; ids can be missing
    games = [(rng.choice([None, rng.randrange(n_teams)]), rng.randrange(n_teams), datetime(*rng.choice([(2024, 11), (2025, 1), (2025, 2)]), rng.randint(1, 28)))
             for _ in range(n_games)]
    aj.write_summaries(aj.monthly_summaries(spark.createDataFrame(games, COLUMNS)), scratch + "/summaries")
    played = {m: {t for h, a, at in games if at.date().replace(day=1) == m for t in (h, a) if t is not None} for m in MONTHS}
    rows = aj.active_teams(spark, scratch + "/summaries").collect()
    assert sorted((r.from_month, r.to_month) for r in rows) == [(a, b) for a in MONTHS for b in MONTHS if a <= b]
    for r in rows:
        active = set().union(*(played[m] for m in MONTHS if r.from_month <= m <= r.to_month))
        earlier = set().union(*(played[m] for m in MONTHS if m < r.from_month))
        assert abs(r.active_teams - len(active)) <= error * len(active)
        assert abs(r.returning_teams - len(active & earlier)) <= error * len(active | earlier)
