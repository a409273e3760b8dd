import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from league_rows import GAME_COLUMNS, MATCHUP_COLUMNS
from rivalry.session import build_session

# A four-team league: a draw (game 2), a repeated pairing (Ash-Birch) and a
# team with no away games (Dogwood).
SMALL_LEAGUE = [
    (1, 1, "Ash", 2, "Birch", 30.0, 20.0),
    (2, 2, "Birch", 3, "Cedar", 25.0, 25.0),
    (3, 3, "Cedar", 1, "Ash", 10.0, 24.0),
    (4, 1, "Ash", 2, "Birch", 18.0, 21.0),
    (5, 4, "Dogwood", 3, "Cedar", 12.0, 28.0),
    (6, 4, "Dogwood", 1, "Ash", 20.0, 27.0),
]

# Elm and Fir never played; match 105 has a padded name.
SMALL_MATCHUPS = [
    (101, 1, "Ash", 2, "Birch"),
    (102, 4, "Dogwood", 3, "Cedar"),
    (103, 1, "Ash", 9, "Elm"),
    (104, 9, "Elm", 8, "Fir"),
    (105, 1, " Ash ", 3, "Cedar"),
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivalry-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rivalry-test-")


@pytest.fixture(scope="session")
def small_games(spark):
    return spark.createDataFrame(SMALL_LEAGUE, GAME_COLUMNS)


@pytest.fixture(scope="session")
def small_matchups(spark):
    return spark.createDataFrame(SMALL_MATCHUPS, MATCHUP_COLUMNS)


@pytest.fixture
def shuffles(spark):
    """Counts the hash shuffles in the plan of the table that a function makes, as if all tables were too large to broadcast."""
    def count(make) -> int:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            return make()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return count
