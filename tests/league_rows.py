"""Column lists and small helpers that several tests share."""

GAME_COLUMNS = "game_id long, home_id long, home_team string, away_id long, away_team string, home_pts double, away_pts double"
MATCHUP_COLUMNS = "match_id long, team1_id long, team1 string, team2_id long, team2 string"


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
