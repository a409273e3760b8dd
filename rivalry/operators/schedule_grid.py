"""Means over the opponents of all teams at once, on a schedule that is cut into cells.

There are nearly as many pairs of teams as games, so a round that moves a row per pair
moves the whole schedule each time.  Instead, teams are dealt into blocks and numbered
there.  The pairs between two blocks are a cell, which stays in place; a round only
moves each block's values, as one array, to the cells of its row, and the cells' sums
back.  What a round moves thus grows with the teams, not with the games.

Groups (such as seasons) never meet, so they are dealt into pools with blocks of their
own.  A cell holds about a 36th of the pairs, and a popular team's are spread over a row.

Both teams of a game are each other's opponents.  When the pairs come as one row per
game (``mutual``), two blocks share one cell, which gets the values of both and returns
sums for both.  The games are thus moved once, and repeated ones are added up in the cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivalry.session import materialize

CELLS, POOLS = 36, 64
TEAMS_PER_BLOCK = 4_000_000  # at most; an array of 32 MB
PAIRS_PER_ROW = 2_000_000
TEAMS_PER_PIECE = 100_000
_PAIRS = ("teams", "opponents", "n_games")
_SUMS = "block int, start int, total binary, games binary"


def _blocks(ratings: DataFrame, by: tuple[str, ...], whole_pairs: int) -> int:
    """Blocks a pool is cut into: as many as give the largest one its share of the cells.  ``n`` teams have at most ``n * n`` pairs."""
    sizes = [r["count"] for r in ratings.groupBy(_pool(by)).count().collect()]  # one row per pool
    largest = max(sizes, default=0)
    if largest * largest <= whole_pairs:
        return 1
    return max(math.ceil(math.sqrt(CELLS * largest / sum(sizes))), -(-largest // TEAMS_PER_BLOCK))


def _pool(by: tuple[str, ...]) -> Column:
    return (F.pmod(F.xxhash64(*by), F.lit(POOLS)) if by else F.lit(0)).cast("int").alias("pool")


def _block(by: tuple[str, ...], key: str, blocks: int) -> Column:
    """Blocks are numbered through all pools; ``cell = target's block * blocks + source's place in the pool``."""
    return (_pool(by) * blocks + F.pmod(F.xxhash64(*by, key), F.lit(blocks))).cast("int")


def _cells_of(blocks: int, as_target: bool, mutual: bool) -> Column:
    """The cells of a row or a column of blocks that ``block`` takes part in.  Mutual cells have their lower block as target."""
    block, place = F.col("block"), F.col("block") % blocks
    cell = (lambda other: block * blocks + other) if as_target else (lambda other: (block - place + other) * blocks + place)
    first, last = (place if mutual and as_target else F.lit(0)), (place if mutual and not as_target else F.lit(blocks - 1))
    return F.explode(F.transform(F.sequence(first, last), lambda other: cell(other).cast("int"))).alias("cell")


def _cells_with(blocks: int) -> Column:
    """All mutual cells that ``block`` takes part in, each once."""
    place = F.col("block") % blocks
    cell = lambda other: (F.col("block") - place + F.least(place, other)) * blocks + F.greatest(place, other)
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: cell(other).cast("int"))).alias("cell")


def _numbers(column, kind) -> np.ndarray:
    return np.frombuffer(column.as_py(), kind)


def _packed_cells(edges: DataFrame, teams: DataFrame, key: str, by: tuple[str, ...], blocks: int, mutual: bool) -> DataFrame:
    """The pairs of each cell as arrays of the two teams' numbers and their games."""
    met = edges.dropna(subset=[*by, key, "opp"]).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col(key).alias("_one"), F.col("opp").alias("_two"), "n_games",
        _block(by, key, blocks).alias("_block"), _block(by, "opp", blocks).alias("_opp_block"))
    if mutual:
        one, two = F.struct("_block", "_one"), F.struct("_opp_block", "_two")
        swapped = one > two
        met = met.withColumns({"_one": F.when(swapped, F.col("_two")).otherwise(F.col("_one")), "_two": F.when(swapped, F.col("_one")).otherwise(F.col("_two")),
                               "_block": F.least("_block", "_opp_block"), "_opp_block": F.greatest("_block", "_opp_block")})
    target, source = ([*[f"_{c}" for c in by], last] for last in ("_one", "_two"))
    # dealt by cell before they are added up, so that they move once
    pairs = (met.select((F.col("_block") * blocks + F.col("_opp_block") % blocks).cast("int").alias("cell"), *target, "_two", "n_games")
             .repartition("cell").groupBy("cell", *target, "_two").agg(F.sum("n_games").cast("int").alias("n_games")))
    as_target, as_source = (teams.select(_cells_of(blocks, side, mutual), *by, key, "number", F.lit(side).alias("is_target"))
                            for side in (True, False))

    def pack(found: pa.Table, listed: pa.Table) -> pa.Table:
        if not (found.num_rows and listed.num_rows):
            return pa.table({"cell": pa.array([], pa.int32()), **{name: pa.array([], pa.binary()) for name in _PAIRS}})
        is_target = listed["is_target"]
        numbers = listed.select([*by, key, "number"])
        met = found.join(numbers.filter(is_target).rename_columns([*target, "_number"]), target, join_type="inner", use_threads=False)
        met = met.join(numbers.filter(pc.invert(is_target)).rename_columns([*source, "_opp_number"]), source, join_type="inner", use_threads=False)
        arrays = [met[name].to_numpy().astype(np.int32) for name in ("_number", "_opp_number", "n_games")]
        starts = range(0, met.num_rows, PAIRS_PER_ROW)
        packed = {name: pa.array([a[i:i + PAIRS_PER_ROW].tobytes() for i in starts], pa.binary()) for name, a in zip(_PAIRS, arrays)}
        return pa.table({"cell": pa.array([found["cell"][0].as_py()] * len(starts), pa.int32()), **packed})

    return pairs.groupBy("cell").cogroup(as_target.unionByName(as_source).groupBy("cell")).applyInArrow(
        pack, "cell int, teams binary, opponents binary, n_games binary")


def _first_values(teams: DataFrame, n_starts: int) -> DataFrame:
    """Each block's ratings as one array per start; NaN where a team has none."""
    def collect(block: pa.Table) -> pa.Table:
        place = block["number"].to_numpy()
        rows = []
        for start in range(n_starts):
            values = np.full(len(place), np.nan)
            values[place] = block[f"_rating{start}"].to_numpy()
            rows.append(values.tobytes())
        return pa.table({"block": pa.array([block["block"][0].as_py()] * n_starts, pa.int32()), "start": pa.array(range(n_starts), pa.int32()), "total": pa.array(rows, pa.binary())})

    return teams.groupBy("block").applyInArrow(collect, "block int, start int, total binary")


def _cell_sums(blocks: int, sizes: dict[int, int], count: bool, mutual: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a cell adds to the sums of its target's teams (when mutual, of its source's too), and to their counts of games when asked."""
    def add(cell: pa.Table, sent: pa.Table) -> pa.Table:
        out: dict[str, list] = {"block": [], "start": [], "total": [], "games": []}
        target, place = divmod(sent["cell"][0].as_py(), blocks)
        source = target - target % blocks + place
        pairs = [[_numbers(c, np.int32) for c in row] for row in zip(*(cell[name] for name in _PAIRS))] if cell.num_rows else []
        for sender, start, values in zip(sent["block"].to_pylist(), sent["start"].to_pylist(), sent["total"]):
            values = _numbers(values, np.float64)
            rated = ~np.isnan(values)
            values = np.where(rated, values, 0.0)
            # the block that gets the sums, and the places of its teams and of their opponents in a pair
            ways = [(target, 0, 1)] * (sender == source) + [(source, 1, 0)] * (mutual and sender == target)
            for block, team, opponent in ways:
                size = sizes.get(block, 0)
                if not size:
                    continue
                total, games = np.zeros(size), np.zeros(size)
                for pair in pairs:
                    total += np.bincount(pair[team], pair[2] * values[pair[opponent]], size)
                    if count:
                        games += np.bincount(pair[team], pair[2] * rated[pair[opponent]], size)
                for name, value in zip(out, (block, start, total.tobytes(), games.tobytes() if count else None)):
                    out[name].append(value)
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return add


def _block_means(parts: pa.Table) -> pa.Table:
    """The sums of a block's cells divided by its games; 0.0 for teams without any."""
    def added(name: str) -> np.ndarray:
        arrays = [_numbers(c, np.float64) for c in parts[name] if c.is_valid]
        return sum(arrays[1:], arrays[0].copy())

    total, games = added("total"), added("games")
    means = np.divide(total, games, out=np.zeros(len(total)), where=games > 0)
    first = {name: parts[name].slice(0, 1).combine_chunks() for name in ("block", "start")}
    return pa.table({**first, "total": pa.array([means.tobytes()], pa.binary()), "games": pa.array([games.tobytes()], pa.binary())})


def _rounds_within_cells(cells: DataFrame, first: DataFrame, sizes: dict[int, int], rounds: list[int], mutual: bool) -> DataFrame:
    """All rounds of pools that are one cell each; nothing has to move between them."""
    add = _cell_sums(1, sizes, True, mutual)

    def play(cell: pa.Table, sent: pa.Table) -> pa.Table:
        found: dict[str, list] = {"block": [], "start": [], "round": [], "total": []}
        for i, start in enumerate(sent["start"].to_pylist()):
            latest = sent.slice(i, 1)
            unrated = np.isnan(_numbers(latest["total"][0], np.float64))
            for k in range(1, rounds[start] + 1):
                means = _block_means(add(cell, latest))
                for name, value in zip(found, (sent["cell"][0].as_py(), start, k, means["total"][0].as_py())):
                    found[name].append(value)
                values = np.where(unrated, np.nan, _numbers(means["total"][0], np.float64))
                latest = pa.table({"cell": latest["cell"], "block": latest["block"], "start": latest["start"], "total": pa.array([values.tobytes()], pa.binary())})
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(found.items(), kinds)})

    sent = first.select(F.col("block").alias("cell"), "block", "start", "total")
    return cells.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(play, "block int, start int, round int, total binary")


def _per_team(teams: DataFrame, rounds: DataFrame, keys: list[str], n_starts: int, n_rounds: int) -> DataFrame:
    """``_start, *keys, _means``: the rating and each round's mean of every rated team."""
    piece = F.floor(F.col("number") / TEAMS_PER_PIECE).cast("int").alias("piece")
    pieces = rounds.withColumn("piece", F.expr(f"explode(sequence(0, cast((length(total) - 1) / {8 * TEAMS_PER_PIECE} as int)))")).select(
        "block", "piece", "start", "round",
        F.expr(f"substring(total, piece * {8 * TEAMS_PER_PIECE} + 1, {8 * TEAMS_PER_PIECE})").alias("total"))
    out = T.StructType([T.StructField("_start", T.IntegerType()), *[T.StructField(k, teams.schema[k].dataType) for k in keys],
                        T.StructField("_means", T.ArrayType(T.DoubleType()))])

    def unpack(listed: pa.Table, values: pa.Table) -> pa.Table:
        place = listed["number"].to_numpy() % TEAMS_PER_PIECE
        means = np.zeros((n_starts, listed.num_rows, n_rounds + 1))
        for start, k, total in zip(values["start"].to_pylist(), values["round"].to_pylist(), values["total"]):
            means[start, :, k] = _numbers(total, np.float64)[place]
        tables = []
        for start in range(n_starts):
            rating = listed[f"_rating{start}"]
            means[start, :, 0] = rating.to_numpy()
            lists = pa.ListArray.from_arrays(np.arange(listed.num_rows + 1, dtype=np.int32) * (n_rounds + 1), means[start].ravel())
            table = pa.table({"_start": pa.array(np.full(listed.num_rows, start, np.int32)), **{k: listed[k] for k in keys}, "_means": lists})
            tables.append(table.filter(rating.is_valid()))
        return pa.concat_tables(tables)

    place = ["block", "piece"]
    return teams.withColumn("piece", piece).groupBy(*place).cogroup(pieces.groupBy(*place)).applyInArrow(unpack, out)


def opponent_means_by_round(edges: DataFrame, ratings: DataFrame, rounds: list[int], key: str, by: tuple[str, ...],
                            whole_pairs: int, mutual: bool = False) -> DataFrame:
    """``_start, *by, key, _means``: each team's rating, then the mean of its opponents' last means, round by round.

    ``ratings`` has one row per team with ``_rating0``, ``_rating1``, ... to start from (null: not rated), each
    propagated for its number of ``rounds``.  Rated teams without a rated opponent have the mean 0.0 and count in others' means.
    When ``mutual``, each row of ``edges`` counts for both of its teams.
    """
    keys = [*by, key]
    blocks = _blocks(ratings, by, whole_pairs)
    in_block = Window.partitionBy("block").orderBy(*keys)
    teams = materialize(ratings.withColumn("block", _block(by, key, blocks)).withColumn("number", F.row_number().over(in_block) - 1))
    sizes = {r["block"]: r["count"] for r in teams.groupBy("block").count().collect()}  # one row per block
    cells = _packed_cells(edges, teams, key, by, blocks, mutual)
    if blocks == 1:
        return _per_team(teams, _rounds_within_cells(cells, _first_values(teams, len(rounds)), sizes, rounds, mutual), keys, len(rounds), max(rounds))
    partitions = max(ratings.sparkSession.sparkContext.defaultParallelism, 2 * len(sizes) * blocks)
    cells = cells.repartition(partitions, "cell").persist(StorageLevel.DISK_ONLY)
    latest, games, all_rounds = _first_values(teams, len(rounds)), None, []
    receivers = _cells_with(blocks) if mutual else _cells_of(blocks, False, False)
    for k in range(1, max(rounds) + 1):
        going = [start for start, last in enumerate(rounds) if last >= k]
        sent = latest.filter(F.col("start").isin(going)).select(receivers, "block", "start", "total")
        parts = cells.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(_cell_sums(blocks, sizes, games is None, mutual), _SUMS)
        if games is not None:
            parts = parts.unionByName(games.filter(F.col("start").isin(going)))
        latest = materialize(parts.groupBy("block", "start").applyInArrow(_block_means, _SUMS))
        if games is None:
            nothing = F.expr("cast(null as binary)").alias("total")
            games = latest.select("block", "start", nothing, "games")
        all_rounds.append(latest.select("block", "start", F.lit(k).alias("round"), "total"))
    cells.unpersist()
    means = all_rounds[0]
    for more in all_rounds[1:]:
        means = means.unionByName(more)
    return _per_team(teams, means, keys, len(rounds), max(rounds))
