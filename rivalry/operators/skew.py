"""Salting for joins whose probe side has hot keys.

A lookup join ``facts.key = dim.key`` sends every fact row with the same key to
one task.  When one key holds a large share of the facts (a popular opponent,
say), that task dominates the stage.  ``hot_keys`` finds keys holding more than
``1 / splits`` of the fact rows and decides how many salt values each needs;
``salt_facts`` spreads their fact rows over those salts and ``salt_dim``
replicates the matching dimension rows once per salt.  Cold keys keep salt 0,
so nothing but the hot rows moves differently.

The hot table has at most ``splits`` rows by construction (each hot key holds
more than ``total / splits`` rows), which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
_N_SALTS = "_n_salts"


def default_splits(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(facts: DataFrame, keys: list[str], splits: int | None = None, min_rows: int = 100_000) -> DataFrame:
    """Keys of ``facts`` holding more than ``max(total / splits, min_rows)`` rows, with a salt count each."""
    splits = splits or default_splits(facts)
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    threshold = F.greatest(F.ceil(F.col("_total") / F.lit(splits)), F.lit(min_rows))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("_rows") > threshold)
        .select(*keys, F.ceil(F.col("_rows") / threshold).cast("int").alias(_N_SALTS))
    )


def salt_facts(facts: DataFrame, hot: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """Add ``_salt``: a hash of ``spread`` modulo the key's salt count for hot keys, else 0."""
    return (
        facts.join(F.broadcast(hot), keys, "left")
        .withColumn(SALT, F.when(F.col(_N_SALTS).isNull(), F.lit(0))
                    .otherwise(F.pmod(F.xxhash64(spread), F.col(_N_SALTS)).cast("int")))
        .drop(_N_SALTS)
    )


def salt_dim(dim: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_salt``: one copy of each hot key's row per salt value, cold rows once with salt 0."""
    return (
        dim.join(F.broadcast(hot), keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_N_SALTS), F.lit(1)) - 1)))
        .drop(_N_SALTS)
    )


def hot_keys_from_counts(dim: DataFrame, key: str, count_col: str, splits: int | None = None,
                         min_rows: int = 100_000) -> DataFrame | None:
    """Hot keys found from a per-key row count the dimension already carries.

    When ``count_col`` bounds how many fact rows share a key (a team's games
    bound its rows on either side of a games table), hot keys come from the
    dimension alone, without another pass over the facts.  Returns a broadcast
    table ``(key, _n_salts)`` or None when nothing is hot; it has at most
    ``splits`` rows because the counts sum to at most the fact rows.
    """
    splits = splits or default_splits(dim)
    total = dim.agg(F.sum(count_col).alias("_total"))
    threshold = F.greatest(F.ceil(F.col("_total") / F.lit(splits)), F.lit(min_rows))
    hot = (dim.crossJoin(F.broadcast(total)).filter(F.col(count_col) > threshold)
           .select(key, F.ceil(F.col(count_col) / threshold).cast("int").alias(_N_SALTS)))
    rows = hot.collect()  # bounded by `splits`
    if not rows:
        return None
    return F.broadcast(dim.sparkSession.createDataFrame(rows, hot.schema))


def salted_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot: DataFrame | None,
                  spread: str, how: str = "left") -> DataFrame:
    """``facts`` joined with one-row-per-key ``dim``; hot keys spread over several tasks.

    Fact rows of a hot key are split by a hash of ``spread`` and the key's
    dimension row is copied once per split; cold keys join as usual.  Rows that a
    left join keeps without a key match nothing, so they are split the same way.
    """
    keyed_dim = dim.withColumnRenamed(dim_key, fact_key)
    if hot is None and how != "left":
        return facts.join(keyed_dim, fact_key, how)
    if hot is None:
        salted_facts = facts.withColumn(SALT, F.lit(0))
        # always 0, but not a constant to the optimizer, which would drop it from the keys of the shuffle
        salted_dim = keyed_dim.withColumn(SALT, F.pmod(F.xxhash64(fact_key), F.lit(1)).cast("int"))
    else:
        keyed_hot = hot.withColumnRenamed(hot.columns[0], fact_key)
        salted_facts = salt_facts(facts, keyed_hot, [fact_key], spread)
        salted_dim = salt_dim(keyed_dim, keyed_hot, [fact_key])
    if how == "left":
        anywhere = F.pmod(F.xxhash64(spread), F.lit(default_splits(facts))).cast("int")
        salted_facts = salted_facts.withColumn(SALT, F.when(F.col(fact_key).isNull(), anywhere).otherwise(F.col(SALT)))
    return salted_facts.join(salted_dim, [fact_key, SALT], how).drop(SALT)


def grouped_key(by: tuple[str, ...], key: str) -> Column:
    """``key`` and its ``by`` groups as one column to join and salt on, null if any part is; just ``key`` without groups."""
    if not by:
        return F.col(key)
    parts = [F.col(c) for c in (*by, key)]
    return F.when(~F.exists(F.array(*[p.isNull() for p in parts]), lambda missing: missing),
                  F.struct(*[p.alias(f"part{i}") for i, p in enumerate(parts)]))


def find_hot(facts: DataFrame, key: str, splits: int | None = None, min_rows: int = 100_000) -> DataFrame | None:
    """``hot_keys`` of one column, collected (at most ``splits`` rows) and broadcast; None when nothing is hot."""
    hot = hot_keys(facts.select(key), [key], splits, min_rows)
    rows = hot.collect()  # bounded by `splits`
    if not rows:
        return None
    return F.broadcast(facts.sparkSession.createDataFrame(rows, hot.schema))
