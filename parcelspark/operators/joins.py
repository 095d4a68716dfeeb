"""Equi-joins that handle data skew by salting hot keys.

Each hot key is salted into a grid of tiles. A left row is replicated across one grid row and a
right row across one grid column, so every pair meets in exactly one tile. Each task sorts its rows
by a hash of their values and derives the salt from the row position. This distributes even
duplicate rows, and a retried task sends the same rows to each tile regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from parcelspark.operators.sizing import Sized, materialize, ensure_sized
from parcelspark.settings import HOT_KEY_PAIRS, HOT_KEY_ROWS, get_parallelism

_KEY_HASH = "_key_hash"
_TILES_PER_TASK = 4

# Row limit for the broadcast table of salt counts. If there are more hot keys, they are grouped
# into hash buckets, and all keys in a bucket use the largest salt counts that any of them needs.
_TILING_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup: DataFrame | Sized, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise the hot keys of ``df``, including null, are salted
    and their lookup rows replicated. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    lookup = ensure_sized(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join, list(keys), how)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.rows == 0:
        return df.join(lookup.for_join, list(keys), how)
    return _tiled_join(df, lookup.frame, keys, hot_keys, (_tile_count(df), lit(1)), how)


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], heavy: Sized | None = None
) -> DataFrame:
    """Inner join two DataFrames, handling skewed keys on either or both sides.

    Pass the result of ``find_skewed_join_keys`` as ``heavy`` to avoid recomputing it.
    """
    heavy = heavy or find_skewed_join_keys(left, right, keys)
    if heavy.rows == 0:
        return left.join(right, list(keys))
    num_tiles = _tile_count(left)
    # Square tiles minimize row replication.
    ideal_right_salts = F.round(
        sqrt(num_tiles * col("right_rows") / (col("left_rows") + 1))
    )
    num_right_salts = greatest(least(ideal_right_salts, num_tiles), lit(1))
    salt_counts = ceil(num_tiles / num_right_salts), num_right_salts
    return _tiled_join(left, right, keys, heavy, salt_counts, "inner")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Sized:
    """Find keys with too many rows for one task. ``load`` is the number of tasks each needs."""
    load = F.count("*") / HOT_KEY_ROWS.get(df.sparkSession)
    return materialize(
        df.groupBy(_key_hash(keys)).agg(load.alias("load")).filter("load > 1")
    )


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pair_cost: int = 1
) -> Sized:
    """Find join keys with too many input rows or output pairs for one task.

    Returns ``left_rows``, ``right_rows`` and ``load``, the number of tasks needed, per key hash.
    """
    spark = left.sparkSession
    key_hashes = left.select(_key_hash(keys), lit(True).alias("is_left")).union(
        right.select(_key_hash(keys), lit(False))
    )
    counts = key_hashes.groupBy(_KEY_HASH).agg(
        count_if("is_left").cast("double").alias("left_rows"),
        count_if(~col("is_left")).cast("double").alias("right_rows"),
    )
    load = greatest(
        col("left_rows") * col("right_rows") * (pair_cost / HOT_KEY_PAIRS.get(spark)),
        greatest("left_rows", "right_rows") / HOT_KEY_ROWS.get(spark),
    )
    return materialize(counts.withColumn("load", load).filter("load > 1"))


def split_by_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: Sized
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by a ``find_hot_keys`` or ``find_skewed_join_keys`` result."""
    hashed_df = df.select("*", _key_hash(keys))
    hot_key_hashes = hot_keys.narrowed(
        lambda keys_df: keys_df.select(_KEY_HASH)
    ).for_join
    return (
        hashed_df.join(hot_key_hashes, _KEY_HASH, "semi").drop(_KEY_HASH),
        hashed_df.join(hot_key_hashes, _KEY_HASH, "anti").drop(_KEY_HASH),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys for skew handling. Collisions are harmless, as joins match on the actual keys."""
    return xxhash64(*keys).alias(_KEY_HASH)


def _tile_count(df: DataFrame) -> Column:
    return least(ceil("load"), lit(_TILES_PER_TASK * get_parallelism(df.sparkSession)))


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Sized,
    salt_counts: tuple[Column, Column],
    how: str,
) -> DataFrame:
    """Run a salted join. ``salt_counts`` gives the number of left and right salts per hot key."""
    salt_cols = "_left", "_right"
    salted_keys, bucket = [*keys, *salt_cols], col(_KEY_HASH)
    if hot_keys.rows > _TILING_ROWS:
        bucket = pmod(bucket, _TILING_ROWS)
    max_counts = [
        F.max(count).cast("int").alias(name)
        for count, name in zip(salt_counts, salt_cols)
    ]
    salt_counts_df = broadcast(
        hot_keys.frame.groupBy(bucket.alias("_slot")).agg(*max_counts)
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        bucketed_df = df.select("*", _key_hash(keys)).withColumn("_slot", bucket)
        row_hash = when(
            col(salt_col) > 1, xxhash64(*df.columns, *map(isnull, df.columns))
        )
        hashed_df = bucketed_df.join(salt_counts_df, "_slot", "left").withColumn(
            "_order", row_hash
        )
        salt = pmod(xxhash64(monotonically_increasing_id()), coalesce(salt_col, lit(1)))
        salted_df = hashed_df.sortWithinPartitions("_order").withColumn(
            salt_col, salt.cast("int")
        )
        other_salts = explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1))
        replicated_df = salted_df.select(
            *df.columns, salt_col, other_salts.alias(other_salt_col)
        )
        # Tiles are small but compute-intensive, so AQE must not coalesce their partitions.
        return replicated_df.repartition(get_parallelism(df.sparkSession), *salted_keys)

    joined_df = add_salt(left, *salt_cols).join(
        add_salt(right, *reversed(salt_cols)).hint("merge"), salted_keys, how
    )
    return joined_df.drop(*salt_cols)
