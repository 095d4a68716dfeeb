import pytest
from pyspark.sql.functions import (
    count_distinct,
    desc,
    explode,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
)

from parcelspark.operators.joins import lookup_join, pair_join
from parcelspark.operators.sizing import checkpoint, materialize, measure
from parcelspark.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import assert_same_rows, configured, frame


def make_skewed_df(spark, column: str, num_rows: int):
    """Build a DataFrame where a third of the rows share a hot key and a third have a null key."""
    keys = [["hot", None, f"key {n % 20}"][n % 3] for n in range(num_rows)]
    return frame(spark, f"key string, {column} int", zip(keys, range(num_rows)))


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    df = make_skewed_df(spark, "n", 300)
    lookup_df = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("key 2", 3), (None, 4)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_pair_join_returns_each_pair_once(spark, any_size):
    left = make_skewed_df(spark, "a", 200)
    right = make_skewed_df(spark, "b", 90)
    left = left.union(left.limit(10))
    assert_same_rows(pair_join(left, right, ["key"]), left.join(right, "key"))


def test_pair_join_matches_and_distributes_hot_keys_that_collide_in_tile_table(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("parcelspark.operators.joins._TILING_ROWS", 3)
    left = make_skewed_df(spark, "a", 12_000)
    right = make_skewed_df(spark, "b", 60)
    joined_df = pair_join(left, right, ["key"])
    assert_same_rows(joined_df, left.join(right, "key"))
    with_task_df = joined_df.withColumn("task", spark_partition_id())
    assert (
        min(
            n
            for _, n in with_task_df.groupBy("key")
            .agg(count_distinct("task"))
            .collect()
        )
        > 1
    )


def test_duplicate_row_distribution_is_independent_of_input_order(spark, as_if_huge):
    lookup_df = frame(spark, "key int, value int", [(1, 1)])

    def join_sorted_by(order):
        sorted_df = spark.range(200_000, numPartitions=1).sortWithinPartitions(order)
        duplicates_df = checkpoint(
            sorted_df.selectExpr("1 AS key", "if(id < 50, id, 0) AS n")
        )
        return lookup_join(duplicates_df, lookup_df, ["key"])

    def count_by_partition(joined_df):
        return joined_df.groupBy(spark_partition_id(), "n").count()

    assert largest_partition_fraction(join_sorted_by("id")) < 0.5
    assert_same_rows(
        count_by_partition(join_sorted_by("id")),
        count_by_partition(join_sorted_by(desc("id"))),
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge):
    left = make_skewed_df(spark, "a", 1200).filter("key = 'hot'")
    right = make_skewed_df(spark, "b", 300)
    assert (
        largest_partition_fraction(lookup_join(left, right.filter("b = 0"), ["key"]))
        < 0.5
    )
    assert largest_partition_fraction(pair_join(left, right, ["key"])) < 0.5


def test_measured_size_includes_string_lengths(spark):
    short_text_df = frame(spark, "n int, text string", [(1, "a"), (2, None)])
    long_text_df = short_text_df.withColumn("nested", struct(repeat("text", 5000)))
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        assert measure(short_text_df).is_small
        assert not materialize(long_text_df).is_small
    assert materialize(long_text_df).rows == 2
    assert materialize(long_text_df.filter("false")).rows == 0


@pytest.mark.parametrize("hot_key_rows", [5, 1000])
def test_large_table_is_not_broadcast_when_spark_underestimates_size(
    spark, capsys, hot_key_rows
):
    lookup_df = spark.range(1).select(explode(sequence("id", lit(4999))).alias("key"))
    df = spark.range(100).selectExpr("id % 10 AS key")
    with configured(spark, {BROADCAST_BYTES.key: 1000, HOT_KEY_ROWS.key: hot_key_rows}):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert_same_rows(joined_df, df)
        joined_df.explain()
    assert "BroadcastHashJoin [key" not in capsys.readouterr().out
