from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lower, spark_partition_id, upper

from parcelspark.operators import merge
from parcelspark.operators.columns import map_columns
from parcelspark.operators.sizing import measure
from parcelspark.settings import BROADCAST_BYTES, MERGE_TASK_BYTES
from tests.support import configured, frame, rows, count_shuffled_rows

MERGE_KEY = ["id"]


@pytest.fixture
def stored(spark):
    values = [(1, 3, "a"), (2, None, "b"), (3, 7, "c")]
    return frame(spark, "id int, value int, label string", values)


@pytest.fixture
def batch(spark):
    return frame(spark, "id int, value int", [(1, None), (2, 5), (4, 6)])


def test_replace_nulls_columns_missing_from_batch(stored, batch, any_size):
    expected = [(1, None, None), (2, 5, None), (3, 7, "c"), (4, 6, None)]
    assert rows(merge.replace_by_key(stored, batch, MERGE_KEY)) == expected


def test_upsert_overwrites_with_null_but_keeps_protected_columns(
    stored, batch, any_size
):
    expected = [(1, None, "a"), (2, 5, "b"), (3, 7, "c"), (4, 6, None)]
    assert (
        rows(merge.upsert_preserving(stored, batch, MERGE_KEY, ["label"])) == expected
    )


def make_id_value_df(spark, ids: range, value: int):
    ids_df = spark.range(ids.start, ids.stop, ids.step)
    return ids_df.selectExpr("id", f"{value} AS value", "string(id) AS label")


def test_large_upsert_avoids_shuffling_most_unmatched_target_rows(spark):
    ids = range(0, 22_000, 10)
    target_df = make_id_value_df(spark, range(20_000), 0)
    source_df = make_id_value_df(spark, ids, 1)
    with configured(spark, {BROADCAST_BYTES.key: 20_000}):
        merged_df = merge.upsert_preserving(target_df, source_df, MERGE_KEY, ["label"])
    expected = [(n, int(n in ids), str(n)) for n in range(20_000)]
    assert rows(merged_df.collect()) == expected + [
        (n, 1, None) for n in ids if n >= 20_000
    ]
    assert 4200 <= count_shuffled_rows(merged_df) < 6000


def test_large_upsert_keeps_partition_size_bounded_as_input_grows(spark):
    for size in (4000, 16_000):
        target_df = make_id_value_df(spark, range(size), 0)
        source_df = make_id_value_df(spark, range(size), 1)
        with configured(spark, {BROADCAST_BYTES.key: 0, MERGE_TASK_BYTES.key: 25_000}):
            merged_df = merge.upsert_preserving(
                target_df, source_df, MERGE_KEY, ["label"]
            )
        partition_sizes = [
            n for _, n in rows(merged_df.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == size and max(partition_sizes) < 700


@pytest.mark.parametrize(
    "stored_type, batch_type, spelling",
    [
        ("bigint", "bigint", "{}"),
        ("int", "bigint", "{}"),
        ("string collate utf8_lcase", "string collate utf8_lcase", "'k' || {}"),
    ],
)
def test_large_and_small_upserts_match_for_null_duplicate_and_mixed_type_keys(
    spark, stored_type, batch_type, spelling
):
    key_expr = spelling.format("nullif(id % 400, 9)")
    target_df = make_id_value_df(spark, range(500), 0).withColumn(
        "id", expr(key_expr).cast(stored_type)
    )
    source_df = make_id_value_df(spark, range(-30, 600, 3), 1)
    source_df = source_df.withColumn("id", upper(expr(key_expr)).cast(batch_type))

    def run_upsert(broadcast_bytes: int):
        with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
            merged_df = merge.upsert_preserving(
                target_df, source_df, MERGE_KEY, ["label"], remembered=["value"]
            )
        old_value = col(merge.STORED_COL)["value"].alias("old")
        return rows(
            merged_df.select(lower("id"), "value", "label", old_value).collect()
        )

    assert run_upsert(2000) == run_upsert(0) == run_upsert(BROADCAST_BYTES.default)


@pytest.mark.parametrize("values", [[], [(1, "ž"), (1, "ž"), (None, ""), (2, None)]])
def test_measured_batch_size_is_unchanged_after_restart(spark, new_run, values):
    source_df = frame(spark, "id int, label string", values)
    for run in (new_run(), new_run()):
        written = run.write_measured("batch", lambda: source_df, MERGE_KEY)
        assert rows(written.frame) == rows(source_df)
        assert (written.rows, written.bytes) == (len(values), measure(source_df).bytes)
        with configured(spark, {BROADCAST_BYTES.key: 0}):
            for keys in (MERGE_KEY, ["label"]):
                assert (
                    merge.select_keys(written, keys).bytes
                    == measure(source_df.select(*keys)).bytes
                )
    assert len(run.warehouse.versions("batch")) == 1


def test_update_never_inserts(stored, batch, any_size):
    assert rows(merge.update_from(stored, batch, MERGE_KEY)) == [
        (1, None, "a"),
        (2, 5, "b"),
        (3, 7, "c"),
    ]
    filled_df = merge.update_from(stored, batch, MERGE_KEY, only_null=True)
    assert rows(filled_df) == [(1, 3, "a"), (2, 5, "b"), (3, 7, "c")]


def test_update_where_preserves_rows_when_condition_is_null(stored):
    updated_df = merge.update_where(
        stored, col("value") > 3, lambda df: df.replace("c", "new")
    )
    assert rows(updated_df) == [(1, 3, "a"), (2, None, "b"), (3, 7, "new")]


def test_filter_newer_records_keeps_only_newer_versions_and_new_keys(spark, stored):
    source_df = frame(spark, "id int, value int", [(1, 3), (2, 0), (3, 8), (4, 0)])
    newer_df = merge.filter_newer_records(
        stored, source_df, MERGE_KEY, "value", ["label"]
    )
    assert rows(newer_df) == [(2, 0, "b"), (3, 8, "c"), (4, 0, None)]


_TABLES = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 1))


@settings(max_examples=10, deadline=None, database=None)
@given(old=_TABLES, new=_TABLES)
def test_audit_timestamps_are_set_only_for_new_or_changed_rows(spark, old, new):
    previous_time = datetime(2024, 1, 1)
    run_time = datetime(2025, 1, 1)
    ddl = "id int, value int, created_at timestamp_ntz, updated_at timestamp_ntz"
    target_df = frame(
        spark, ddl, [(*row, previous_time, previous_time) for row in old.items()]
    )
    source_df = frame(spark, "id int, value int", new.items())
    protected = ["created_at", "updated_at", merge.STORED_COL]
    merged_df = merge.upsert_preserving(
        merge.snapshot_columns(target_df, ["value"]), source_df, MERGE_KEY, protected
    )
    assert rows(merge.set_audit_timestamps(merged_df, run_time)) == [
        (
            key,
            value,
            previous_time if key in old else run_time,
            previous_time if (key, value) in old.items() else run_time,
        )
        for key, value in sorted((old | new).items())
    ]


def test_map_columns_handles_dotted_names_and_missing_columns(spark):
    source_df = spark.range(1).toDF("Ulice č.p.")
    mapping = {"Ulice č.p.": "street", "Město": "town", "Poznámka": None}
    assert map_columns(source_df, mapping, allow_missing=True).first().asDict() == {
        "street": 0,
        "town": None,
    }
    with pytest.raises(ValueError, match="Město"):
        map_columns(source_df, mapping)


def test_large_upsert_shuffles_each_side_once(stored, batch, as_if_huge, capsys):
    merge.upsert_preserving(stored, batch, MERGE_KEY, ["label"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_upsert_snapshots_target_values_including_null_and_duplicate_keys(
    spark, any_size
):
    target_df = frame(
        spark, "id int, value int", [(1, 3), (1, 3), (2, None), (None, 7)]
    )
    source_df = frame(spark, "id int, value int", [(1, None), (4, 6), (None, 8)])
    merged_df = merge.upsert_preserving(
        target_df, source_df, MERGE_KEY, [], remembered=["value"]
    )
    actual_df = merged_df.select("id", "value", col(merge.STORED_COL).cast("string"))
    existing_rows = [
        (1, None, "{3}"),
        (1, None, "{3}"),
        (2, None, "{null}"),
        (None, 7, "{7}"),
    ]
    assert rows(actual_df) == rows([*existing_rows, (4, 6, None), (None, 8, None)])


@pytest.mark.parametrize("values", [[], [(1, None), (4, 6), (4, 6), (None, 8)]])
def test_upsert_can_exclude_unmatched_target_rows(spark, values, any_size):
    target_rows = [
        (1, 3, "a", 0),
        (1, 3, "b", 0),
        (2, None, "c", 0),
        (None, 7, None, 0),
    ]
    target_df = frame(
        spark, "id int, value int, label string, derived int", target_rows
    )
    source_df = frame(spark, "id int, value int", values)
    upsert_args = source_df, MERGE_KEY, ["label"], ["value"]
    merged_df = merge.upsert_preserving(target_df, *upsert_args, only_delivered=True)
    expected_df = merge.upsert_preserving(
        target_df.join(source_df, MERGE_KEY, "semi"), *upsert_args
    )
    assert merged_df.dtypes == expected_df.dtypes
    assert Counter(merged_df.collect()) == Counter(expected_df.collect())


def test_narrow_snapshot_preserves_change_detection(spark, stored):
    previous_time = datetime(2024, 1, 1)
    run_time = datetime(2025, 1, 1)
    audit_columns = ["created_at", "updated_at"]
    target_df = stored.withColumns(
        {name: merge.timestamp_ntz_literal(previous_time) for name in audit_columns}
    )
    source_df = frame(
        spark, stored.schema.toDDL(), [(1, 0, "a"), (2, None, "x"), (4, None, None)]
    )
    merged_df = merge.upsert_preserving(
        target_df, source_df, MERGE_KEY, audit_columns, ["value", "label"]
    )
    narrowed_df = merge.narrow_snapshot(merged_df, ["value"])
    assert "label" not in narrowed_df.schema[merge.STORED_COL].dataType.names

    updates_df = frame(spark, "id int, value int", [(1, 3), (3, 8)])
    audit_df = merge.set_audit_timestamps(
        merge.update_from(narrowed_df, updates_df, MERGE_KEY), run_time
    ).select("id", *audit_columns)
    assert rows(audit_df) == [
        (1, previous_time, previous_time),
        (2, previous_time, run_time),
        (3, previous_time, run_time),
        (4, run_time, run_time),
    ]
