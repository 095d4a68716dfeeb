"""Upserts and updates by key. Each returns the new table state for the caller to write.

Keys must be unique on both sides; deduplicate a batch with ``ranking.get_last_per_key``. A batch
or patch whose measured size is small is broadcast, which avoids shuffling the large target table.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from parcelspark.operators.columns import union_sources
from parcelspark.operators.key_filter import can_use_bloom_filter, split_by_bloom_filter
from parcelspark.operators.sizing import Sized, SizedWithKeys, measure, ensure_sized
from parcelspark.settings import MERGE_TASK_BYTES, get_parallelism

STORED_COL = "_stored"
_IS_STORED_COL = "_is_stored"
_OTHERS_CHANGED_COL = "_others_changed"
_PATCH_COL = "_patch"


def replace_by_key(
    target: DataFrame, batch: DataFrame | Sized, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch, replacing matched rows in full. Columns missing from the batch become null."""
    batch = ensure_sized(batch)
    unmatched_df = target.join(select_keys(batch, keys).for_join, list(keys), "anti")
    return union_sources(unmatched_df, batch.frame).select(*target.columns)


def upsert_preserving(
    target: DataFrame,
    batch: DataFrame | Sized,
    keys: Sequence[str],
    protected_cols: Sequence[str],
    remembered: Sequence[str] = (),
    only_delivered: bool = False,
) -> DataFrame:
    """Upsert like ``replace_by_key``, but preserve ``protected_cols`` on existing rows.

    All other columns take the batch's values, including nulls. New rows have null protected columns.
    The existing values of the ``remembered`` columns are captured as in ``snapshot_columns``.
    ``only_delivered`` omits target rows whose keys are not in the batch, which saves a scan.
    """
    batch = ensure_sized(batch)
    batch_keys = select_keys(batch, keys)
    if not (batch_keys.is_small or only_delivered):
        return _upsert_large_batch(
            target, batch, batch_keys, protected_cols, remembered
        )
    if remembered:
        target = snapshot_columns(target, remembered)
        protected_cols = [*protected_cols, STORED_COL]
    protected_df = prefilter_target(
        target.select(*keys, *protected_cols), batch_keys, keys
    )
    merged_df = batch.frame.drop(*protected_cols).join(protected_df, list(keys), "left")
    unmatched_df = target.join(batch_keys.for_join, list(keys), "anti")
    passthrough_df = target.limit(0) if only_delivered else unmatched_df
    return union_sources(passthrough_df, merged_df).select(*target.columns)


def filter_newer_records(
    target: DataFrame,
    batch: DataFrame | Sized,
    keys: Sequence[str],
    version_col: str,
    protected_cols: Sequence[str] = (),
) -> DataFrame:
    """Return batch rows that are new or have a higher version, with the target's ``protected_cols``."""
    batch = ensure_sized(batch)
    existing_df = target.select(
        *keys, *protected_cols, col(version_col).alias("_version")
    )
    joined_df = batch.frame.join(
        prefilter_target(existing_df, batch, keys), list(keys), "left"
    )
    return joined_df.filter(f"_version IS NULL OR _version < {version_col}").drop(
        "_version"
    )


def prefilter_target(target: DataFrame, batch: Sized, keys: Sequence[str]) -> DataFrame:
    """Semi-join the target to the batch keys if they can be broadcast; otherwise return it as is."""
    batch_keys = select_keys(batch, keys)
    return (
        target.join(batch_keys.for_join, list(keys), "semi")
        if batch_keys.is_small
        else target
    )


def patch_value(column: str) -> Column:
    """Reference a patch column, for use in the ``rules`` of ``update_from``."""
    return col(_PATCH_COL)[column]


def update_from(
    target: DataFrame,
    patch: DataFrame | Sized,
    keys: Sequence[str],
    rules: Mapping[str, Column] | None = None,
    only_null: bool = False,
) -> DataFrame:
    """Update target rows from the patch rows with matching keys. Never inserts.

    Without ``rules``, each patch column overwrites the target column of the same name. With
    ``only_null``, only null values are updated.
    """
    patch = ensure_sized(patch)
    value_cols = [name for name in patch.frame.columns if name not in keys]
    packed_patch = patch.narrowed(
        lambda df: df.select(*keys, struct(*value_cols).alias(_PATCH_COL))
    )

    def update_column(name: str, value: Column) -> Column:
        should_update = col(_PATCH_COL).isNotNull()
        if only_null:
            should_update &= col(name).isNull()
        return when(should_update, value).otherwise(col(name))

    rules = rules or {name: patch_value(name) for name in value_cols}
    return (
        target.join(packed_patch.for_join, list(keys), "left")
        .withColumns(
            {name: update_column(name, value) for name, value in rules.items()}
        )
        .select(*target.columns)
    )


def update_where(
    target: DataFrame, condition: Column, update: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update only the rows that match a condition. Other rows bypass the update's shuffles."""
    should_update = coalesce(condition, lit(False))
    return union_sources(
        target.filter(~should_update), update(target.filter(should_update))
    )


def snapshot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy the current values of ``columns`` into a struct, for ``set_audit_timestamps``."""
    return df.withColumn(STORED_COL, struct(*columns))


def narrow_snapshot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prune the snapshot to the columns that may still change, with one change flag for the rest."""
    pruned_cols = [
        name for name in df.schema[STORED_COL].dataType.names if name not in columns
    ]
    retained_fields = [col(STORED_COL)[name].alias(name) for name in columns]
    snapshot = when(
        col(STORED_COL).isNotNull(),
        struct(*retained_fields, lit(False).alias(_OTHERS_CHANGED_COL)),
    )
    return df.withColumn(_OTHERS_CHANGED_COL, has_changed(pruned_cols)).withColumn(
        STORED_COL, snapshot
    )


def has_changed(columns: Sequence[str]) -> Column:
    """Check whether any of the columns differs from its snapshot, using null-safe equality."""
    return ~expr(" AND ".join(f"{name} <=> {STORED_COL}.{name}" for name in columns))


def set_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` by comparing each row with its snapshot.

    New rows get both timestamps. Existing rows get a new ``updated_at`` only if a final value
    differs from the snapshot, so a value that was cleared and restored counts as unchanged.
    """
    now = timestamp_ntz_literal(run_time)
    is_new = col(STORED_COL).isNull()
    is_changed = has_changed(df.schema[STORED_COL].dataType.names)
    timestamps = {
        "created_at": when(is_new, now).otherwise(col("created_at")),
        "updated_at": when(is_new | is_changed, now).otherwise(col("updated_at")),
    }
    return df.withColumns(timestamps).drop(STORED_COL)


def timestamp_ntz_literal(run_time: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def differing_columns(old_col: str, new_col: str, columns: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of fields that differ between two struct columns."""
    diff_exprs = [
        f"if({old_col}.{name} <=> {new_col}.{name}, null, '{name}')"
        for name in sorted(columns)
    ]
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def diff_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare two table states, returning ``change_type`` and ``changed_columns`` for every key.

    The change type is ``added``, ``removed``, ``changed`` or ``unchanged``.
    """
    old_df = before.select(*keys, struct(*columns).alias("old"))
    new_df = after.select(*keys, struct(*columns).alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("changed")
    )
    changed_columns = when(
        col("change_type") == "changed", differing_columns("old", "new", columns)
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .withColumn("change_type", change_type)
        .select(*keys, "change_type", changed_columns.alias("changed_columns"))
    )


def select_keys(batch: Sized, keys: Sequence[str]) -> Sized:
    """Select the key columns, which may be small enough to broadcast even if the batch is not."""
    batch_keys = batch.narrowed(lambda df: df.select(*keys))
    if isinstance(batch, SizedWithKeys) and set(keys) == set(batch.keys):
        return Sized(batch_keys.frame, batch.rows, batch.key_bytes)
    return batch_keys if batch_keys.is_small else measure(batch_keys.frame)


def _upsert_large_batch(
    target: DataFrame,
    batch: Sized,
    batch_keys: Sized,
    protected_cols: Sequence[str],
    remembered: Sequence[str],
) -> DataFrame:
    """Upsert with a Bloom filter where possible, so definite non-matches bypass the shuffle."""
    keys = batch_keys.frame.columns
    if not can_use_bloom_filter(target, batch_keys):
        return _upsert_in_one_join(target, batch, keys, protected_cols, remembered)
    candidates_df, unmatched_df = split_by_bloom_filter(target, batch_keys)
    merged_df = _upsert_in_one_join(
        candidates_df, batch, keys, protected_cols, remembered
    )
    return union_sources(
        snapshot_columns(unmatched_df, remembered) if remembered else unmatched_df,
        merged_df,
    )


def _upsert_in_one_join(
    target: DataFrame,
    batch: Sized,
    keys: Sequence[str],
    protected_cols: Sequence[str],
    remembered: Sequence[str],
) -> DataFrame:
    """Upsert with a full outer join, shuffling each side once before taking the snapshot."""
    update_cols = [
        name for name in target.columns if name not in (*keys, *protected_cols)
    ]
    batch_cols = [name for name in update_cols if name in batch.frame.columns]
    packed_batch = batch.narrowed(
        lambda df: df.select(*keys, struct(*batch_cols).alias(_PATCH_COL))
    )
    num_partitions = math.ceil(batch.bytes / MERGE_TASK_BYTES.get(target.sparkSession))
    if num_partitions > get_parallelism(target.sparkSession):
        # Spark never splits the partitions of a full join, so their sorts would spill to disk.
        target = target.repartition(num_partitions, *keys)
        packed_batch = packed_batch.narrowed(
            lambda df: df.repartition(num_partitions, *keys)
        )
    joined_df = target.withColumn(_IS_STORED_COL, lit(True)).join(
        packed_batch.for_join, list(keys), "full"
    )

    def merge_column(name: str) -> Column:
        value = patch_value(name) if name in batch_cols else lit(None)
        return when(col(_PATCH_COL).isNull(), col(name)).otherwise(value).alias(name)

    columns = [
        merge_column(name) if name in update_cols else col(name)
        for name in target.columns
    ]
    if remembered:
        columns.append(when(col(_IS_STORED_COL), struct(*remembered)).alias(STORED_COL))
    return joined_df.select(*columns)
