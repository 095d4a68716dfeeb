"""Type casting for staged string columns and validation against table constraints."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    split,
    substring_index,
    when,
)

from parcelspark.functions.parsing import parse_date, to_integer
from parcelspark.functions.text import MISSING_TOKENS, blank_to_null
from parcelspark.operators.columns import compute_once
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import measure
from parcelspark.schemas import Field

REASON_COLUMN = "reason"
RAW_COLUMN = "raw"


def cast_columns(
    staged_df: DataFrame,
    fields: Sequence[Field],
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Trim and cast the given string columns. Unparseable values become null."""
    trimmed_df = staged_df.withColumns(
        {f.name: blank_to_null(f.name, null_tokens) for f in fields}
    )
    return trimmed_df.withColumns(
        {f.name: _cast_field(f) for f in fields if f.type != "string"}
    )


def validate_rows(
    staged_df: DataFrame,
    fields: Sequence[Field],
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Cast and validate rows for use with ``get_valid_rows`` and ``get_rejected_rows``.

    Rejected rows get a ``reason`` and keep their original values in the ``raw`` struct. A reason
    already set by the reader, such as a wrong field count, takes precedence.
    """
    raw_df = staged_df.selectExpr(
        "*", f"struct({', '.join(f.name for f in fields)}) AS {RAW_COLUMN}"
    )
    reason = _rejection_reason(fields)
    if REASON_COLUMN in staged_df.columns:
        reason = coalesce(REASON_COLUMN, reason)
    validated_df = compute_once(
        cast_columns(raw_df, fields, null_tokens), {REASON_COLUMN: reason}
    )
    return validated_df.withColumn(
        RAW_COLUMN, when(col(REASON_COLUMN).isNotNull(), col(RAW_COLUMN))
    )


def prefilter_invalid_rows(
    staged_df: DataFrame,
    fields: Sequence[Field],
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Cheaply select a superset of the rows that ``validate_rows`` rejects, keeping raw values.

    A string within its length limit stays within it after trimming, so most columns need no cleaning.
    """
    fields_to_cast = [
        field for field in fields if field.required or field.allowed or field.bounds
    ]
    with_raw_df = staged_df.withColumns(
        {f"_{field.name}": col(field.name) for field in fields_to_cast}
    )
    candidates = cast_columns(with_raw_df, fields_to_cast, null_tokens).filter(
        _rejection_reason(fields).isNotNull()
    )
    restored_df = candidates.withColumns(
        {field.name: col(f"_{field.name}") for field in fields_to_cast}
    )
    return restored_df.select(*staged_df.columns)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.filter(col(REASON_COLUMN).isNull()).drop(
        REASON_COLUMN, RAW_COLUMN
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and ``reason``.

    The output is rebalanced to avoid writing one small file per task of a large scan.
    """
    typed_cols = validated_df.schema[RAW_COLUMN].dataType.names
    metadata_cols = [
        name
        for name in validated_df.columns
        if name not in (*typed_cols, RAW_COLUMN, REASON_COLUMN)
    ]
    rejected_df = validated_df.filter(col(REASON_COLUMN).isNotNull())
    return rejected_df.select(*metadata_cols, f"{RAW_COLUMN}.*", REASON_COLUMN).hint(
        "rebalance"
    )


def find_constraint_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode typed rows into one row per violation, identified by ``column_name`` and ``rule``."""
    violations = df.withColumn(
        "_finding", explode(split(_rejection_reason(fields), ", "))
    )
    return violations.select(
        *df.columns,
        substring_index("_finding", " ", 1).alias("column_name"),
        substring_index("_finding", " ", -1).alias("rule"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts in ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter("n_rows > 1")


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``child_df`` with no matching key in ``parent_df``."""
    return lookup_join(child_df, measure(parent_df.select(key)), [key], "anti")


def _cast_field(field: Field) -> Column:
    text = col(field.name)
    return parse_date(text) if field.type == "date" else to_integer(text, field.type)


def _rejection_reason(fields: Sequence[Field]) -> Column:
    """Build a violation list such as ``id required, street too_long``, or null for a valid row."""
    violation_exprs = [
        f"if({condition}, '{field.name} {rule}', null)"
        for field in fields
        for rule, condition in _rules(field)
    ]
    return expr(f"nullif(concat_ws(', ', {', '.join(violation_exprs) or 'null'}), '')")


def _rules(field: Field) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL violation predicate for each of the field's rules."""
    if field.required:
        yield "required", f"{field.name} IS NULL"
    if field.width:
        yield "too_long", f"length({field.name}) > {field.width}"
    if field.allowed:
        yield "not_allowed", f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
    if field.bounds:
        yield "out_of_range", f"{field.name} NOT BETWEEN {field.bounds[0]} AND {field.bounds[1]}"
