"""Column helpers for aligning different sources to a common schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def map_columns(
    df: DataFrame, mapping: Mapping[str, str | None], allow_missing: bool = False
) -> DataFrame:
    """Select and rename the mapped columns.

    Missing columns are filled with null if ``allow_missing`` is set, and otherwise raise an error.
    """
    selected = {source: target for source, target in mapping.items() if target}
    missing = [source for source in selected if source not in df.columns]
    if missing and not allow_missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")

    def column_or_null(source: str) -> Column:
        return (
            lit(None).cast("string") if source in missing else col(quote_name(source))
        )

    return df.select(
        *[column_or_null(source).alias(target) for source, target in selected.items()]
    )


def tag_source(df: DataFrame, dataset: str, columns: Sequence[str] = ()) -> DataFrame:
    """Tag staged rows with their dataset and add any missing ``columns`` as null strings."""
    null_columns = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns({"dataset": lit(dataset), **null_columns})


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevent later filters from re-evaluating expensive expressions.

    Predicate pushdown inlines projected expressions into the filter, which repeats the parsing for
    every reference. Columns produced by a generator are never inlined.
    """
    passthrough = [name for name in df.columns if name not in columns]
    generator = f"inline(array(struct({', '.join(map(quote_name, columns))})))"
    return df.withColumns(dict(columns)).selectExpr(
        *map(quote_name, passthrough), generator
    )


def quote_name(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
