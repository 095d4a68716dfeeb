"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from parcelspark.operators.columns import quote_name
from parcelspark.sources.filesystem import SUCCESS_MARKER_OPTIONS, escape_glob, find


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def text_version() -> Column:
    """Hash the text so that its offsets are never applied to a different text with the same id."""
    return xxhash64(col("text").cast("string"))


def save_once(
    spark: SparkSession, output_dir: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed table in ``output_dir``, building and writing it first if there is none.

    Each attempt writes to its own subdirectory, so partial output from a failure is never read.
    """
    if not find(spark, output_dir, "*/_SUCCESS"):
        attempt_path = f"{output_dir}/{uuid.uuid4().hex}"
        build().write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            attempt_path, compression="zstd"
        )
    committed_path = find(spark, output_dir, "*/_SUCCESS")[0].removesuffix("/_SUCCESS")
    return spark.read.parquet(escape_glob(committed_path))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def transform_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that rewrites ``text``, and return only the original columns of ``docs``.

    The other columns are passed through in a struct to avoid collisions with the operator's output
    columns. ``n_chars`` is recomputed if present.
    """
    passthrough = {
        name: docs[quote_name(name)] for name in docs.columns if name != "text"
    }
    transformed = operator(
        docs.select("doc_id", "text", struct(*passthrough.values()).alias("others"))
    )
    columns = {name: col("others")[name] for name in passthrough}
    columns |= {"text": col("text"), "n_chars": length("text").cast("long")}
    return transformed.select(*[columns[name].alias(name) for name in docs.columns])


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of close to ``max_rows`` rows, or all rows if they fit.

    Each task filters its rows before the global limit, so only about the sample size is shuffled.
    """
    bucket = pmod(xxhash64(key, lit("sample")), lit(max(df.count(), 1)))
    return df.filter(bucket < max_rows).orderBy(bucket, *df.columns).limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows of ``labels`` and join them to their texts.

    The limit allows the labels to be broadcast, which avoids shuffling the texts.
    """
    sample = hash_sample(labels.dropna(), "doc_id", max_rows).distinct()
    return select_texts(docs).join(broadcast(sample), "doc_id")
