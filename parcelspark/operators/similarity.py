"""Exact text similarity joins. Filters prune candidate pairs without false negatives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    length,
    levenshtein,
    lit,
    row_number,
    size,
    substring,
)

from parcelspark.functions.text import trigram_similarity, trigrams
from parcelspark.operators.columns import compute_once
from parcelspark.operators.joins import lookup_join, pair_join
from parcelspark.operators.sizing import checkpoint
from parcelspark.settings import get_parallelism

_ROUNDING_SLACK = 1e-9


def trigram_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], threshold: float
) -> DataFrame:
    """Find distinct ``text`` pairs with equal ``on`` keys and similarity of at least ``threshold``.

    Returns ``left_text``, ``right_text`` and their Jaccard ``similarity``. With trigrams sorted by
    ascending frequency, similar texts must have overlapping prefixes, so only those are joined
    (prefix and position filtering: Xiao, Wang, Lin and Yu, 2008). Each trigram also sets one bit
    of a signature; the signatures' Hamming distance is a lower bound on the differing trigrams.
    """
    combined_df = left.select(*on, "text", lit(True).alias("is_left")).union(
        right.select(*on, "text", lit(False))
    )
    texts_df = checkpoint(combined_df.distinct()).repartition(
        get_parallelism(left.sparkSession), *combined_df.columns
    )
    trigrams_df = texts_df.withColumn("grams", trigrams(col("text"))).select(
        *combined_df.columns,
        size("grams").alias("size"),
        explode_outer("grams").alias("gram"),
    )
    frequencies = trigrams_df.groupBy("gram").count()
    frequency_window = Window.partitionBy(*combined_df.columns).orderBy("count", "gram")
    text_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signature_bit = expr("shiftleft(1L, hash(gram) & 63)")
    # "rest" counts this trigram and all later ones: the maximum overlap from this position on.
    prefixes_df = checkpoint(
        lookup_join(trigrams_df, frequencies, ["gram"], "inner")
        .select(
            "*",
            (col("size") - row_number().over(frequency_window) + 1).alias("rest"),
            bit_or(signature_bit).over(text_window).alias("signature"),
        )
        .filter(col("rest") >= threshold * col("size") - _ROUNDING_SLACK)
    )

    def select_side(side: str, condition: str) -> DataFrame:
        aliased_cols = [
            f"{column} AS {side}_{column}"
            for column in ("text", "size", "rest", "signature")
        ]
        return prefixes_df.filter(condition).selectExpr(*on, "gram", *aliased_cols)

    total_size = col("left_size") + col("right_size")
    hamming_distance = expr("bit_count(left_signature ^ right_signature)")
    max_overlap = least("left_rest", "right_rest", (total_size - hamming_distance) / 2)
    candidates_df = (
        pair_join(
            select_side("left", "is_left"),
            select_side("right", "NOT is_left"),
            [*on, "gram"],
        )
        .filter(
            max_overlap >= total_size * threshold / (1 + threshold) - _ROUNDING_SLACK
        )
        .select(*on, "left_text", "right_text")
        .distinct()
    )
    similarity = trigram_similarity(col("left_text"), col("right_text"))
    return compute_once(candidates_df, {"similarity": similarity}).filter(
        col("similarity") >= threshold
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_edits: int
) -> DataFrame:
    """Find distinct row pairs whose Levenshtein distance, ``edits``, is at most ``max_edits``.

    Each right text is split into ``max_edits + 1`` segments. At least one must occur unchanged,
    at a nearby position, in any matching left text (Li, Deng, Wang and Feng, 2011).
    """
    num_segments = max_edits + 1

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start, end = (
            floor((col("_part") + i) * col("_length") / num_segments) for i in (0, 1)
        )
        return substring(text_col, start + shift + 1, end - start)

    segment_index = (
        right.withColumn("_length", length(right_col))
        .withColumn("_part", explode(lit(list(range(num_segments)))))
        .withColumn("_piece", extract_segment(right_col, 0))
    )
    # At least one unchanged segment has no more edits than segments on each side, bounding the shift.
    alignments = ", ".join(
        f"named_struct('_part', {segment}, '_shift', {delta_before}, '_growth', {delta_before + delta_after})"
        for segment in range(num_segments)
        for delta_before in range(-segment, segment + 1)
        for delta_after in range(segment - max_edits, max_edits - segment + 1)
    )
    probes = (
        left.selectExpr("*", f"inline(array({alignments}))")
        .withColumn("_length", length(left_col) - col("_growth"))
        .withColumn("_piece", extract_segment(left_col, col("_shift")))
    )
    edits = levenshtein(left_col, right_col, max_edits).alias("edits")
    candidates_df = pair_join(probes, segment_index, ["_length", "_part", "_piece"])
    return (
        candidates_df.select(*left.columns, *right.columns, edits)
        .filter("edits >= 0")
        .distinct()
    )
