"""Corpus-wide deduplication of line windows, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelspark.llm.expressions import WORD_PATTERN, elements, index_range, let
from parcelspark.llm.tables import text_version, select_texts, unique_column_name
from parcelspark.operators.sizing import save

_HASH_COLUMNS = ["high", "low"]


def remove_duplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate of an earlier window of consecutive lines.

    Text is split on line feeds, and windows are compared by a 128-bit hash without normalization.
    The first occurrence has the smallest ``doc_id``, then the smallest line number. Duplicates are
    identified on the input, before any removal. Windows without any words are never removed.

    Returns all rows and columns with the deduplicated ``text``, the original ``n_lines``,
    ``n_removed`` and ``removed_lines``, the merged ranges from ``start`` to ``end`` (zero-based,
    end-exclusive). Existing columns with those names are replaced.

    A null text stays null and has no lines. A text shorter than a window is unchanged, and a fully
    duplicated text becomes empty. Duplicate rows count as one document and get the same result.
    Different texts with the same id are separate documents, ordered by hash. Rows with a null id
    are excluded from matching and keep their text.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = save(_hash_line_windows(select_texts(docs).dropna(), window_lines))
    position = struct("doc_id", "version", "line")
    first_occurrences = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    duplicate_hashes = save(first_occurrences.filter("n > 1").drop("n"))
    duplicates = windows.join(duplicate_hashes, _HASH_COLUMNS).filter(
        position > col("first")
    )

    ranges_col = unique_column_name(docs, "covered")
    starts = sort_array(collect_set("line"))
    doc_ranges = duplicates.groupBy("doc_id", "version").agg(
        let(starts, lambda bound: _merge_window_ranges(bound, window_lines)).alias(
            ranges_col
        )
    )
    removed_ranges = coalesce(ranges_col, array())
    lines = split("text", "\n")
    deduped_text = let(lines, lambda bound: _drop_line_ranges(bound, col(ranges_col)))
    output_columns = {
        "text": when(col(ranges_col).isNotNull(), deduped_text).otherwise(col("text")),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": aggregate(
            removed_ranges, lit(0), lambda acc, r: acc + r.end - r.start
        ).cast("long"),
        "removed_lines": removed_ranges,
    }
    join_condition = (docs["doc_id"] == doc_ranges["doc_id"]) & (
        text_version() == doc_ranges["version"]
    )
    joined = docs.join(doc_ranges, join_condition, "left").drop(
        doc_ranges["doc_id"], doc_ranges["version"]
    )
    return joined.withColumns(output_columns).drop(ranges_col)


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the starting ``line`` and both hash halves of each window that contains a word."""

    def hash_window(lines: Column, start: Column) -> Column:
        window = [lines[start + k] for k in range(window_lines)]
        has_word = exists(array(*window), lambda line: line.rlike(WORD_PATTERN))
        high, low = (xxhash64(lit(seed), *window) for seed in (1, 2))
        return when(
            has_word, struct(start.alias("line"), high.alias("high"), low.alias("low"))
        )

    def hash_all_windows(lines: Column) -> Column:
        starts = index_range(lit(0), size(lines) - window_lines + 1)
        return array_compact(transform(starts, lambda start: hash_window(lines, start)))

    versioned_texts = texts.withColumn("version", text_version())
    return versioned_texts.select(
        "doc_id", "version", inline(let(split("text", "\n"), hash_all_windows))
    )


def _merge_window_ranges(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be sorted."""

    def find_boundaries(direction: int) -> Column:
        def is_boundary(start: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(starts, i + direction) - start) > window_lines, lit(True)
            )

        return F.filter(starts, is_boundary)

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _drop_line_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges.end, 0)
    ends = array_append(ranges.start, size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: elements(lines, start, end)
    )
    return array_join(flatten(retained_slices), "\n")
