"""Column expressions for words and spans that run in subquadratic time in the text length.

Spark re-evaluates every expression inside a lambda for each element, and ``slice`` and
``substring`` are linear in the size of their full input. These helpers avoid both costs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    ceil,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def extract_words(text: Column) -> Column:
    """Extract words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if ``end <= start``."""
    return when(end > start, sequence(start, end - 1)).otherwise(F.array())


def elements(values: Column, start: Column, end: Column) -> Column:
    """Return the array elements at indices ``[start, end)``, with null for out-of-bounds indices."""
    return transform(index_range(start, end), lambda i: get(values, i))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        num_steps = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(lit(0), num_steps), array, scan_step)

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``start``, ``end`` (in code points) and ``value``."""

    def locate_matches(matches: Column) -> Column:
        segments = zip_with(
            split(text, pattern), matches, lambda gap, value: concat(gap, value)
        )
        ends = prefix_scan(
            transform(segments, lambda segment: length(segment)), lambda a, b: a + b
        )
        spans = zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, F.slice(spans, 1, size(matches))).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def extract_span_gaps(text: Column, spans: Column) -> Column:
    """Return the ``start`` and ``text`` of the gap before each span and after the last one.

    Spans must have ``start`` and ``end`` fields and be sorted by ``start``. They may overlap.
    """
    starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
    ends = array_append(spans["start"], length(text))

    def extract_gap(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (position / _BLOCK_CHARS).cast("int") for position in (start, end)
        )
        block_text = array_join(elements(blocks, first_block, last_block + 1), "")
        gap_text = substring(
            block_text, start % _BLOCK_CHARS + 1, greatest(end - start, lit(0))
        )
        return struct(start.alias("start"), gap_text.alias("text"))

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        lambda blocks: zip_with(
            starts, ends, lambda start, end: extract_gap(blocks, start, end)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, skipping spans fully covered by earlier ones."""

    def rebuild_text(gaps: Column) -> Column:
        def append_replacement(gap: Column, i: Column) -> Column:
            span = get(spans, i)
            return concat_ws("", gap.text, when(span.end > gap.start, span.replacement))

        return array_join(transform(gaps, append_replacement), "")

    return when(
        size(spans) > 0, let(extract_span_gaps(text, spans), rebuild_text)
    ).otherwise(text)
