"""Assessing documents by readable rules on their statistics, learnt from labelled examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from parcelspark.llm import arrays
from parcelspark.llm.decision_list import Rule, first_match, learn_rules
from parcelspark.llm.tables import labelled_sample, unique_column_name

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# The characters behind the counts of symbols, capitals, digits and punctuation.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_punctuation": b".,;:!?",
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.8,
    min_cover: int = 2,
) -> list[Rule]:
    """Rules that reject documents like those whose label ``quality`` is 0, in order of use.

    They are fitted on at most ``max_examples`` labelled documents, chosen by a hash of their id.
    Documents that fail the base rules, and labels with a null, are left out. Without examples of
    both kinds there are no rules. See ``learn_rules`` for the other parameters.
    """
    examples = labelled_sample(docs, labels.select("doc_id", "quality"), max_examples)
    counted = examples.select(
        "doc_id", "quality", _compute_text_counts(col("text")).alias("counts")
    )
    statistics = _compute_ratios(col("counts"))
    table = counted.filter(~_fails_base_rules(col("counts"))).select(
        *[value.alias(name) for name, value in statistics.items()],
        (col("quality") == 0).alias("is_bad"),
        xxhash64("doc_id", "quality", "counts").alias("order"),
    )
    table = table.toArrow().sort_by("order")
    values = {name: table[name].to_numpy() for name in statistics}
    return learn_rules(values, table["is_bad"].to_numpy(), min_precision, min_cover)


def assess_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add each text's ``COUNTS``, ``base_failed``, ``kept`` and ``rule``. Nothing is shuffled.

    Words are the runs between ASCII white space. ``n_dup_lines`` counts the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words in a three-word window that the text has
    more than once. A text fails the base rules if it has fewer than ``MIN_WORDS`` words or over
    ``MAX_REPEATED_PERCENT`` of them repeat. Otherwise it is kept unless a learnt ``rule`` holds.

    A null or empty text has no words and fails. Texts of any length count in full. Every row is
    assessed on its own, whatever its id. Columns with the name of a result are replaced.
    """
    name = unique_column_name(docs, "counts")
    counts = col(name)
    failed = _fails_base_rules(counts)
    rule = when(~failed, first_match(rules, _compute_ratios(counts)))
    decision = {"base_failed": failed, "kept": ~failed & rule.isNull(), "rule": rule}
    counted = docs.withColumn(name, _compute_text_counts(col("text")))
    return counted.withColumns(
        {count: counts[count] for count in COUNTS} | decision
    ).drop(name)


def filter_by_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that ``assess`` keeps, with their columns as they are."""
    assessed = assess_quality(docs.select(struct("*").alias("row"), "text"), rules)
    return assessed.filter("kept").select("row.*")


def _fails_base_rules(counts: Column) -> Column:
    repeats = 100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | repeats


def _compute_ratios(counts: Column) -> dict[str, Column]:
    """The ratios that rules may test. None depends on how long a text is."""

    def ratio(part: str, whole: str) -> Column:
        return counts[part] / greatest(counts[whole], lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _compute_text_counts(text: Column) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in arrays.slice_by_size(pc.binary_length(texts)):
                counts = _word_counts(texts[part]) | _line_counts(texts[part])
                counts |= _character_counts(texts[part])
                columns = [pa.array(counts[name], pa.int64()) for name in COUNTS]
                yield pa.StructArray.from_arrays(columns, COUNTS)

    # As a deterministic function it would run once for a filter and again for the columns.
    return text_counts.asNondeterministic()(coalesce(text.cast("string"), lit("")))


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = arrays.split_words(texts)
    own = _factorize_per_text(words, offsets)
    starts, _ = arrays.ngram_starts(offsets, 3)
    pairs = arrays.factorize(own[starts] * len(own) + own[starts + 1])
    windows = arrays.factorize(pairs * len(own) + own[starts + 2])
    repeated = starts[np.bincount(windows)[windows] > 1]
    is_repeated = np.zeros(len(own), bool)
    is_repeated[repeated[:, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(
            arrays.counts_to_offsets(pc.utf8_length(words).to_numpy())[offsets]
        ),
        "n_repeat_words": arrays.count_per_list(is_repeated, offsets),
        "n_distinct_words": _count_distinct_per_text(own, offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(split.flatten())).to_numpy() > 0
    )
    offsets = arrays.counts_to_offsets(has_word)[split.offsets.to_numpy()]
    own = _factorize_per_text(split.flatten().filter(has_word), offsets)
    lines = np.diff(offsets)
    return {
        "n_lines": lines,
        "n_dup_lines": lines - _count_distinct_per_text(own, offsets),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.from_string_array(texts)
    classes = np.zeros(0x100, np.uint8)
    for number, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        classes[list(characters)] = number
    classed = classes[data]
    return {
        name: arrays.count_per_list(classed == number, offsets)
        for number, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _factorize_per_text(strings: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Numbers in order of first appearance, equal only for equal strings of the same text."""
    return arrays.factorize(
        arrays.parent_indices(offsets) * len(strings) + arrays.factorize(strings)
    )


def _count_distinct_per_text(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.count_per_list(
        arrays.run_starts(np.maximum.accumulate(codes)), offsets
    )
