import random

import pytest

from parcelspark.llm import queries
from parcelspark.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import documents, uses_python_udf, words
from tests.support import rows


def reference_line_dedup(texts, n=3):
    """Scan n-line windows in document order and remove non-blank ones that occurred earlier."""
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for i in range(len(lines) - n + 1):
            window = "\n".join(lines[i : i + n])
            if window in seen and words(window):
                removed_indices.update(range(i, i + n))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, len(lines), len(removed_indices), "\n".join(remaining_lines)


@pytest.mark.parametrize("window_lines", [1, 3])
def test_line_dedup_matches_reference(spark, window_lines):
    rng = random.Random(6)
    lines = ["", "", " ", "a", "b", "ab", "a ", "é", "c\r"]
    texts = {
        i: "\n".join(rng.choices(lines, k=rng.randrange(20))) for i in range(-50, 100)
    }
    result = remove_duplicate_lines(documents(spark, texts.items()), window_lines)
    expected = list(reference_line_dedup(texts, window_lines))
    assert rows(result.select("doc_id", "n_lines", "n_removed", "text")) == expected
    assert not uses_python_udf(result)


def test_merges_overlapping_and_adjacent_windows(spark):
    texts = ["\n".join("abcd-xyz"), "\n".join("1abcdxyz2abc")]
    row = (
        remove_duplicate_lines(documents(spark, enumerate(texts)))
        .filter("doc_id = 1")
        .first()
    )
    assert (row.text, list(map(tuple, row.removed_lines))) == (
        "1\n2",
        [(1, 8), (9, 12)],
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    cases = [
        (1, None, None, 0),
        (2, "", "", 1),
        *[(3, "a\nb\nc", "a\nb\nc", 3)] * 2,
        *[(4, "a\nb\nc", "", 3)] * 2,
        (None, "a\nb\nc", "a\nb\nc", 3),
        (5, f"{long_text}\n{long_text}", long_text, 200_000),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = remove_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    expected = [(doc_id, text, n_lines, "extra") for doc_id, _, text, n_lines in cases]
    assert rows(result.select("doc_id", "text", "n_lines", "covered")) == rows(expected)
    assert rows(remove_duplicate_lines(documents(spark, []))) == []


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    input_rows = [(1, "abc"), (2, "abcd"), (2, "wxyz"), (3, "klm1"), (3, "klm2")]
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in input_rows]
    )
    result = remove_duplicate_lines(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert rows(result.filter("doc_id = 2").select("text")) == [("d",), ("w\nx\ny\nz",)]
    assert rows(result.filter("doc_id = 3").select("n_removed")) == [(0,), (3,)]


def test_query_matches_reference(spark, corpus_dir, corpus_texts):
    assert rows(queries.repeated_lines(spark, corpus_dir)) == list(
        reference_line_dedup(corpus_texts)
    )
