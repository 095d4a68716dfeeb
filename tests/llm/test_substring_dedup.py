import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.llm import queries
from parcelspark.llm.substring_dedup import (
    ANCHOR_PASSAGES,
    SHARD_WORDS,
    remove_duplicate_passages,
)
from parcelspark.llm.suffix_automaton import SuffixAutomaton
from parcelspark.settings import BROADCAST_BYTES
from tests.llm.support import documents, random_words, sha256, words
from tests.support import configured, rows

PASSAGES = st.text("ab", max_size=14)


def reference_substring_dedup(texts, n):
    """Return each document's words after removing n-word windows found in earlier documents."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        doc_words = words(text)
        windows = [tuple(doc_words[i : i + n]) for i in range(len(doc_words) - n + 1)]
        removed_indices = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(n)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]
        seen.update(windows)
    return remaining_words


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), PASSAGES), max_size=5),
    PASSAGES,
    st.integers(-2, 3),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, probe, probe_doc_id
):
    earlier_text = "|".join(text for doc_id, text in passages if doc_id < probe_doc_id)
    expected = [
        max(end - start for start in range(end + 1) if probe[start:end] in earlier_text)
        for end in range(1, len(probe) + 1)
    ]
    automaton = SuffixAutomaton.of((doc_id, list(text)) for doc_id, text in passages)
    assert automaton.matching_statistics(list(probe), probe_doc_id) == expected


@pytest.mark.parametrize(
    "thresholds",
    [{}, {BROADCAST_BYTES.key: 0, SHARD_WORDS.key: 300, ANCHOR_PASSAGES.key: 4}],
    ids=["broadcast", "shuffled and crowded"],
)
def test_substring_dedup_matches_reference(spark, thresholds):
    rng = random.Random(4)
    shared_passages = [random_words(rng, length) for length in (5, 11, 12, 13, 40, 90)]
    texts = {}
    for doc_id in rng.sample(range(-100, 900), 250):
        parts = [
            random_words(rng, rng.randrange(15), rng.choice([1, 2, 1000]))
            for _ in range(3)
        ]
        parts[1] = rng.choice(shared_passages)[rng.choice([0, 0, 1, 7]) :]
        texts[doc_id] = rng.choice([" ", "\n", " \t"]).join(
            word for part in parts for word in part
        )
    with configured(spark, thresholds):
        result = remove_duplicate_passages(
            documents(spark, texts.items()), min_words=12
        ).collect()
    assert {row.doc_id: words(row.text) for row in result} == reference_substring_dedup(
        texts, 12
    )
    for row in result:
        assert (
            row.n_words
            == len(words(texts[row.doc_id]))
            == len(words(row.text)) + row.n_removed
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 60_000))
    repetitive_text = "la " * 20_000
    cases = [
        (1, None, ""),
        (2, "", ""),
        *[(3, "a b c d", "a b c d")] * 2,
        *[(4, " é\n a  b\tc y\n", " é\n y\n")] * 2,
        (None, "a b c d", "a b c d"),
        (5, "A b c", "A b c"),
        (6, long_text, long_text),
        (7, f"{long_text} more", "more"),
        (8, repetitive_text, repetitive_text),
        (9, repetitive_text, ""),
        (10, "a b c p q r", "p q r"),
        (10, "p q r s t u", "p q r s t u"),
        (11, "s t u v", "v"),
    ]
    result = remove_duplicate_passages(
        documents(spark, [case[:2] for case in cases]), min_words=3
    )
    assert rows(result.select("doc_id", "text")) == rows(case[::2] for case in cases)


@pytest.mark.parametrize("given_rows", [[], [(1, "too short")], [(1, "")]])
def test_input_without_a_full_window_is_unchanged(spark, given_rows):
    result = remove_duplicate_passages(documents(spark, given_rows))
    assert rows(result.select("doc_id", "text")) == given_rows


def test_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, remaining_words in reference_substring_dedup(corpus_texts, 50).items():
        n_words = len(words(corpus_texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(remaining_words),
                sha256(" ".join(remaining_words)),
            )
        )
    assert rows(queries.repeated_passages(spark, corpus_dir)) == expected
