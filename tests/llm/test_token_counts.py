import random

from pyspark.sql.functions import col

from parcelspark.llm import queries
from parcelspark.llm.token_counts import apply_edits, count_tokens
from tests.llm.support import documents, random_words
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS, reference_token_ids
from tests.llm.test_pii import reference_base_spans
from tests.support import frame, rows

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: int, end: int, replacement: string>>"
)


def reference_apply_edits(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


def run_apply_edits(counts_df, edits, tokenizer):
    edits_df = frame(counts_df.sparkSession, EDITS_SCHEMA, edits.items())
    return apply_edits(
        counts_df.join(edits_df, "doc_id", "left"), col("edits"), tokenizer
    )


def test_token_counts_stay_exact_after_multiple_edit_rounds(spark, any_tokenizers):
    tokenizer, ref_tokenizer = any_tokenizers
    rng = random.Random(3)

    def make_random_text(fragment_limit):
        return "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, *" " * 15], k=rng.randrange(fragment_limit)
            )
        )

    def make_random_edits(text):
        starts = sorted(rng.randint(0, len(text)) for _ in range(rng.randrange(6)))
        return [
            (
                start,
                min(start + rng.choice([0, 1, 3, 200]), max_end),
                make_random_text(rng.choice([3, 3, 300])),
            )
            for start, max_end in zip(starts, [*starts[1:], len(text)])
        ]

    texts = {doc_id: make_random_text(900) for doc_id in range(400)}
    counts_df = count_tokens(documents(spark, texts.items()), tokenizer)
    for _ in range(3):
        edits = {doc_id: make_random_edits(text) for doc_id, text in texts.items()}
        texts = {
            doc_id: reference_apply_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        counts_df = run_apply_edits(counts_df, edits, tokenizer)
    expected = [
        (doc_id, text, len(reference_token_ids(ref_tokenizer, text)))
        for doc_id, text in texts.items()
    ]
    assert rows(counts_df.select("doc_id", "text", "n_tokens")) == expected


def test_edit_in_long_text_reencodes_only_local_context(spark, word_tokenizers):
    tokenizer, ref_tokenizer = word_tokenizers
    text = " ".join(random_words(random.Random(1), 200_000))
    edits = [(500_000, 500_003, "new words")]
    result = run_apply_edits(
        count_tokens(documents(spark, [(1, text)]), tokenizer), {1: edits}, tokenizer
    ).first()
    assert result.n_tokens_before == len(reference_token_ids(ref_tokenizer, text))
    assert result.n_tokens == len(
        reference_token_ids(ref_tokenizer, reference_apply_edits(text, edits))
    )
    assert result.n_reencoded_chars < 300


def test_handles_edge_case_rows_and_edits(spark, word_tokenizers):
    tokenizer = word_tokenizers[0]
    texts = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "a b c d"),
        (5, "a b"),
    ]
    edits = {
        1: [(0, 0, "x")],
        3: [(-5, 1, None), None, (None, 2, "y")],
        4: [(2, 99, " y"), (0, 3, "x")],
        5: [(1, 1, " x"), (1, 1, " c")],
    }
    result = run_apply_edits(
        count_tokens(documents(spark, texts), tokenizer), edits, tokenizer
    )
    assert rows(result.select("doc_id", "text", "n_tokens")) == [
        *[(None, "c", 1), (1, "x", 1), (2, "", 0), (3, " b", 1), (3, " b", 1)],
        *[(4, "x y", 2), (5, "a x c b", 4)],
    ]
    assert (
        rows(
            run_apply_edits(
                count_tokens(documents(spark, []), tokenizer), edits, tokenizer
            )
        )
        == []
    )


def test_query_counts_tokens_before_and_after_masking(
    spark, corpus_dir, corpus_texts, word_tokenizers
):
    expected = []
    for doc_id, text in corpus_texts.items():
        masks = [
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in reference_base_spans(text)
        ]
        counts = [
            len(reference_token_ids(word_tokenizers[1], t))
            for t in (text, reference_apply_edits(text, masks))
        ]
        expected.append((doc_id, *counts, len(masks)))
    result = queries.token_counts_after_masking(spark, corpus_dir).drop(
        "n_reencoded_chars"
    )
    assert rows(result) == rows(expected)
