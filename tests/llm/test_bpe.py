import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.llm import bpe, queries
from tests.llm.support import documents, sha256
from tests.support import frame, rows

# Fragments most likely to expose bugs in normalisation, pre-tokenisation and BPE merges.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　\x00.,!'<|>12٣aAeséßİıΣЖй̸́中😀",
    *(
        "'s",
        "'ll",
        "'RE",
        "aaaa",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


def reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=6))
def test_encode_and_decode_match_reference(any_tokenizers, texts):
    tokenizer, reference = any_tokenizers
    expected = [reference_token_ids(reference, text) for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encode_matches_reference_for_european_characters(any_tokenizers):
    tokenizer, reference = any_tokenizers
    texts = [f"{char} a{char}b. {char} \n{char}," for char in map(chr, range(0x600))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(reference, t) for t in texts
    ]


def test_round_trip_handles_edge_cases_and_empty_input(spark, any_tokenizers):
    tokenizer, reference = any_tokenizers
    long_word = "".join(random.Random(1).choices("abcdeé", k=30_000))
    input_rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (None, "No id"),
        (4, long_word),
    ]
    input_rows += [(5, "a" * 100_001), (6, "A long text. " * 400_000)]
    expected = [
        (doc_id, reference_token_ids(reference, text)) for doc_id, text in input_rows
    ]
    expected = [
        (*row, reference.decode(row[1], skip_special_tokens=False)) for row in expected
    ]
    assert rows(
        bpe.decode(bpe.encode(documents(spark, input_rows), tokenizer), tokenizer)
    ) == rows(expected)
    assert (
        rows(bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer)) == []
    )


def test_decode_skips_invalid_token_ids(spark, word_tokenizers):
    ids_df = frame(
        spark, "ids array<int>, text int", [(None, 1), ([-1, 320, None, 10**6, 321], 2)]
    )
    assert rows(bpe.decode(ids_df, word_tokenizers[0]).select("text")) == [
        ("",),
        ("a</w> b</w>",),
    ]


def test_rejects_unsupported_normaliser(word_tokenizers):
    spec = json.loads(word_tokenizers[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="normaliser"):
        bpe.BpeTokenizer(spec)


def test_round_trip_query_hashes_match_reference(
    spark, corpus_dir, corpus_texts, word_tokenizers
):
    reference, expected = word_tokenizers[1], []
    for doc_id, text in corpus_texts.items():
        ids = reference_token_ids(reference, text)
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert rows(queries.token_round_trip(spark, corpus_dir)) == rows(expected)
