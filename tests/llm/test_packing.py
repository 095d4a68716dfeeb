import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from parcelspark.llm import packing, queries
from parcelspark.llm.packing_plan import (
    non_negative_least_squares,
    plan_packs,
    plan_slots,
)
from tests.llm.support import documents, random_words
from tests.llm.test_bpe import reference_token_ids
from tests.support import frame, rows


def validated_sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting that it is contiguous and fits the window."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= window
    )
    return list(end_offsets.values())


def assert_all_tokens_packed(pieces, texts, ref_tokenizer):
    ids_by_doc = {
        doc_id: [*reference_token_ids(ref_tokenizer, text), 1]
        for doc_id, text in texts.items()
    }
    n_packed = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            n_packed[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        n_packed[piece.doc_id] += piece.length
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : n_packed[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    assert n_packed == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.normal(5, 10, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all() and (neg_gradient < 1e-6).all()
    assert np.allclose(neg_gradient[solution > 0], 0, atol=1e-6)


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([1, 7, 64, 1001, 2048]), st.integers(1, 3), st.data())
def test_packing_plan_preserves_length_histogram(window, depth, data):
    counts = st.integers(1, 9) | st.integers(1, 10**12)
    histogram = data.draw(st.dictionaries(st.integers(1, window), counts, max_size=60))
    packed_histogram = Counter()
    for pack in plan_packs(histogram, window, depth):
        assert pack.repeats > 0 and 0 < pack.tokens <= window
        for length, count in pack.contents:
            packed_histogram[length] += count * pack.repeats
    assert packed_histogram == histogram


def test_least_squares_uses_fewer_sequences_than_greedy_packing():
    histogram = {40: 1000, 30: 2000}
    assert sum(pack.repeats for pack in plan_packs(histogram, 100)) == 1000
    assert sum(pack.repeats for pack in plan_packs(histogram, 100, depth=1)) == 1167


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([1, 7, 64, 2048]), st.sampled_from([0, 0.01, 0.2]), st.data())
def test_slots_assign_every_token_once_within_padding_limit(window, max_padding, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 60), max_size=12)
    )
    assignments = [
        (
            slot.first_rank + n,
            slot.first_sequence + n // slot.times,
            n % slot.times,
            slot,
        )
        for slot in plan_slots(histogram, window, max_padding=max_padding)
        for n in range(slot.pieces)
    ]
    piece_lengths = Counter()
    sequence_lengths = Counter()
    for rank, _, _, slot in sorted(
        assignments, key=lambda assignment: assignment[3].skip
    ):
        assert piece_lengths[rank] == slot.skip
        piece_lengths[rank] += slot.take
    for _, sequence_id, index, slot in sorted(
        assignments, key=lambda assignment: assignment[3].at
    ):
        assert (
            sequence_lengths[sequence_id]
            == slot.at + index * slot.take
            <= window - slot.take
        )
        sequence_lengths[sequence_id] += slot.take

    assert dict(piece_lengths) == dict(enumerate(sorted(Counter(histogram).elements())))
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    padding = len(sequence_lengths) * window - sequence_lengths.total()
    assert padding < window or padding <= max_padding * len(sequence_lengths) * window


def test_plan_stays_small_when_splitting_trillions_of_pieces():
    rng = random.Random(4)
    slots = plan_slots({n: rng.randrange(1, 10**10) for n in range(1025, 2049)}, 2048)
    assert any(slot.skip for slot in slots) and len(slots) < 20_000


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.01, 22), (0.5, 40)])
def test_packs_texts_just_over_half_a_window(
    spark, word_tokenizers, max_padding, sequences
):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(random_words(rng, 33 + doc_id % 3, 16)) for doc_id in range(40)
    }
    pieces = packing.tokenize_and_split(
        documents(spark, texts.items()), word_tokenizers[0], 64, 1
    )
    extra_columns = dict.fromkeys(["place", "skip", "take"], lit("extra"))
    packed = packing.pack(
        pieces.withColumns(extra_columns), 64, max_padding=max_padding
    ).collect()
    assert_all_tokens_packed(packed, texts, word_tokenizers[1])
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in packed)
    assert {piece[name] for piece in packed for name in extra_columns} == {"extra"}
    assert len(validated_sequence_lengths(packed, 64)) == sequences
    assert sum(piece.length == piece.doc_tokens for piece in packed) == sequences


def test_packs_edge_case_rows_into_padded_sequences(spark, word_tokenizers):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "d " * 100_000),
    ]
    input_rows += [
        (5, "e " * 23),
        *[(6 + i, "f " * 15) for i in range(5)],
        (20, "g " * 22),
    ]
    pieces = packing.tokenize_and_split(
        documents(spark, input_rows), word_tokenizers[0], 24, end_id=1
    )
    extra_columns = dict.fromkeys(["piece", "rank", "times", "offset"], lit("extra"))
    packed = packing.pack(pieces.withColumns(extra_columns), 24)
    lengths = validated_sequence_lengths(packed.collect(), 24)
    assert rows(packed.select("piece", "rank", "times").distinct()) == [("extra",) * 3]

    sequences = packing.assemble_sequences(packed, 24, pad_id=70_000).collect()
    assert sorted(row.n_tokens for row in sequences) == sorted(lengths)
    sequence_sizes = {(row.n_tokens, len(row.ids) // 4) for row in sequences}
    assert sequence_sizes == {(16, 16), (18, 24), (24, 24)}
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    del token_counts[70_000]
    expected = [
        [*reference_token_ids(word_tokenizers[1], text), 1] for _, text in input_rows
    ]
    assert token_counts == Counter(token_id for ids in expected for token_id in ids)


def test_empty_input_produces_no_pieces(spark, word_tokenizers):
    pieces = packing.tokenize_and_split(
        documents(spark, []), word_tokenizers[0], 24, end_id=1
    )
    assert rows(packing.pack(pieces, 24)) == []


def test_rejects_pieces_longer_than_window(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(
            frame(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )


def test_query_packs_every_token_once(spark, corpus_dir, corpus_texts, word_tokenizers):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_all_tokens_packed(pieces, corpus_texts, word_tokenizers[1])
    assert np.mean(validated_sequence_lengths(pieces, 2048)) > 0.99 * 2048
