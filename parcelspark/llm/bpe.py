"""Vectorised byte-pair encoding (BPE) and decoding for DataFrames.

The symbols of a batch's distinct words are stored in one flat array. Each merge round finds every
word's lowest-ranked pair by binary search over the sorted pair keys, then updates all words at once.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from parcelspark.llm.arrays import (
    to_list_array,
    from_string_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    slice_by_size,
)
from parcelspark.llm.pretokens import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    byte_alphabet,
    split_into_chunks,
)
from parcelspark.llm.tables import select_texts

# Words are deduplicated per slice before merging, so larger slices trade memory for speed.
ENCODING_SLICE_BYTES = 4 << 20

_DECODING_SLICE_IDS = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Token IDs match that library's ``encode(text, add_special_tokens=False)``, without truncation or
    padding. An end-of-word suffix is optional. Unsupported pipeline steps raise ``ValueError``.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder}")
        self._pre_tokenizer = PreTokenizer(spec)
        self._merges = _MergeTable(model["vocab"], model["merges"])

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in byte_alphabet()], np.int32
        )
        special_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._special_ids = np.array(list(special_tokens), np.int32)
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + t for t in special_tokens.values()], pa.binary()
        )

        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self._separator = b"" if decoder else b" "
        to_bytes = self._pre_tokenizer.token_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocab.items()
        } | special_tokens
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Only the driver reads the file. Tasks receive the lookup tables, which take a few megabytes.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        chunks, offsets = split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        return _concat_lists(
            self._encode_chunks(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def count(self, chunks: pa.StringArray) -> np.ndarray:
        """Count the tokens in each chunk produced by ``split_into_chunks``."""
        dict_array = chunks.dictionary_encode()
        return (
            self._encode_chunks(dict_array.dictionary)
            .value_lengths()
            .take(dict_array.indices)
            .to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text, skipping null and out-of-vocabulary IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(self._separator)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        words = self._pre_tokenizer.split(chunks)
        dict_array = words.flatten().dictionary_encode()
        ids = self._merges.apply(*self._symbols(dict_array.dictionary))
        return _concat_lists(ids.take(dict_array.indices), words.offsets.to_numpy())

    def _symbols(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol IDs (one per byte or special token) and their count per word."""
        data, offsets = from_string_array(words)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        lookup_idx = pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        special_idx = np.flatnonzero(lookup_idx >= 0)
        if len(special_idx):
            symbols[offsets[special_idx]], lengths[special_idx] = (
                self._special_ids[lookup_idx[special_idx]],
                1,
            )
            symbols = symbols[concat_ranges(offsets[:-1], lengths)]
        return symbols, lengths


def encode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` for every row, without a shuffle.

    Null or empty text yields an empty list, and long text is never truncated. Duplicate rows and
    rows with a null ``doc_id`` are encoded as usual. Other columns are ignored.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], tokenizer.encode(batch["text"])]

    return map_texts(
        select_texts(docs_df),
        encode_batch,
        "doc_id long, ids array<int>",
        ENCODING_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Special tokens are preserved. Null ``ids`` decode to an empty string, unknown IDs are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(ids.value_lengths(), _DECODING_SLICE_IDS):
                yield tokenizer.decode(ids[row_slice])

    return encoded_df.withColumn("text", decode_udf("ids"))


class _MergeTable:
    """A lookup table of BPE merges, stored as sorted pair keys and their ranks."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, self._merged = np.array(triples, np.int32).reshape(-1, 3).T
        self._size = max(vocab.values()) + 1

        # Merging all occurrences of a pair at once is safe if it never creates a lower-ranked pair.
        ranks = np.arange(len(pairs))
        creation_ranks = np.full(self._size, -1)
        creation_ranks[self._merged] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")

        keys = self._keys_of(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Merge each word's symbols until no mergeable pairs remain. Words must be non-empty."""
        starts = counts_to_offsets(lengths)[:-1]
        result = symbols.copy()
        result_lengths = lengths.copy()
        word_idx = np.arange(len(lengths))
        # Look up the merge rank of each adjacent symbol pair within a word.
        ranks = self._look_up(symbols, np.roll(symbols, -1))
        is_last = np.zeros(len(symbols), bool)
        is_last[starts + lengths - 1] = True
        ranks[is_last] = _NO_MERGE

        while len(word_idx):
            min_ranks = np.minimum.reduceat(ranks, counts_to_offsets(lengths)[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            done = min_ranks == _NO_MERGE
            keep_mask = target_ranks != _NO_MERGE
            result[concat_ranges(starts[word_idx[done]], lengths[done])] = symbols[
                ~keep_mask
            ]
            result_lengths[word_idx[done]] = lengths[done]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_last[merge_idx] = is_last[merge_idx + 1]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_last = is_last[keep_idx]
            word_idx = word_idx[~done]
            ends = np.flatnonzero(is_last)
            lengths, ranks[ends] = np.diff(ends, prepend=-1), _NO_MERGE
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._look_up(symbols[stale_idx], symbols[stale_idx + 1])
        return to_list_array(
            result[concat_ranges(starts, result_lengths)],
            counts_to_offsets(result_lengths),
        )

    def _keys_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dict_array = pa.array(self._keys_of(left, right)).dictionary_encode()
        keys = dict_array.dictionary.to_numpy()
        positions = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )
        return ranks[dict_array.indices.to_numpy()]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by keeping every other pair from the left."""
    is_run_start = run_starts(positions - np.arange(len(positions)))
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
