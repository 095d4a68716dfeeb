"""Packing of tokenized documents into fixed-length training sequences with little padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from parcelspark.llm.arrays import (
    from_list_array,
    map_texts,
    counts_to_offsets,
    parent_indices,
)
from parcelspark.llm.bpe import ENCODING_SLICE_BYTES, BpeTokenizer
from parcelspark.llm.packing_plan import Slot, plan_slots
from parcelspark.llm.tables import select_texts, unique_column_name
from parcelspark.operators.ranking import number_rows
from parcelspark.operators.sizing import save

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer: BpeTokenizer, seq_len: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``seq_len`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` as little-endian unsigned 32-bit integers, and their ``ids_crc32``. Only
    texts longer than ``seq_len`` are split, into full-length pieces and a remainder. A null or
    empty text produces just the end id. Duplicate rows and rows with a null id are processed like
    any other. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = from_list_array(tokenizer.encode(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE)
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = counts_to_offsets(-(-doc_tokens // seq_len))
        doc_indices = parent_indices(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * seq_len
        lengths = np.minimum(doc_tokens[doc_indices] - starts, seq_len)
        byte_offsets = (counts_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        piece_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
        return [
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            piece_ids,
        ]

    pieces = map_texts(
        select_texts(docs), tokenize_batch, _PIECE_SCHEMA, ENCODING_SLICE_BYTES
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack(
    pieces: DataFrame, seq_len: int, depth: int = 3, max_padding: float = 0.01
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based without gaps.

    ``pieces`` is the output of ``tokenize_and_split``; a ``length`` outside 1 to ``seq_len`` raises
    ``ValueError``. Pieces stay intact unless the overall padding fraction would exceed
    ``max_padding``, as with texts just over half of ``seq_len``. In that case some are split
    further, with one row per part. Other columns are kept unless an output column replaces them.

    Pieces of equal length are assigned to slots in order of ``doc_id`` and ``start``, and duplicate
    rows are placed separately. Empty input produces no sequences.

    Only the length histogram is collected to the driver, and the size of the broadcast plan is
    also bounded by ``seq_len``. See ``plan_packs`` for the algorithm and ``depth``.
    """
    piece_id_col = unique_column_name(pieces, "piece")
    placement_col = unique_column_name(pieces, "place")
    pieces = pieces.drop("sequence_id", "offset")
    pieces = save(pieces.withColumn(piece_id_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, seq_len), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {seq_len}")
    plan = plan_slots(histogram, seq_len, depth, max_padding)
    slots = pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(Slot._fields)).T), Slot._fields
    )

    sort_cols = ["length", "doc_id", "start", piece_id_col]
    ranked = number_rows(pieces.select(*sort_cols), sort_cols, "rank")
    index_in_slot = col("rank") - col("first_rank")
    sequence_id = (col("first_sequence") + floor(index_in_slot / col("times"))).alias(
        "sequence_id"
    )
    offset = (col("at") + index_in_slot % col("times") * col("take")).alias("offset")
    candidate_slots = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(slots)), "length"
    )
    placements = candidate_slots.filter(
        (index_in_slot >= 0) & (index_in_slot < col("pieces"))
    ).select(
        piece_id_col, struct(sequence_id, offset, "skip", "take").alias(placement_col)
    )

    output_columns = {
        name: col(placement_col)[name] for name in ("sequence_id", "offset")
    }
    # Slice only if the plan splits a piece, so checksum-only queries can otherwise avoid shuffling ids.
    if any(slot.skip for slot in plan):
        output_columns |= _slice_piece(
            col(placement_col)["skip"], col(placement_col)["take"]
        )
    return (
        pieces.join(placements, piece_id_col)
        .withColumns(output_columns)
        .drop(piece_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``piece_lengths`` and padded ``ids``.

    A sequence is padded to ``seq_len``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") > 1, seq_len - col("n_tokens")).otherwise(0)
    padding = unhex(
        repeat(
            lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        concat(ids, padding).alias("ids"),
    )


def _slice_piece(offset: Column, length: Column) -> dict[str, Column]:
    """Return the column updates that slice a piece to ``length`` tokens starting at ``offset``."""
    byte_offset, n_bytes = (
        (n * _TOKEN_ID_DTYPE.itemsize).cast("int") for n in (offset, length)
    )
    ids = substring("ids", byte_offset + 1, n_bytes)
    return {
        "start": col("start") + offset,
        "length": length,
        "ids": ids,
        "ids_crc32": crc32(ids),
    }
