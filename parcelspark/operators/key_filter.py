"""Bloom filtering of rows against a large key set, without shuffling the rows.

The filter is a table of 64-bit words, and each key sets a few bits in a single word. It can be
broadcast even when the keys themselves are far too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from parcelspark.operators.sizing import Sized, checkpoint
from parcelspark.settings import BROADCAST_BYTES

_HASH_COL = "_filter_hash"
_WORD_COL = "_filter_word"
_BITS_COL = "_filter_bits"
_KEYS_PER_WORD = 8
# Above this load, the false positive rate is too high to justify a second scan.
_MAX_KEYS_PER_WORD = 48
_BROADCAST_BYTES_PER_WORD = 64


def can_use_bloom_filter(df: DataFrame, keys: Sized) -> bool:
    """Check that a selective filter can be broadcast and equal keys hash the same on both sides."""
    key_dtypes = keys.frame.dtypes
    return (
        keys.rows < _MAX_KEYS_PER_WORD * _filter_size_words(keys)
        and df.select(*keys.frame.columns).dtypes == key_dtypes
        and not any("collate" in dtype for _, dtype in key_dtypes)
    )


def split_by_bloom_filter(df: DataFrame, keys: Sized) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the given keys.

    Check ``can_use_bloom_filter`` first. A join is still needed to remove false positives.
    """
    key_cols = keys.frame.columns
    hashes = {
        _WORD_COL: pmod(F.hash(*key_cols), lit(_filter_size_words(keys))),
        _HASH_COL: xxhash64(*key_cols),
    }
    bit_positions = [
        f"int(shiftright({_HASH_COL}, {shift}) & 63)" for shift in (0, 6, 12)
    ]
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    filter_df = (
        keys.frame.withColumns(hashes)
        .groupBy(_WORD_COL)
        .agg(bit_or(mask).alias(_BITS_COL))
    )
    probed_df = df.withColumns(hashes).join(
        broadcast(checkpoint(filter_df)), _WORD_COL, "left"
    )
    may_match = col(_BITS_COL).bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = probed_df.filter(may_match)
    unmatched_df = probed_df.filter(~may_match)
    return candidates_df.drop(*hashes, _BITS_COL), unmatched_df.drop(*hashes, _BITS_COL)


def _filter_size_words(keys: Sized) -> int:
    max_words = (
        BROADCAST_BYTES.get(keys.frame.sparkSession) // _BROADCAST_BYTES_PER_WORD
    )
    return min(keys.rows // _KEYS_PER_WORD + 1, max_words)
