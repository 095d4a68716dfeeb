"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed word unigrams and bigrams, one on the target and one
on the raw corpus. A document's weight is its likelihood ratio, and the Gumbel top-k trick
samples documents by weight without replacement (Xie et al., "Data selection for language models via
importance resampling", 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from parcelspark.llm import arrays
from parcelspark.llm.tables import select_texts
from parcelspark.operators.ranking import number_rows
from parcelspark.operators.sizing import save

_UNIFORM_BITS = 52


def compute_importance_weights(
    raw_df: DataFrame,
    target_df: DataFrame,
    num_buckets: int = 1 << 18,
    prior_count: float = 5.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features`` and ``log_weight`` (log p_target - log p_raw) per raw row.

    Both models are fitted on all input rows; only the per-bucket totals are collected to the driver
    and sent to tasks. ``prior_count`` is added to each bucket's target count and to its expected
    count under the raw model. This additive smoothing limits the influence of rare features.

    The log weight is 0 for null or empty text, and for every row if the target has no words. Text
    is never truncated, duplicates count once per occurrence, and rows with a null ``doc_id`` are
    processed as usual. Other columns are ignored.
    """
    raw_df = select_texts(raw_df)
    target_df = select_texts(target_df)
    raw_counts = _count_by_bucket(raw_df, num_buckets)
    target_counts = _count_by_bucket(target_df, num_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(target_counts + prior_count) - np.log(
        expected_counts + prior_count
    )

    def compute_batch_weights(batch: pa.RecordBatch) -> list:
        features, row_idx = _hash_features(batch["text"], num_buckets)
        log_weights = np.bincount(row_idx, log_ratios[features], len(batch))
        return [
            batch["doc_id"],
            np.bincount(row_idx, minlength=len(batch)),
            log_weights,
        ]

    return arrays.map_texts(
        raw_df, compute_batch_weights, "doc_id long, n_features long, log_weight double"
    )


def resample(weighted_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Flag a weighted sample of ``fraction`` of the rows, rounded to the nearest row count.

    Adds or replaces ``key`` (``log_weight`` plus Gumbel noise), ``rank`` (1-based sampling order)
    and ``kept``. The noise is derived from a hash of ``doc_id`` and the seed, so sampling is
    deterministic. Ties are broken by ascending ``doc_id``, and duplicate rows get consecutive
    ranks. Rows with a null weight rank last.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _UNIFORM_BITS)
    noise = -log(-log((random_bits + 0.5) / 2**_UNIFORM_BITS))
    keyed_df = save(weighted_df.withColumn("key", col("log_weight") + noise))
    ranked_df = number_rows(keyed_df, [desc("key"), asc_nulls_last("doc_id")], "rank")
    is_sampled = col("rank") < round(fraction * keyed_df.count())
    return ranked_df.withColumns({"rank": col("rank") + 1, "kept": is_sampled})


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every word unigram and bigram."""
    words, offsets = arrays.split_words(texts)
    hasher = arrays.PhraseHasher(words)
    ngrams = {n: arrays.ngram_starts(offsets, n) for n in (1, 2)}
    hashes = np.concatenate([hasher(starts, n) for n, (starts, _) in ngrams.items()])
    return hashes % num_buckets, np.concatenate(
        [arrays.parent_indices(bounds) for _, bounds in ngrams.values()]
    )


def _count_by_bucket(df: DataFrame, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in arrays.slice_by_size(pc.binary_length(batch["text"])):
                counts += np.bincount(
                    _hash_features(batch["text"][row_slice], num_buckets)[0],
                    minlength=num_buckets,
                )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch([bucket_ids, counts[bucket_ids]], ["bucket", "n"])

    partial_counts_df = df.select("text").mapInArrow(
        count_features, "bucket long, n long"
    )
    bucket_ids, totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("bucket").sum("n").toArrow()
    )
    return np.bincount(bucket_ids, totals, num_buckets)
