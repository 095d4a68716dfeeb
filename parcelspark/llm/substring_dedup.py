"""Substring deduplication: remove long passages that already occur in an earlier document.

Earlier text is partitioned into reference shards and a suffix automaton is built for each shard.
Later text probes the automaton for its matching statistics, and maximal matches that reach the
minimum word count are removed.

Probing every shard with every document would be quadratic, so shards are partitioned by content.
The *anchor* of a window is its minimum n-gram hash, and a *passage* is a run of windows with the
same anchor. Identical windows have identical anchors, so a passage only needs to probe the shard
that holds its anchor, and can be skipped if no other document has that anchor.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelspark.llm import arrays
from parcelspark.llm.expressions import elements, let, extract_words
from parcelspark.llm.suffix_automaton import SuffixAutomaton
from parcelspark.llm.tables import text_version, select_texts
from parcelspark.operators.columns import union_sources
from parcelspark.operators.sizing import measure, save
from parcelspark.settings import BROADCAST_BYTES, IntSetting, get_parallelism

# Target number of words per shard, counting both references and probes.
SHARD_WORDS = IntSetting("spark.parcelspark.shardWords", 20_000)

# Approximate cap on the distinct references, or probes, that one anchor contributes to a shard.
ANCHOR_PASSAGES = IntSetting("spark.parcelspark.anchorPassages", 500)

_DOCUMENT_KEY = ["doc_id", "version"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start", "length"]
_PASSAGE_SCHEMA = (
    "doc_id long, version long, start int, length int, anchor long, wording long"
)
_MATCH_SCHEMA = "doc_id long, version long, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: int, end: int>>"
)

# Anchor n-gram lengths to try in order, as fractions of the window size.
_ANCHOR_FRACTIONS = (0.2, 0.8, 1)

# Shards are hash-partitioned across tasks, which is only balanced with several shards per task.
_SHARDS_PER_TASK = 16

# Lower bound on the size of a pickled automaton, in bytes per word of its shard.
_MIN_BYTES_PER_WORD = 32


def remove_duplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, always against the
    original input. For each row, returns ``doc_id``, the remaining ``text`` with its formatting
    preserved, the original ``n_words``, ``n_removed`` and ``removed``, an array of word ranges from
    ``start`` to ``end`` (exclusive).

    Null text is treated as empty. Repeats within a document are kept, regardless of its length.
    Duplicate rows count as one document and get the same result. Different texts with the same id
    are not deduplicated against each other. Rows with a null id are excluded from matching and keep
    their text. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    texts = select_texts(docs).withColumn("version", text_version())
    candidates = save(
        _select_references_and_probes(_find_candidate_passages(texts, min_words))
    )

    word_counts = dict(candidates.groupBy("is_reference").sum("length").collect())
    n_shards = 1 + sum(word_counts.values()) // SHARD_WORDS.get(docs.sparkSession)
    passages = _with_text(candidates, texts)
    matches = None
    if word_counts.get(True, 0) * _MIN_BYTES_PER_WORD < BROADCAST_BYTES.get(
        docs.sparkSession
    ):
        passages = save(passages)
        matches = _match_by_broadcast(passages, n_shards, min_words)
    if matches is None:
        matches = _match_by_shuffle(passages, n_shards, min_words)

    spans = matches.groupBy(_DOCUMENT_KEY).agg(
        collect_list(array("start", "end")).alias("spans")
    )
    bounds = coalesce(flatten("spans"), array()).alias("bounds")
    texts_with_bounds = texts.join(spans, _DOCUMENT_KEY, "left").select(
        "doc_id", "text", bounds
    )
    return arrays.map_texts(texts_with_bounds, _remove_matched_words, _RESULT_SCHEMA)


def _find_candidate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Find passages that share an anchor across documents, capping the distinct texts per anchor.

    Short anchors produce fewer, longer passages. If an anchor has too many distinct texts for one
    shard (e.g. a very common line), its passages are split again with longer anchors. In the final
    pass the anchor covers the whole window, so it can only have one distinct text.
    """
    limit = ANCHOR_PASSAGES.get(texts.sparkSession)
    resolved = []
    pending = texts.dropna().withColumn("start", lit(0))
    for fraction in _ANCHOR_FRACTIONS:
        shared = _filter_shared_anchors(
            _split_into_passages(pending, min_words, math.ceil(fraction * min_words))
        )
        frequent = shared.filter(col("n") > limit).groupBy("anchor")
        distinct_counts = frequent.agg(count_distinct("wording").alias("wordings"))
        hot_anchors = (
            None
            if fraction == 1
            else save(distinct_counts.filter(col("wordings") > limit))
        )
        if hot_anchors is None or hot_anchors.isEmpty():
            break
        resolved.append(shared.join(hot_anchors, "anchor", "anti"))
        passages = save(shared.join(hot_anchors, "anchor", "semi").select(_PASSAGE_KEY))
        affected_doc_ids = measure(passages.select("doc_id")).for_join
        pending = _with_text(passages, texts.join(affected_doc_ids, "doc_id", "semi"))
    return union_sources(*resolved, shared)


def _split_into_passages(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Split texts into passages, returning their positions and hashes but not their text.

    The input column ``start`` is the word offset of each text within its document.
    """
    ngrams_per_window = min_words - anchor_words + 1

    def split_batch(batch: pa.RecordBatch) -> list:
        words, offsets = arrays.split_words(batch["text"])
        hasher = arrays.PhraseHasher(words)
        ngram_hashes = hasher(np.arange(len(words) - anchor_words + 1), anchor_words)
        windows, window_offsets = arrays.ngram_starts(offsets, min_words)
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[windows]
        rows = arrays.parent_indices(window_offsets)

        # In repetitive text a run with one anchor can be arbitrarily long, so split long runs too.
        index = np.arange(len(windows))
        is_run_start = arrays.run_starts(anchors) | arrays.run_starts(rows)
        first_windows = np.flatnonzero(
            (index - np.maximum.accumulate(index * is_run_start)) % ngrams_per_window
            == 0
        )
        lengths = np.diff(first_windows, append=len(windows)) + min_words - 1
        first_words = windows[first_windows]
        rows = rows[first_windows]
        starts = first_words - offsets[rows] + batch["start"].to_numpy()[rows]
        doc_keys = batch.select(_DOCUMENT_KEY).take(rows)
        passage_hashes = hasher(first_words, lengths)
        return [
            *doc_keys.columns,
            starts,
            lengths,
            anchors[first_windows],
            passage_hashes,
        ]

    return save(arrays.map_texts(texts, split_batch, _PASSAGE_SCHEMA))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    """Keep passages whose anchor occurs in more than one document.

    Adds each anchor's ``first_doc``, ``last_doc`` and passage count ``n``.
    """
    anchor_stats = passages.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        count("*").alias("n"),
    )
    return save(
        passages.join(save(anchor_stats.filter("first_doc < last_doc")), "anchor")
    )


def _select_references_and_probes(candidates: DataFrame) -> DataFrame:
    """Select one reference per distinct text and, as probes, all possible repeats of earlier text.

    ``parts`` is the number of salt buckets for an anchor. The probes of a hot anchor are spread
    across the buckets, and its references are replicated to each one.
    """
    n_parts = ceil(col("n") / ANCHOR_PASSAGES.get(candidates.sparkSession)).cast("int")
    candidates = candidates.withColumn("parts", n_parts)
    by_wording = candidates.filter("doc_id < last_doc").groupBy(
        "anchor", "parts", "wording"
    )
    references = by_wording.agg(F.min(struct(*_PASSAGE_KEY)).alias("first"))
    references = references.select(
        "anchor", "parts", "first.*", lit(True).alias("is_reference")
    )
    probes = candidates.filter("doc_id > first_doc").select(
        "anchor", "parts", *_PASSAGE_KEY, lit(False)
    )
    return references.union(probes)


def _with_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``text`` column with each passage's words joined by single spaces."""
    passage_struct = struct(*passages.drop(*_DOCUMENT_KEY).columns)
    per_doc = passages.groupBy(_DOCUMENT_KEY).agg(
        collect_list(passage_struct).alias("passages")
    )

    def extract_passages(words: Column) -> Column:
        def with_text(passage: Column) -> Column:
            passage_words = elements(
                words, passage.start, passage.start + passage["length"]
            )
            return passage.withField("text", array_join(passage_words, " "))

        return transform("passages", with_text)

    exploded = inline(let(extract_words(col("text")), extract_passages))
    return texts.join(per_doc, _DOCUMENT_KEY, "left").select(*_DOCUMENT_KEY, exploded)


def _match_by_broadcast(
    passages: DataFrame, n_shards: int, min_words: int
) -> DataFrame | None:
    """Match probes against automata built once and broadcast. Return None if they are too large."""
    schema = arrays.arrow_schema(_MATCH_SCHEMA)

    def build_shard_automaton(shard: pa.Table) -> pa.Table:
        pickled = pickle.dumps(tuple(_build_automaton(shard.to_pylist())))
        return pa.table({"shard": shard["shard"][:1], "automaton": [pickled]})

    passages = passages.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    references = passages.filter("is_reference").groupBy("shard")
    automata = measure(
        save(
            references.applyInArrow(
                build_shard_automaton, "shard long, automaton binary"
            )
        )
    )
    if not automata.is_small:
        return None
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata.frame.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, probes in groupby(
                batch.to_pylist(), lambda probe: probe["shard"]
            ):
                automaton = SuffixAutomaton(
                    *pickle.loads(broadcast_automata.value[shard])
                )
                yield _find_matches(automaton, probes, min_words, schema)

    by_shard = passages.filter("NOT is_reference").sortWithinPartitions("shard")
    return by_shard.mapInArrow(match_partition, _MATCH_SCHEMA)


def _match_by_shuffle(passages: DataFrame, n_shards: int, min_words: int) -> DataFrame:
    """Co-partition references with their probes, then build and probe the automata in each task."""
    schema = arrays.arrow_schema(_MATCH_SCHEMA)

    def match_shard(shard: pa.Table) -> pa.Table:
        rows = shard.select(
            ["is_reference", *_DOCUMENT_KEY, "start", "text"]
        ).to_pylist()
        automaton = _build_automaton(row for row in rows if row["is_reference"])
        probes = (row for row in rows if not row["is_reference"])
        return pa.Table.from_batches(
            [_find_matches(automaton, probes, min_words, schema)]
        )

    probe_salt = array(pmod(F.hash("doc_id", "start"), "parts"))
    all_salts = sequence(lit(0), col("parts") - 1)
    salts = when(col("is_reference"), all_salts).otherwise(probe_salt)
    salted = passages.withColumn("part", explode(salts))
    n_tasks = get_parallelism(passages.sparkSession)
    shard = pmod(
        xxhash64("anchor", "part"), lit(max(n_shards, _SHARDS_PER_TASK * n_tasks))
    )
    sharded = salted.select(
        shard.alias("shard"), "is_reference", *_DOCUMENT_KEY, "start", "text"
    )
    by_shard = sharded.repartition(n_tasks, "shard").groupBy("shard")
    return by_shard.applyInArrow(match_shard, _MATCH_SCHEMA)


def _build_automaton(references: Iterable[dict]) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        (row["doc_id"], row["text"].split(" ")) for row in references
    )


def _find_matches(
    automaton: SuffixAutomaton,
    probes: Iterable[dict],
    min_words: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    matches = []
    for probe in probes:
        doc_id, offset = probe["doc_id"], probe["start"]
        for start, end in automaton.maximal_spans(
            probe["text"].split(" "), doc_id, min_words
        ):
            matches.append(probe | {"start": offset + start, "end": offset + end})
    return pa.RecordBatch.from_pylist(matches, schema)


def _remove_matched_words(batch: pa.RecordBatch) -> list:
    """Remove the matched words and their trailing whitespace from each text."""
    data, text_offsets = arrays.from_string_array(batch["text"])
    is_space = arrays.is_space(data)
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_offsets] = True
    word_start_bytes = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_start_bytes, text_offsets)
    n_words = np.diff(word_offsets)

    # Positions are batch-wide word indices, with one padding slot after each text.
    bounds, bound_offsets = arrays.from_list_array(batch["bounds"])
    row_offsets = arrays.counts_to_offsets(n_words + 1)
    rows = arrays.parent_indices(bound_offsets)
    positions = row_offsets[rows] + np.minimum(bounds, n_words[rows])
    n_starts, n_ends = (
        np.bincount(positions[side::2], minlength=row_offsets[-1]) for side in (0, 1)
    )
    is_removed = np.cumsum(n_starts - n_ends) > 0
    edges = np.flatnonzero(np.diff(is_removed, prepend=False))
    edge_offsets = np.searchsorted(edges, row_offsets)

    edge_bytes = np.insert(word_start_bytes, word_offsets[1:], text_offsets[1:])[edges]
    bytes_removed_before = arrays.counts_to_offsets(edge_bytes[1::2] - edge_bytes[::2])[
        edge_offsets // 2
    ]
    remaining_data = np.concatenate(np.split(data, edge_bytes)[::2])
    relative_edges = (edges - row_offsets[arrays.parent_indices(edge_offsets)]).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [relative_edges[::2], relative_edges[1::2]], ["start", "end"]
    )
    return [
        batch["doc_id"],
        arrays.to_string_array(remaining_data, text_offsets - bytes_removed_before),
        n_words,
        arrays.count_per_list(is_removed, row_offsets),
        arrays.to_list_array(spans, edge_offsets // 2),
    ]
