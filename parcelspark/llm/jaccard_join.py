"""Near-duplicate document clustering with an exact, size-aware Jaccard join on word shingles.

The join uses prefix filtering: with shingles sorted by ascending document frequency, similar sets
must have overlapping prefixes. Small sets are blocked on every pair of their prefix shingles. Large
sets have too many pairs, so they use an inverted index of single shingles. A cost estimate selects
the size boundary between the two strategies
(Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018).

Candidates are verified in tiles of bounded size, which emit only enough edges to preserve
connectivity. This avoids materializing all pairs in a cluster of duplicates or near duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelspark.llm import arrays
from parcelspark.llm.expressions import index_range
from parcelspark.llm.tables import text_version, select_texts, unique_column_name
from parcelspark.operators.graphs import connected_components
from parcelspark.operators.sizing import measure, save
from parcelspark.settings import IntSetting, get_parallelism

# Approximate maximum number of shingles on each side of a tile.
TILE_SHINGLES = IntSetting("spark.parcelspark.tileShingles", 500_000)

_DOCUMENT_KEY = ["doc_id", "version"]
_PROFILE_SCHEMA = (
    "doc_id long, version long, size long, fingerprint binary, longest array<long>"
)
_EDGE_SCHEMA = "a long, b long"
_SCORED_EDGE_SCHEMA = f"{_EDGE_SCHEMA}, intersection long, union long"

# A set passes the prefilter only if enough of its longest shingles occur in other sets: a fixed
# count plus a percentage of its size, because long texts have more chance matches.
_PREFILTER_MATCHES = 4
_PREFILTER_PERCENT = 5
_LENGTH_BITS = 7
_SIZE_STEPS_PER_DOUBLING = 4
# Saving and shuffling a row takes microseconds, about as long as scanning this many postings.
_ROW_COST = 200


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster similar documents and return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. Each document becomes a set
    of 64-bit shingle hashes; one shorter than ``shingle_words`` is a single shingle. Two documents
    match if their Jaccard similarity is at least ``min_percent``, which must be above 50. Clusters
    are the connected components of these matches, identified by their smallest ``doc_id``.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Duplicate rows count as one document and get the same result. Different texts with
    the same id are separate documents. Rows with a null id are excluded from matching and get a
    null component. Other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, min_percent).drop("version")


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return the edges behind ``find_similar_groups`` and each document's representative.

    Documents with identical sets are represented by their smallest id. The first DataFrame has
    every edge ``a`` < ``b`` between representatives, with its ``intersection`` and ``union``. The
    second has the ``doc_id`` and ``representative`` of every row with an id and at least one word.
    An id that represents different texts gets the edges of each, excluding self-loops.

    The edge count is quadratic in the size of a near-duplicate cluster, so use this only when the
    individual pairs are needed.
    """
    profiles, representatives, sets = _prepare_sets(docs, shingle_words, min_percent)
    blocks = _build_blocks(sets, min_percent)
    blocks_with_leaders = blocks.union(_get_block_leaders(blocks))

    def find_edges(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        chunks = [np.zeros((4, 0), np.int64)]
        for probe, members, intersections, unions in _scan_tile(tile, min_percent):
            chunks.append(
                [np.full(len(members), ids[probe]), ids[members], intersections, unions]
            )
        return pa.table(
            list(np.concatenate(chunks, axis=1)), ["a", "b", "intersection", "union"]
        )

    edges = _tiles(blocks_with_leaders, blocks_with_leaders, sets).applyInArrow(
        find_edges, _SCORED_EDGE_SCHEMA
    )
    for endpoint in ("a", "b"):
        joined = edges.join(
            representatives.select(col("set_id").alias(endpoint), "representative"),
            endpoint,
        )
        edges = joined.withColumn(endpoint, col("representative")).select(
            *edges.columns
        )
    members = profiles.join(representatives, "fingerprint")
    return (
        edges.filter("a < b").distinct(),
        members.select("doc_id", "representative").dropna(),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each ``find_similar_groups`` cluster, with all columns."""
    duplicates = _cluster_documents(docs, shingle_words, min_percent).filter(
        "doc_id <> component_id"
    )
    id_col = unique_column_name(docs, "copy")
    version_col = unique_column_name(docs, "version")
    duplicate_keys = measure(
        save(duplicates.select(_DOCUMENT_KEY)).toDF(id_col, version_col)
    )
    is_duplicate = (col("doc_id") == col(id_col)) & (text_version() == col(version_col))
    return docs.join(duplicate_keys.for_join, is_duplicate, "anti")


def cheapest_boundary(sets: DataFrame) -> int:
    """Return the size below which sets should be indexed by shingle pairs, not single shingles.

    The cost of either strategy is the rows shuffled plus the lengths of their posting lists. A
    pair's list length is estimated by assuming its shingles are independent. Only a few aggregates
    per size bucket are collected to the driver.
    """
    prefix_freqs = F.slice("holders", 1, col("prefix"))
    scan_cost = aggregate(prefix_freqs, lit(0.0), lambda acc, n: acc + n)
    bucket = floor(log2("size") * _SIZE_STEPS_PER_DOUBLING)
    costs = (
        sets.withColumn("scanned", scan_cost)
        .groupBy(bucket)
        .agg(
            F.max("size").alias("largest"),
            count("*").alias("sets"),
            F.sum((col("prefix") - 1) / 2 * col("prefix")).alias("more_rows"),
            F.sum(col("scanned") ** 2 / 2).alias("meetings"),
            F.sum("scanned").alias("scanned"),
        )
    )
    buckets = sorted(costs.collect())
    n_sets = sum(bucket.sets for bucket in buckets)
    savings = 0.0
    best = (0.0, 0)
    for bucket in buckets:
        savings += (
            bucket.scanned - bucket.meetings / n_sets - _ROW_COST * bucket.more_rows
        )
        best = max(best, (savings, bucket.largest + 1))
    return best[1]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the result of ``find_similar_groups`` plus the ``version`` of each row's text."""
    profiles, representatives, sets = _prepare_sets(docs, shingle_words, min_percent)
    components = _find_components(sets, min_percent)
    by_component = representatives.join(components, "set_id").groupBy("component")
    min_doc_ids = save(by_component.agg(F.min("representative").alias("smallest")))
    set_labels = components.join(min_doc_ids, "component").select("set_id", "smallest")
    labels = representatives.join(set_labels, "set_id", "left").select(
        "fingerprint", coalesce("smallest", "representative").alias("label")
    )
    label = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
    return profiles.join(save(labels), "fingerprint", "left").select(
        *_DOCUMENT_KEY, col("size").alias("n_shingles"), label.alias("component_id")
    )


def _prepare_sets(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> tuple[DataFrame, ...]:
    """Return the row profiles, each distinct set's ``representative``, and the candidate sets.

    A distinct set is identified by ``set_id``, the generated id of one of its saved profiles.
    """
    if shingle_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be above 50 percent"
        )
    texts = select_texts(docs).withColumn("version", text_version())
    profiles = _build_profiles(texts, shingle_words, min_percent)
    profiles = save(profiles.withColumn("set_id", monotonically_increasing_id()))
    by_fingerprint = profiles.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint"
    )
    representatives = save(
        by_fingerprint.agg(
            F.min("doc_id").alias("representative"), F.min("set_id").alias("set_id")
        )
    )
    distinct_profiles = profiles.join(
        measure(representatives.select("set_id")).for_join, "set_id", "semi"
    )

    candidates = measure(
        save(_prefilter_candidates(distinct_profiles, min_percent))
    ).for_join
    candidate_texts = texts.join(candidates, _DOCUMENT_KEY).select("set_id", "text")
    return (
        profiles,
        representatives,
        save(_order_shingles_by_frequency(candidate_texts, shingle_words, min_percent)),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Long (usually rare) shingles sort first."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    widths = np.repeat(widths, counts)
    _, byte_offsets = arrays.from_string_array(words)
    lengths = np.minimum(
        byte_offsets[starts + widths] - byte_offsets[starts], 2**_LENGTH_BITS
    )
    hashes = arrays.PhraseHasher(words)(starts, widths) & (2 ** (64 - _LENGTH_BITS) - 1)
    hashes |= (2 ** (_LENGTH_BITS - 1) - lengths) << (64 - _LENGTH_BITS)
    sorted_hashes = map(
        np.sort, np.split(hashes, arrays.counts_to_offsets(counts)[1:-1])
    )
    return [shingles[arrays.run_starts(shingles)] for shingles in sorted_hashes]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return arrays.to_list_array(
        np.concatenate(sets), arrays.counts_to_offsets(list(map(len, sets)))
    )


def _build_profiles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each set's size, full-set fingerprint and longest shingles.

    The number of shingles kept is the most a matching set can lack, plus the number of matches
    the prefilter requires.
    """

    def take_longest(shingles: np.ndarray) -> np.ndarray:
        base_count = len(shingles) * (100 - min_percent + _PREFILTER_PERCENT) // 100
        return shingles[: base_count + _PREFILTER_MATCHES]

    def profile_batch(batch: pa.RecordBatch) -> list:
        sets = _build_shingle_sets(batch["text"], shingle_words)
        longest = list(map(take_longest, sets))
        fingerprints = list(map(xxhash.xxh3_128_digest, sets))
        sizes = list(map(len, sets))
        return [
            *batch.select(_DOCUMENT_KEY).columns,
            sizes,
            fingerprints,
            _sets_to_list_array(longest),
        ]

    return arrays.map_texts(texts, profile_batch, _PROFILE_SCHEMA)


def _min_overlap(min_percent: int) -> Column:
    return expr(f"(size * {min_percent:d} + 99) DIV 100")


def _filter_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` occurs more than once, adding its frequency as ``holders``."""
    counts = shingles.groupBy("shingle").agg(count("*").alias("holders"))
    return shingles.join(save(counts.filter("holders > 1")), "shingle")


def _prefilter_candidates(distinct_profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return the ids of sets that can have a match. Most cannot, and are never shuffled in full.

    The first ``min_matches`` shingles shared by two matching sets are among the longest of both.
    """
    overlap = _min_overlap(min_percent)
    min_matches = least(
        overlap, floor(overlap * _PREFILTER_PERCENT / 100) + _PREFILTER_MATCHES
    )
    shared = _filter_shared_shingles(
        distinct_profiles.select("set_id", explode("longest").alias("shingle"))
    )
    match_counts = shared.groupBy("set_id").count().join(distinct_profiles, "set_id")
    return match_counts.filter(col("count") >= min_matches).select(
        "set_id", *_DOCUMENT_KEY
    )


def _order_shingles_by_frequency(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each set's ``size`` and shared ``shingles``, by ascending frequency (``holders``).

    The first shingle a set shares with any matching set is among its first ``prefix`` shingles.
    """

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["set_id"],
            _sets_to_list_array(_build_shingle_sets(batch["text"], shingle_words)),
        ]

    sets = save(
        arrays.map_texts(texts, shingle_batch, "set_id long, shingles array<long>")
    )
    sets = sets.withColumn("size", F.size("shingles").cast("long"))
    shared = _filter_shared_shingles(
        sets.select("set_id", "size", explode("shingles").alias("shingle"))
    )
    sorted_shingles = sort_array(collect_set(struct("holders", "shingle")))
    ordered_sets = shared.groupBy("set_id", "size").agg(sorted_shingles.alias("shared"))
    prefix_length = (F.size("shared") - _min_overlap(min_percent) + 1).cast("int")
    candidates = ordered_sets.withColumn("prefix", prefix_length).filter("prefix > 0")
    return candidates.selectExpr(
        "* EXCEPT (shared)", "shared.shingle AS shingles", "shared.holders"
    )


def _build_postings(sets: DataFrame, min_percent: int, boundary: int) -> DataFrame:
    """Build inverted index postings, each with ``reach``, the largest set size it can match.

    This is a positional filter: from the indexed shingle onward, two sets cannot share more
    shingles than remain in either one.
    """
    size = col("size")
    shingles = col("shingles")
    prefix_length = col("prefix")

    def make_posting(key: Column, is_pair: bool, last_index: Column) -> Column:
        overlap = (F.size(shingles) - last_index + int(is_pair)).cast("long")
        return struct(
            key.alias("key"), lit(is_pair).alias("is_pair"), overlap.alias("overlap")
        )

    def make_pair_postings(j: Column) -> Column:
        indices = index_range(lit(0), j)
        return transform(
            indices, lambda i: make_posting(xxhash64(shingles[i], shingles[j]), True, j)
        )

    pairs = flatten(transform(sequence(lit(1), prefix_length), make_pair_postings))
    singles = transform(
        index_range(lit(0), prefix_length),
        lambda i: make_posting(shingles[i], False, i),
    )
    # Also index a small set by single shingles if it is big enough to match a large set.
    set_postings = concat(
        when((size < boundary) & (size > 1), pairs).otherwise(array()),
        when(size * 100 >= boundary * min_percent, singles).otherwise(array()),
    )
    centrality = aggregate("holders", lit(0.0), lambda acc, n: acc + n) / size
    scored_sets = sets.withColumn("centrality", centrality)
    postings = scored_sets.select("set_id", "size", "centrality", inline(set_postings))
    max_match_size = expr(f"overlap * {100 + min_percent:d} DIV {min_percent:d} - size")
    return postings.withColumn("reach", max_match_size).drop("overlap")


def _build_blocks(sets: DataFrame, min_percent: int) -> DataFrame:
    """Group sets that share a posting list into a block keyed by its most central set, ``leader``.

    Near duplicates share many posting lists, but those lists have the same few leaders and so
    collapse into a few blocks.
    """
    boundary = cheapest_boundary(sets)
    postings = save(_build_postings(sets, min_percent, boundary))
    key_stats = postings.groupBy("key", "is_pair").agg(
        F.max(struct("centrality", "set_id"))["set_id"].alias("leader"),
        count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("widest"),
    )
    blocking_keys = key_stats.filter(
        (col("sets") > 1) & (col("is_pair") | (col("largest") >= boundary))
    )
    joined = postings.join(save(blocking_keys), ["key", "is_pair"])
    candidates = joined.filter(
        "set_id <> leader AND reach >= smallest AND size <= widest"
    )
    return save(candidates.select("leader", "set_id").distinct())


def _get_block_leaders(blocks: DataFrame) -> DataFrame:
    return blocks.select("leader", col("leader").alias("set_id")).distinct()


def _find_components(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the ``component`` of each matched ``set_id``, identified by one of its members.

    Comparing a block with its leader connects most of it. A second pass compares only the sets
    outside the block's largest component with the rest, since no other edge could change a cluster.
    """
    blocks = _build_blocks(sets, min_percent)
    edges = _links(_get_block_leaders(blocks), blocks, sets, min_percent)
    components = connected_components(edges).frame.toDF("set_id", "component")

    assignments = blocks.join(components, "set_id", "left")
    assignments = save(
        assignments.withColumn("component", coalesce("component", "set_id"))
    )
    sizes = assignments.groupBy("leader", "component").count().groupBy("leader")
    largest_component = F.max(struct("count", "component"))["component"]
    split_blocks = save(
        sizes.agg(largest_component.alias("main"), count("*").alias("parts")).filter(
            "parts > 1"
        )
    )
    if not split_blocks.isEmpty():
        unresolved = save(assignments.join(split_blocks, "leader"))
        extra_edges = _links(
            unresolved.filter("component <> main"), unresolved, sets, min_percent
        )
        edges = components.toDF("a", "b").union(extra_edges)
        components = connected_components(edges).frame.toDF("set_id", "component")
    return components


def _links(
    probes: DataFrame, members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Compare each block's probes with its members and return a spanning forest's edges per tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        ids, nodes = np.unique(tile["set_id"].to_numpy(), return_inverse=True)
        labels = np.arange(len(ids))
        for probe, matches, _, _ in _scan_tile(tile, min_percent):
            labels_to_merge = labels[nodes[np.append(matches, probe)]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        is_non_root = labels != np.arange(len(ids))
        return pa.table({"a": ids[labels[is_non_root]], "b": ids[is_non_root]})

    return save(
        _tiles(probes, members, sets).applyInArrow(find_spanning_edges, _EDGE_SCHEMA)
    )


def _tiles(probes: DataFrame, members: DataFrame, sets: DataFrame) -> GroupedData:
    """Group sets into tiles so that each probe-member pair of a block is in exactly one tile."""
    sides = probes.select("leader", "set_id", lit(True).alias("is_probe")).union(
        members.select("leader", "set_id", lit(False))
    )
    sides = save(sides.join(sets.select("set_id", "size"), "set_id"))
    is_probe = col("is_probe")
    n_rows = col("rows")
    n_cols = col("columns")
    set_hash = xxhash64("set_id")
    row_start = pmod(set_hash, n_rows) * n_cols
    tile_ids = when(is_probe, sequence(row_start, row_start + n_cols - 1)).otherwise(
        sequence(pmod(set_hash, n_cols), n_rows * n_cols - 1, n_cols)
    )
    joined = sides.join(save(_plan_tiles(sides)), "leader").join(
        sets, ["set_id", "size"]
    )
    tiled = joined.select(*sides.columns, "shingles", explode(tile_ids).alias("tile"))
    repartitioned = tiled.repartition(
        get_parallelism(sets.sparkSession), "leader", "tile"
    )
    return repartitioned.groupBy("leader", "tile")


def _plan_tiles(sides: DataFrame) -> DataFrame:
    """Size each block's tile grid: probes are partitioned over ``rows``, members over ``columns``.

    A block gets about one square tile per task, subject to tile size limits. A tile is also a few
    times as large as a probe, so that replicating the probes costs less than shuffling the members.
    """
    limit = TILE_SHINGLES.get(sides.sparkSession)
    n_tasks = get_parallelism(sides.sparkSession)
    probe_size, member_size = (
        when(col("is_probe") == side, col("size")) for side in (True, False)
    )
    target_size = sqrt(F.sum(probe_size) / n_tasks * F.sum(member_size))
    tile_size = least(
        greatest(target_size, 4 * F.max(probe_size), lit(limit / 50)), lit(limit)
    )
    n_rows, n_cols = (
        least(ceil(F.sum(n) / tile_size), count(n)) for n in (probe_size, member_size)
    )
    return sides.groupBy("leader").agg(n_rows.alias("rows"), n_cols.alias("columns"))


def _scan_tile(tile: pa.Table, min_percent: int) -> Iterator[tuple]:
    """Yield each probe's row index, matching member indices, and intersection and union sizes.

    Intersections are counted by scanning an inverted index of the members.
    """
    sizes = tile["size"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    shingles, offsets = arrays.from_list_array(tile["shingles"])
    row_indices = arrays.parent_indices(offsets)
    postings = np.flatnonzero(~is_probe[row_indices])
    postings = postings[np.argsort(shingles[postings])]
    index = shingles[postings]
    row_indices = row_indices[postings]

    for probe in np.flatnonzero(is_probe):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        starts = np.searchsorted(index, probe_shingles)
        ends = np.searchsorted(index, probe_shingles, "right")
        overlaps = np.bincount(
            row_indices[arrays.concat_ranges(starts, ends - starts)],
            minlength=len(sizes),
        )
        unions = sizes + sizes[probe] - overlaps
        matches = np.flatnonzero(100 * overlaps >= min_percent * unions)
        yield probe, matches, overlaps[matches], unions[matches]
