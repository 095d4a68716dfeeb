"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree. Its leaves are short runs of pre-tokens, and each node holds
the character and token counts of its subtree. An edit locates the affected leaves by character
count, re-encodes only those leaves and updates their ancestors. The root holds the document total.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from parcelspark.llm.arrays import (
    to_list_array,
    from_list_array,
    map_texts,
    counts_to_offsets,
    parent_indices,
)
from parcelspark.llm.bpe import ENCODING_SLICE_BYTES, BpeTokenizer
from parcelspark.llm.pretokens import split_into_chunks
from parcelspark.llm.tables import select_texts

_COUNTED_SCHEMA = "doc_id long, text string, tree array<int>, n_tokens long"
_EDITED_SCHEMA = (
    f"{_COUNTED_SCHEMA}, n_tokens_before long, n_edits long, n_reencoded_chars long"
)
_CHUNKS_PER_LEAF = 16
_CHARS, _TOKENS = 0, 1


def count_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, segment ``tree`` and ``n_tokens``, without a shuffle.

    Store the result to apply edits to it later. Null text becomes an empty string with no tokens,
    and long texts are never truncated. Duplicate rows and rows with a null id are counted like any
    other row. Other columns are ignored.
    """

    def build_trees(batch: pa.RecordBatch) -> list:
        trees = [
            _SegmentTree.over(leaves)
            for leaves in _build_leaves(batch["text"], tokenizer)
        ]
        return [batch["doc_id"], batch["text"], *_stored(trees)]

    return map_texts(
        select_texts(docs), build_trees, _COUNTED_SCHEMA, ENCODING_SLICE_BYTES
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, tokenizer: BpeTokenizer
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or ``apply_edits`` and update the trees.

    ``edits`` is a per-row array of ``start``, ``end`` and ``replacement``, with offsets in code
    points of the current text. Edits are applied in order of start and end, with ties in input
    order. Any part of a range that is out of bounds or overlaps an earlier edit is ignored, as are
    edits with a null offset. A null replacement deletes the range, and a null array is a no-op.

    Adds ``n_tokens_before``, ``n_edits`` and ``n_reencoded_chars``, which measures the work done.
    """

    def edit_batch(batch: pa.RecordBatch) -> list:
        sums, offsets = from_list_array(batch["tree"])
        trees = [
            _SegmentTree(part.reshape(-1, 2))
            for part in np.split(sums.copy(), offsets[1:-1])
        ]
        n_tokens_before = [tree.tokens for tree in trees]
        texts = batch["text"].to_pylist()
        edits_by_row = batch["edits"].to_pylist()
        regions_by_row = [
            _find_edit_regions(tree, row_edits)
            for tree, row_edits in zip(trees, edits_by_row)
        ]
        rewritten = [
            [region.rewrite(text) for region in regions]
            for text, regions in zip(texts, regions_by_row)
        ]
        all_segments = pa.array(
            [segment for segments in rewritten for segment in segments], pa.string()
        )
        new_leaves = iter(_build_leaves(all_segments, tokenizer))
        for row, regions in enumerate(regions_by_row):
            if regions:
                trees[row].replace(
                    [(r.first_leaf, r.last_leaf, next(new_leaves)) for r in regions]
                )
                segments = [
                    (r.start, r.end, segment)
                    for r, segment in zip(regions, rewritten[row])
                ]
                texts[row] = _splice_text(texts[row], 0, len(texts[row]), segments)
        n_reencoded_chars = [sum(map(len, segments)) for segments in rewritten]
        return [
            batch["doc_id"],
            texts,
            *_stored(trees),
            n_tokens_before,
            list(map(len, edits_by_row)),
            n_reencoded_chars,
        ]

    valid_edits = F.filter(
        edits, lambda edit: edit.start.isNotNull() & edit.end.isNotNull()
    )
    docs_with_edits = counted_docs.select(
        "doc_id", "text", "tree", coalesce(valid_edits, array()).alias("edits")
    )
    return map_texts(docs_with_edits, edit_batch, _EDITED_SCHEMA)


class _SegmentTree:
    """Sums of characters and tokens. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "_SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._write(0, width - 1, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    @property
    def chars(self) -> int:
        return int(self.sums[1, _CHARS])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, _TOKENS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf that contains a character position.

        Out-of-range positions map to the first or last leaf.
        """
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= (middle := start + int(self.sums[node, _CHARS])):
                node, start = node + 1, middle
        return node - self.width, start, start + int(self.sums[node, _CHARS])

    def replace(self, changes: list[tuple[int, int, np.ndarray]]) -> None:
        """Replace sorted leaf ranges with new leaves, growing the tree if needed."""
        if all(len(leaves) <= last - first + 1 for first, last, leaves in changes):
            for change in changes:
                self._write(*change)
            return
        old_leaves = self.sums[self.width :]
        parts = []
        position = 0
        for first, last, leaves in changes:
            parts += [old_leaves[position:first], leaves]
            position = last + 1
        leaves = np.concatenate([*parts, old_leaves[position:]])
        self.sums = self.over(leaves[leaves[:, _CHARS] > 0]).sums

    def _write(self, first: int, last: int, leaves: np.ndarray) -> None:
        first = first + self.width
        last = last + self.width
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = children[::2] + children[1::2]


@dataclass
class _EditRegion:
    """A contiguous range of leaves with its character range and the edits within it."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)

    def rewrite(self, text: str) -> str:
        return _splice_text(text, self.start, self.end, self.edits)


def _find_edit_regions(tree: _SegmentTree, edits: list[dict]) -> list[_EditRegion]:
    """Group edits by the leaves they affect.

    A region includes one unchanged character on each side of its edits. Its boundaries therefore
    remain tokenizer split points, so no token outside the region can change.
    """
    regions, end = [], 0
    for edit in sorted(edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), tree.chars)
        end = min(max(edit["end"], start), tree.chars)
        first_leaf, region_start, _ = tree.locate(start - 1)
        last_leaf, _, region_end = tree.locate(end)
        if regions and first_leaf <= regions[-1].last_leaf:
            regions[-1].last_leaf, regions[-1].end = last_leaf, region_end
        else:
            regions.append(_EditRegion(first_leaf, last_leaf, region_start, region_end))
        regions[-1].edits.append((start, end, edit["replacement"] or ""))
    return regions


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    """Return ``text[start:end]`` with sorted, non-overlapping edits applied."""
    segments = []
    for edit_start, edit_end, replacement in edits:
        segments += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*segments, text[start:end]])


def _build_leaves(texts: pa.Array, tokenizer: BpeTokenizer) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    chunks, offsets = split_into_chunks(texts)
    sizes = np.column_stack(
        [pc.utf8_length(chunks).to_numpy(), tokenizer.count(chunks)]
    )
    index_in_text = np.arange(len(chunks)) - offsets[parent_indices(offsets)]
    leaf_starts = np.flatnonzero(index_in_text % _CHUNKS_PER_LEAF == 0)
    return np.split(
        np.add.reduceat(sizes, leaf_starts), np.searchsorted(leaf_starts, offsets[1:-1])
    )


def _stored(trees: list[_SegmentTree]) -> tuple[pa.ListArray, list[int]]:
    sums = np.concatenate([tree.sums for tree in trees]).ravel()
    offsets = counts_to_offsets([tree.sums.size for tree in trees])
    return to_list_array(sums, offsets), [tree.tokens for tree in trees]
