"""Sequence packing plans computed from a histogram of piece lengths.

The planner enumerates combinations of a few lengths that fill a sequence, then uses non-negative
least squares to find the repeat counts that best match the histogram (Krell et al., "Efficient
sequence packing without cross-contamination", 2021). The counts are rounded, and remaining pieces
are packed greedily. If too much padding remains, the least-filled sequences are split up to fill
the others. Runtime and plan size depend on the sequence length, not on the number of pieces.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Maximum number of length buckets for least squares. Sequences are then filled with exact lengths.
_LENGTH_CLASSES = 256


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences, as ``(length, pieces per sequence)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * per_seq for length, per_seq in self.contents)


class Slot(NamedTuple):
    """An assignment of ``pieces`` equal-length, consecutively ranked pieces to consecutive sequences.

    Each sequence holds ``times`` pieces starting at offset ``at``. Each piece contributes ``take``
    tokens starting at its own offset ``skip``, so a split piece has several slots.
    """

    length: int
    first_rank: int
    pieces: int
    times: int
    first_sequence: int
    at: int
    skip: int
    take: int


class _FreeSpace(NamedTuple):
    """A run of ``sequences`` consecutive sequences, each with ``room`` tokens of free space."""

    room: int
    first_sequence: int
    sequences: int


class _UnplacedPieces(NamedTuple):
    """A run of ``pieces`` consecutively ranked pieces whose last ``rest`` tokens are unplaced."""

    rest: int
    length: int
    first_rank: int
    pieces: int


def plan_slots(
    histogram: Mapping[int, int],
    seq_len: int,
    depth: int = 3,
    max_padding: float = 0.01,
) -> list[Slot]:
    """Assign all tokens to slots according to ``plan_packs``, with pieces ranked by length.

    If the padding fraction exceeds ``max_padding``, the least-filled sequences are redistributed
    until the limit is met or only the minimum number of sequences needed for all tokens remains.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("the share of padding must be at least 0 and below 1")
    n_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = max(
        -(-n_tokens // seq_len), int(n_tokens / (1 - max_padding)) // seq_len
    )
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))

    slots, gaps, unplaced, sequence_id = [], [], [], 0
    for pack in sorted(
        plan_packs(histogram, seq_len, depth), key=lambda pack: -pack.tokens
    ):
        n_sequences = min(pack.repeats, max_sequences - sequence_id)
        offset = 0
        for length, per_seq in pack.contents:
            rank = next_rank[length]
            n_placed = per_seq * n_sequences
            slots.append(
                Slot(length, rank, n_placed, per_seq, sequence_id, offset, 0, length)
            )
            unplaced.append(
                _UnplacedPieces(
                    length, length, rank + n_placed, per_seq * pack.repeats - n_placed
                )
            )
            next_rank[length] += per_seq * pack.repeats
            offset += length * per_seq
        gaps.append(_FreeSpace(seq_len - offset, sequence_id, n_sequences))
        sequence_id += n_sequences
    return [slot for slot in slots if slot.pieces] + list(
        _fill_gaps(gaps, unplaced, seq_len)
    )


def plan_packs(
    histogram: Mapping[int, int], seq_len: int, depth: int = 3
) -> list[Pack]:
    """Return packs that exactly cover a histogram of piece lengths up to ``seq_len``.

    ``depth`` is the maximum number of lengths per combination; the greedy step has no such limit.
    """
    remaining = Counter(histogram)
    packs = (
        [Pack(((seq_len, 1),), remaining.pop(seq_len))] if remaining[seq_len] else []
    )
    bucket_width = math.ceil(seq_len / _LENGTH_CLASSES)
    n_buckets = seq_len // bucket_width
    buckets = [
        range(k * bucket_width, (k - 1) * bucket_width, -1)
        for k in range(n_buckets + 1)
    ]
    bucket_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets], float
    )

    combos = [
        combo
        for combo in _integer_partitions(n_buckets, depth, n_buckets)
        if bucket_counts[list(combo)].all()
    ]
    packing_matrix = np.zeros((n_buckets + 1, len(combos)))
    for column, combo in enumerate(combos):
        np.add.at(packing_matrix[:, column], list(combo), 1)
    repeats = non_negative_least_squares(packing_matrix, bucket_counts)
    for combo, count in zip(combos, np.rint(repeats).astype(np.int64).tolist()):
        packs += _fill_combination([buckets[k] for k in combo], count, remaining)
    return _pack_best_fit(packs, +remaining, seq_len)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``|matrix @ x - target|`` over ``x >= 0`` with the Lawson-Hanson active-set method.

    Unlike gradient methods, it uses no more columns than there are rows, so rounding the solution
    introduces little error.
    """
    active, values = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, active] @ values) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active, values = np.append(active, neg_gradient.argmax()), np.append(values, 0)
        while ((optimum := _solve_least_squares(matrix[:, active], target)) < 0).any():
            # Step toward the unconstrained optimum until a value reaches zero, then drop its column.
            infeasible = np.flatnonzero(optimum < 0)
            step_sizes = values[infeasible] / (values[infeasible] - optimum[infeasible])
            values += step_sizes.min() * (optimum - values)
            active, values = (
                np.delete(a, infeasible[step_sizes.argmin()]) for a in (active, values)
            )
        values = optimum
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrix.T @ matrix, matrix.T @ target)


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing partitions of ``total`` into at most ``max_parts`` parts <= ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), math.ceil(total / max_parts) - 1, -1):
            for rest in _integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def _fill_combination(
    buckets: list[range], repeats: int, remaining: Counter
) -> Iterator[Pack]:
    """Fill up to ``repeats`` sequences with one piece per length bucket, consuming ``remaining``."""
    while repeats:
        selected = Counter()
        for lengths in buckets:
            length = next((n for n in lengths if remaining[n] > selected[n]), None)
            if length is None:
                return
            selected[length] += 1
        count = min(
            repeats,
            *(remaining[length] // per_seq for length, per_seq in selected.items()),
        )
        remaining.subtract(
            {length: per_seq * count for length, per_seq in selected.items()}
        )
        repeats -= count
        yield Pack(tuple(selected.items()), count)


def _pack_best_fit(packs: list[Pack], remaining: Counter, seq_len: int) -> list[Pack]:
    """Pack the remaining pieces using best-fit decreasing, adding new sequences as needed."""
    by_free_space = sorted((seq_len - pack.tokens, pack) for pack in packs)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect.bisect_left(by_free_space, (length,))
            free_space, pack = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (seq_len, Pack((), count))
            )
            per_seq = min(free_space // length, count)
            new_pack = Pack(
                (*pack.contents, (length, per_seq)), min(pack.repeats, count // per_seq)
            )
            bisect.insort(by_free_space, (free_space - length * per_seq, new_pack))
            if pack.contents and pack.repeats > new_pack.repeats:
                bisect.insort(
                    by_free_space,
                    (free_space, Pack(pack.contents, pack.repeats - new_pack.repeats)),
                )
            count -= per_seq * new_pack.repeats
    return [pack for _, pack in by_free_space]


def _fill_gaps(
    gaps: list[_FreeSpace], unplaced: list[_UnplacedPieces], seq_len: int
) -> Iterator[Slot]:
    """Assign the longest unplaced pieces to the largest gaps, splitting pieces that do not fit."""
    gaps = sorted(gap for gap in gaps if gap.room and gap.sequences)
    unplaced = sorted(run for run in unplaced if run.pieces)
    while unplaced:
        (tail_length, length, rank, n_pieces), (
            free_space,
            sequence_id,
            n_sequences,
        ) = (unplaced.pop(), gaps.pop())
        slice_length = min(tail_length, free_space)
        per_seq = min(free_space // slice_length, n_pieces)
        n_filled = min(n_sequences, n_pieces // per_seq)
        n_placed = per_seq * n_filled
        yield Slot(
            length,
            rank,
            n_placed,
            per_seq,
            sequence_id,
            seq_len - free_space,
            length - tail_length,
            slice_length,
        )

        if slice_length < tail_length:
            bisect.insort(
                unplaced,
                _UnplacedPieces(tail_length - slice_length, length, rank, n_placed),
            )
        if n_placed < n_pieces:
            bisect.insort(
                unplaced,
                _UnplacedPieces(
                    tail_length, length, rank + n_placed, n_pieces - n_placed
                ),
            )
        if slice_length * per_seq < free_space:
            bisect.insort(
                gaps,
                _FreeSpace(free_space - slice_length * per_seq, sequence_id, n_filled),
            )
        if n_filled < n_sequences:
            bisect.insort(
                gaps,
                _FreeSpace(free_space, sequence_id + n_filled, n_sequences - n_filled),
            )
