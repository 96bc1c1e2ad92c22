"""Bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Large lengths are sorted into groups of equal cardinality and rounded up to the group maximum. The few resulting sizes
are packed by solving the configuration LP, and its slots are then filled with the actual lengths. The remaining
pieces, mostly small ones, are packed with best-fit decreasing.

Sequences with identical layouts are processed as one run, so the cost scales with the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from respframe.llm import configurations


class Placement(NamedTuple):
    """`n_pieces` of one length, from `first_rank` on, fill consecutive sequences, `per_sequence` each at `offset`."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def _group_by_rounded_length(
    length_counts: list[tuple[int, int]], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split descending (length, count) pairs into equal-size groups keyed by rounded length, merging equal keys."""
    cardinality = -(-sum(count for _, count in length_counts) // n_groups)
    groups: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in length_counts:
        while count:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            members.append((length, n_assigned))
            count, free_slots = count - n_assigned, free_slots - n_assigned
    return groups


class _PackingPlan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.n_placed: Counter[int] = Counter()
        self._open: list[_SequenceRun] = []
        self._n_sequences = 0

    def _new_run(self, size: int) -> _SequenceRun:
        self._n_sequences += size
        return _SequenceRun(self.capacity, self._n_sequences - size, size)

    def _place(
        self, run: _SequenceRun, n_sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place pieces in the first `n_sequences` of a run. Return those sequences and the remainder as two runs."""
        n_pieces = n_sequences * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length, self.n_placed[length], n_pieces, run.first, per_sequence, offset
            )
        )
        self.n_placed[length] += n_pieces
        remainder = _SequenceRun(
            run.room, run.first + n_sequences, run.size - n_sequences
        )
        return (
            _SequenceRun(run.room - length * per_sequence, run.first, n_sequences),
            remainder,
        )

    def _keep_open(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.size and run.room:
                insort(self._open, run)

    def substitute(self, slots: list[deque[tuple[int, int]]], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with the next actual lengths from its group."""
        runs = [self._new_run(n_sequences)]
        for members in slots:
            pending_runs, runs = runs, []
            for run in pending_runs:
                while run.size and members:
                    length, count = members.popleft()
                    if count > run.size:
                        members.appendleft((length, count - run.size))
                    filled, run = self._place(run, min(count, run.size), length, 1)
                    runs.append(filled)
                runs += [run] * bool(run.size)
        self._keep_open(*runs)

    def best_fit(self, length: int, count: int) -> None:
        """Place equal-length pieces by best fit, in bulk, since the best sequence stays best until no more fit."""
        while count:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self._new_run(max(1, count // (self.capacity // length)))
            per_sequence = min(count, run.room // length)
            n_sequences = min(run.size, count // per_sequence)
            self._keep_open(*self._place(run, n_sequences, length, per_sequence))
            count -= n_sequences * per_sequence


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Placement]:
    """Assign pieces to sequences by length and rank. Lengths up to `small_share * capacity` skip linear grouping."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = _PackingPlan(capacity)
    length_counts = sorted(histogram.items(), reverse=True)
    # Exclude full-length pieces: they cannot share a sequence and would only inflate the groups.
    groups = _group_by_rounded_length(
        [
            (length, n)
            for length, n in length_counts
            if small_share * capacity < length < capacity
        ],
        n_groups,
    )
    if groups:
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in members) for members in groups.values()]
        )
        for configuration, n_sequences in zip(
            *configurations.solve_configuration_lp(sizes, demands, capacity)
        ):
            if n_sequences >= 1:
                plan.substitute(
                    [groups[size] for size in np.repeat(sizes, configuration)],
                    int(n_sequences),
                )
    for length, count in length_counts:
        plan.best_fit(length, count - plan.n_placed[length])
    return plan.placements
