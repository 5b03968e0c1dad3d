"""Minimum bin slack packing: assign chunks to context windows using only a length histogram."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A window layout, given as chunk counts by length, and the number of windows that use it."""

    pieces: dict[int, int]
    windows: int


class PlacementRun(NamedTuple):
    """The placement of ``pieces`` chunks of equal length, starting at rank ``first_rank``.

    Chunks are assigned round-robin to ``windows`` adjacent windows, starting at the global token
    offset ``position``. A chunk can cross a window boundary only if ``wraps`` is true.
    """

    length: int
    first_rank: int
    pieces: int
    windows: int
    position: int
    wraps: bool


def plan_runs(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> list[PlacementRun]:
    """Assign every chunk a position using the patterns from ``plan_windows``.

    If a pattern's unused fraction exceeds ``max_slack``, its chunks are concatenated at the end
    instead. This bounds padding when lengths pack poorly, e.g. when most chunks are equally long.
    """
    runs, placed_counts, start = [], Counter(), 0
    for chunk_counts, num_windows in plan_windows(histogram, capacity):
        if (
            sum(length * n for length, n in chunk_counts.items())
            >= (1 - max_slack) * capacity
        ):
            position = start
            start = start + num_windows * capacity
            for length, n in chunk_counts.items():
                runs.append(
                    PlacementRun(
                        length,
                        placed_counts[length],
                        n * num_windows,
                        num_windows,
                        position,
                        False,
                    )
                )
                placed_counts[length] += n * num_windows
                position += n * length
    for length, n in sorted((Counter(histogram) - placed_counts).items(), reverse=True):
        runs.append(PlacementRun(length, placed_counts[length], n, 1, start, True))
        start += n * length
    return runs


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that exactly cover ``histogram``, which maps length to chunk count.

    Each window starts with the longest remaining chunk, as it is the hardest to place, and is
    filled with the remaining chunks that come closest to the capacity. A pattern repeats while
    enough chunks remain, which at least halves the count of one length. So there are at most 63
    patterns per length regardless of the number of chunks, and usually one or two.
    """
    remaining = {
        length: n for length, n in sorted(histogram.items(), reverse=True) if n
    }
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"Pieces must hold between 1 and {capacity} tokens.")
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        chunk_counts = Counter({longest: 1}) + find_best_fill(
            available, capacity - longest
        )
        num_windows = min(remaining[length] // n for length, n in chunk_counts.items())
        for length, n in chunk_counts.items():
            remaining[length] -= n * num_windows
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(
            dict(sorted(chunk_counts.items(), reverse=True)), num_windows
        )


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of ``available`` lengths with the largest sum up to ``capacity``.

    Solves subset sum with a bitset, where bit ``s`` is set if the sum ``s`` is reachable. Lengths
    listed first are preferred, so the caller can reserve short ones for the final gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, n in _split_into_powers_of_two(available, capacity):
        history.append((length, n, reachable))
        reachable |= (reachable << length * n) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, n, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += n
            total -= length * n
    return selected


def _split_into_powers_of_two(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4, ... that can sum to any usable count."""
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            yield length, group_size
            remaining -= group_size
            group_size *= 2
