"""Select the suffixes to sort in order to find every repeated window of a text, and extract the repeated spans.

A window's *anchor* is its minimum-hash position, among those that leave room for a *core*: the
bytes starting at the anchor. Identical windows have the same anchor and core, and adjacent windows
usually share theirs. It is therefore enough to sort one suffix per anchor, truncated after its last
window and paired with the preceding bytes back to its first window. This sorts about one suffix in
ninety without missing any repeats.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np

from tillhouse.llm.arrays import truncate_grams, grams
from tillhouse.llm.suffix_runs import Run, Suffix, common_prefix

# (bytes from the anchor to the end of its last window, bytes from its first window to the anchor, core length)
Context = tuple[bytes, bytes, int]
# (document id, variant, start byte offset, end byte offset)
Span = tuple[int, int, int, int]

_WINDOWS_PER_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def choose_core_length(width: int) -> int:
    """Return a core length long enough to be rare in prose, but short enough that most positions can be anchors."""
    return max(1, width // 8)


def find_anchors(data: bytes, width: int) -> Iterator[tuple[int, Context]]:
    """Yield the position and context of each anchor. Every window of `width` bytes is in exactly one context."""
    core_len = choose_core_length(width)
    n_windows = len(data) - width + 1
    n_candidates = width - core_len + 1
    ngrams = grams(data)
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, n_windows)
        pos = np.arange(start, end + n_candidates - 1, dtype=np.uint64)
        minima = (
            truncate_grams(ngrams[start : start + len(pos)], core_len)
            * _HASH_MULTIPLIER
            & ~_POSITION_MASK
            | pos
        )
        covered = 1
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        changes = np.concatenate([[0], (minima[1:] != minima[:-1]).nonzero()[0] + 1])
        starts = (changes + start).tolist()
        for anchor, first, stop in zip(
            (minima[changes] & _POSITION_MASK).tolist(), starts, [*starts[1:], end]
        ):
            yield anchor, (
                data[anchor : stop - 1 + width],
                data[first:anchor],
                core_len,
            )


def split_context(context: Context, width: int) -> Iterator[tuple[int, Context]]:
    """Split a context's windows into up to two contexts with longer cores, yielding (anchor shift, context) pairs.

    Every window has at least half of its non-core bytes on one side, so its core is extended on that side.
    """
    right, left, core_len = context
    data, anchor = left + right, len(left)
    half = (width - core_len + 1) // 2
    new_anchor = anchor - half
    last_start = len(data) - width
    if new_anchor >= 0:
        yield -half, (
            data[new_anchor : min(new_anchor, last_start) + width],
            data[:new_anchor],
            core_len + half,
        )
    if new_anchor < last_start:
        yield 0, (right, data[max(new_anchor + 1, 0) : anchor], width - half + 1)


@dataclass(frozen=True)
class Ranges:
    """Range-partitions suffixes by core, so that identical windows always land in the same partition.

    Each interval between two splitters is hashed into `spread` partitions. `spread` is 1 unless there
    are more partitions than a sample can provide splitters for. A hot core would skew its partition,
    so its suffixes get longer cores. These settings do not affect the result.
    """

    width: int
    splitters: Sequence[bytes]
    spread: int
    hot_cores: frozenset[bytes]

    @classmethod
    def from_sample(
        cls, sample: Iterable[Context], width: int, n_intervals: int, spread: int
    ) -> "Ranges":
        """Build balanced ranges from a sample. A core is hot if its distinct contexts exceed a quarter of a range."""
        pending, cores, hot_cores = set(sample), [], set()
        hot_threshold = max(len(pending) // (4 * n_intervals * spread), 4)
        while pending:
            contexts_by_core = defaultdict(list)
            for context in pending:
                contexts_by_core[context[0][: context[2]]].append(context)
            pending = set()
            for core, contexts in contexts_by_core.items():
                if len(contexts) > hot_threshold:
                    hot_cores.add(core)
                    pending.update(
                        child
                        for context in contexts
                        for _, child in split_context(context, width)
                    )
                else:
                    cores += [core] * len(contexts)
        cores = sorted(cores) or [b""]
        splitters = [
            cores[len(cores) * i // n_intervals] for i in range(1, n_intervals)
        ]
        return cls(width, splitters, spread, frozenset(hot_cores))

    @property
    def count(self) -> int:
        return (len(self.splitters) + 1) * self.spread

    def suffixes(self, data: bytes, doc_id: int, variant: int) -> Iterator[Suffix]:
        """Yield the suffixes of one document, each tagged with its range id."""
        for anchored_context in find_anchors(data, self.width):
            pending = [anchored_context]
            while pending:
                position, context = pending.pop()
                right, left, core_len = context
                core = right[:core_len]
                if core in self.hot_cores:
                    pending += [
                        (position + shift, child)
                        for shift, child in split_context(context, self.width)
                    ]
                else:
                    range_id = (
                        bisect_right(self.splitters, core) * self.spread
                        + crc32(core) % self.spread
                    )
                    yield right, left, range_id, doc_id, variant, position


def find_repeated_spans(run: Run, width: int) -> Iterator[Span]:
    """Yield spans covering exactly the windows that occur more than once in a sorted run of suffixes."""
    core_len = choose_core_length(width)
    group, lcps = [], []
    for lcp, suffix in run:
        if lcp >= core_len:
            group.append(suffix)
            lcps.append(lcp)
        else:
            if lcps:
                yield from _find_repeated_spans_in_group(group, lcps, width)
            group, lcps = [suffix], []
    if lcps:
        yield from _find_repeated_spans_in_group(group, lcps, width)


def _find_repeated_spans_in_group(
    group: list[Suffix], lcps: list[int], width: int
) -> Iterator[Span]:
    """Yield repeated spans by traversing the longest common prefix (LCP) intervals of suffixes that share a core.

    `lcps[i]` is the LCP length of suffixes i and i + 1. All suffixes in an interval share their first
    `depth` bytes. Sorting them by reversed left context puts each next to its longest backward match.
    """
    reversed_left = [suffix[1][::-1] for suffix in group]
    match_extents: dict[int, tuple[int, int]] = {}
    intervals = [(0, len(group))]
    while intervals:
        low, high = intervals.pop()
        depth = min(lcps[low : high - 1])
        for pair in pairwise(sorted(range(low, high), key=reversed_left.__getitem__)):
            left_len = common_prefix(reversed_left[pair[0]], reversed_left[pair[1]])
            if left_len + depth >= width:
                for suffix_idx in pair:
                    match_extents[suffix_idx] = (
                        max(left_len, match_extents.get(suffix_idx, (0,))[0]),
                        depth,
                    )
        bounds = [low, *(i + 1 for i in range(low, high - 1) if lcps[i] == depth), high]
        intervals += [
            (start, end) for start, end in pairwise(bounds) if end - start > 1
        ]
    for suffix_idx, (left_len, depth) in match_extents.items():
        doc_id, variant, position = group[suffix_idx][3:]
        yield doc_id, variant, position - left_len, position + depth
