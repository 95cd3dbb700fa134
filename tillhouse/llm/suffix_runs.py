"""Front coding for sorted runs of suffixes, and a merge that skips known longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (right context from the position onwards, left context before it, range id, document id, variant, position)
Suffix = tuple[bytes, bytes, int, int, int, int]
# (LCP length with the previous suffix, suffix) pairs, in ascending suffix order.
Run = Iterator[tuple[int, Suffix]]

_N_NUMBERS = 7
_EXHAUSTED = (-1, None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first `known` bytes match without reading them."""
    end = min(len(a), len(b))
    stop = known + 16
    if stop > end or a[known:stop] == b[known:stop]:
        stop = end
    diff_bits = int.from_bytes(a[known:stop]) ^ int.from_bytes(b[known:stop])
    return stop - (diff_bits.bit_length() + 7 >> 3)


def front_code(suffixes: Sequence[Suffix]) -> bytes:
    """Serialize sorted suffixes, omitting the prefix that each shares with the previous one."""
    headers, parts, previous = [], [], b""
    for right, left, key_range, doc_id, variant, position in suffixes:
        lcp = common_prefix(previous, right)
        headers += (
            lcp,
            len(right) - lcp,
            len(left),
            key_range,
            doc_id,
            variant,
            position,
        )
        parts += (left, right[lcp:])
        previous = right
    # Group bytes of equal significance together to improve compression.
    byte_planes = np.array(headers, "<i8").view(np.uint8).reshape(len(suffixes), -1).T
    return zstandard.compress(
        b"".join([len(suffixes).to_bytes(4), byte_planes.tobytes(), *parts])
    )


def read_run(block: bytes) -> Run:
    """Decode a block written by `front_code`, yielding one suffix at a time."""
    data = zstandard.decompress(block)
    count = int.from_bytes(data[:4])
    byte_planes = np.frombuffer(data, np.uint8, 8 * _N_NUMBERS * count, 4).reshape(
        -1, count
    )
    offset, right = 4 + byte_planes.size, b""
    for header in byte_planes.T.copy().view("<i8"):
        lcp, n_right, n_left, key_range, doc_id, variant, position = header.tolist()
        left_end = offset + n_left
        left = data[offset:left_end]
        offset = left_end + n_right
        right = right[:lcp] + data[left_end:offset]
        yield lcp, (right, left, key_range, doc_id, variant, position)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree.

    Each node stores the losing run and the LCP of its head with the winning head. Along the path
    of the previous winner, this equals the LCP with the previous output. Of two heads, the one with
    the longer LCP sorts first; bytes are compared only when the LCPs are equal, starting from
    that offset.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED)[1] for run in runs] + [None] * (n_leaves - len(runs))
    losers = [0] * n_leaves
    loser_lcps = [-1] * n_leaves

    def compare_heads(node: int, first: int, second: int, known: int) -> int:
        a, b = heads[first][0], heads[second][0]
        loser_lcps[node] = pos = common_prefix(a, b, known)
        winner, losers[node] = (
            (second, first) if b[pos : pos + 1] < a[pos : pos + 1] else (first, second)
        )
        return winner

    winners = [0] * n_leaves + list(range(n_leaves))
    for node in reversed(range(1, n_leaves)):
        first, second = winners[2 * node], winners[2 * node + 1]
        if heads[first] and heads[second]:
            winners[node] = compare_heads(node, first, second, 0)
        else:
            winners[node], losers[node] = (
                (first, second) if heads[first] else (second, first)
            )

    winner, lcp = winners[1], 0
    while heads[winner]:
        yield lcp, heads[winner]
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = winner + n_leaves
        while node := node >> 1:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp >= 0:
                winner = compare_heads(node, winner, losers[node], lcp)
