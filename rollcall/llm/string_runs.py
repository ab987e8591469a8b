"""Sorted runs of byte strings: front coding for the shuffle, and a k-way merge that reuses common prefixes.

The merge uses the LCP loser tree of Bingmann, Eberle and Sanders (2017). An entry is a key with a payload;
``lcp`` is the length of the longest common prefix of its key and the previous key.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence

import zstandard

Entry = tuple[int, bytes, bytes]

_HEADER_FORMAT = "<III"
# Sentinel LCP values: an exhausted run loses every comparison, and an empty node is replaced by any run.
_ENDED, _VACANT = -1, sys.maxsize


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the common prefix, assuming that the first ``known`` bytes match."""
    limit, step = min(len(left), len(right)), 16
    while known < limit and left[known] == right[known]:
        end = min(known + step, limit)
        if difference := int.from_bytes(left[known:end]) ^ int.from_bytes(
            right[known:end]
        ):
            return end - (difference.bit_length() + 7) // 8
        known, step = end, 8 * step
    return known


def front_code(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Serialize and compress sorted keys and payloads, omitting the prefix each key shares with the previous one."""
    headers, contents, previous_key = [], [], b""
    for key, payload in entries:
        lcp = common_prefix(previous_key, key)
        headers.append(struct.pack(_HEADER_FORMAT, lcp, len(payload), len(key) - lcp))
        contents += payload, key[lcp:]
        previous_key = key
    return zstandard.compress(b"".join([len(headers).to_bytes(4), *headers, *contents]))


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the ``lcp``, key and payload of each entry in a front-coded run."""
    data, key = zstandard.decompress(run), b""
    offset = 4 + struct.calcsize(_HEADER_FORMAT) * int.from_bytes(data[:4])
    for lcp, payload_size, suffix_size in struct.iter_unpack(
        _HEADER_FORMAT, data[4:offset]
    ):
        suffix_start = offset + payload_size
        key = key[:lcp] + data[suffix_start : suffix_start + suffix_size]
        yield lcp, key, data[offset:suffix_start]
        offset = suffix_start + suffix_size


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, with the ``lcp`` of each entry in the merged order.

    Each node stores the loser of its comparison and the loser's LCP with the winner. All LCPs on the path
    of the last emitted key are therefore relative to that key, as is the LCP of its successor in the run. The
    longer LCP wins without reading either key. If the LCPs are equal, the keys are compared from that offset.
    """
    n_runs = len(runs)
    keys, payloads = [b""] * n_runs, [b""] * n_runs
    losers, lcps = [0] * n_runs, [_VACANT] * n_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, keys[run], payloads[run] = next(runs[run], (_ENDED, b"", b""))
        node = (n_runs + run) >> 1
        while node:
            if lcps[node] > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, losers[node], lcps[node]
            elif lcps[node] == lcp and _ENDED < lcp < _VACANT:
                key, other_key = keys[run], keys[losers[node]]
                lcps[node] = prefix_len = common_prefix(key, other_key, lcp)
                if (
                    other_key[prefix_len : prefix_len + 1]
                    < key[prefix_len : prefix_len + 1]
                ):
                    losers[node], run = run, losers[node]
            node >>= 1
        return run, lcp

    winner, lcp = 0, _ENDED
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp != _ENDED:
        yield lcp, keys[winner], payloads[winner]
        winner, lcp = advance(winner)
