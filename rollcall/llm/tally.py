"""Find which keys in each chunk of a corpus occur more than once across all chunks.

Each key is assigned to a reducer, which sums its counts and responds with one bit. There are as many reducers as
chunks, so an all-to-all shuffle would produce a quadratic number of messages that shrink to single keys. Requests
are therefore routed through a multi-hop shuffle. A relay merges several senders' keys for one range of reducers,
forwards each distinct key to a narrower range, and later propagates the responses back. Regardless of corpus size,
each relay or reducer handles about one chunk's worth of keys and receives a hot key only once per sender.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.batches import split_bytes, join_bytes, find_run_starts

REQUEST_DDL = "sender long, receiver long, question binary"
_RESPONSE_DDL = "sender long, receiver long, n_bits long, bits binary"


class KeyCounter(ABC):
    """Partitioning and serialisation for one key type. Messages hold sorted keys, each with a duplicate flag."""

    @abstractmethod
    def owners(self, keys: np.ndarray) -> np.ndarray:
        """Return the reducer id of each key. Ids must be non-decreasing in key order."""

    @abstractmethod
    def pack(
        self, keys: np.ndarray, is_duplicate: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        """Serialise the sorted ``keys`` into messages, beginning a new one at each offset in ``starts``."""

    @abstractmethod
    def unpack(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deserialise messages into keys, sender-side duplicate flags and the number of keys per message."""

    def deal(self, keys: np.ndarray, span: int) -> tuple[np.ndarray, pa.Array]:
        """Count and partition ``keys``. Return the id and message of each non-empty range of ``span`` reducers."""
        distinct_keys, counts = np.unique(keys, return_counts=True)
        range_ids = self.owners(distinct_keys) // span
        starts = find_run_starts(range_ids)
        return range_ids[starts], self.pack(distinct_keys, counts > 1, starts)

    def merge(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reducer step: return global duplicate flags in message order and the number of keys per message."""
        keys, is_duplicate, sizes = self.unpack(messages)
        _, group_ids = np.unique(keys, return_inverse=True)
        return np.bincount(group_ids, 1 + is_duplicate)[group_ids] > 1, sizes

    def pass_on(
        self, messages: pa.Array | pa.ChunkedArray, span: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Relay step: combine ``messages`` and repartition their keys for the next hop with `deal`."""
        keys, is_duplicate, _ = self.unpack(messages)
        return self.deal(np.concatenate([keys, keys[is_duplicate]]), span)

    def pass_back(
        self, messages: pa.Array | pa.ChunkedArray, responses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relay step: map the ``responses`` for forwarded keys back to ``messages``, in the format `merge` returns."""
        keys, _, sizes = self.unpack(messages)
        return responses[np.unique(keys, return_inverse=True)[1]], sizes


def plan_hop_spans(n_reducers: int, fan_out: int) -> list[int]:
    """Return the reducers per range at each hop, using the fewest hops with at most ``fan_out`` messages per sender."""
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, not {fan_out}")
    n_hops = next(hops for hops in count(1) if fan_out**hops >= n_reducers)
    branching_factor = next(
        factor for factor in count(1) if factor**n_hops >= n_reducers
    )
    return [branching_factor**hops_left for hops_left in reversed(range(n_hops))]


def route_requests(
    sender: int, span: int, range_ids: np.ndarray, messages: pa.Array
) -> pa.Table:
    """Build `REQUEST_DDL` rows from partitioned messages, spreading senders over each range's ``span`` receivers."""
    receivers = range_ids * span + sender % span
    return pa.table(
        {
            "sender": np.full(len(range_ids), sender),
            "receiver": receivers,
            "question": messages,
        }
    )


def resolve_requests(
    requests: DataFrame, counter: KeyCounter, spans: Sequence[int]
) -> DataFrame:
    """Return a bitmap of duplicate keys per request. ``requests`` must have been partitioned with ``spans[0]``."""

    def reduce_requests(group: pa.Table) -> pa.Table:
        return _build_responses(group, *counter.merge(group["question"]))

    def forward_requests(group: pa.Table) -> pa.Table:
        return route_requests(
            group["receiver"][0].as_py(),
            spans[1],
            *counter.pass_on(group["question"], spans[1]),
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            group, *counter.pass_back(group["question"], responses_to_mask(responses))
        )

    def group_by_receiver():
        return requests.toDF(*requests.columns).groupBy("receiver")

    if len(spans) == 1:
        return group_by_receiver().applyInArrow(reduce_requests, _RESPONSE_DDL)
    responses = resolve_requests(
        group_by_receiver().applyInArrow(forward_requests, REQUEST_DDL),
        counter,
        spans[1:],
    )
    return (
        group_by_receiver()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(relay_responses, _RESPONSE_DDL)
    )


def responses_to_mask(responses: pa.Table) -> np.ndarray:
    """Combine the responses to one sender into a boolean mask over its sorted distinct keys."""
    ordered = responses.sort_by("receiver")
    bitmaps, _ = join_bytes(ordered["bits"])
    return np.unpackbits(bitmaps).view(bool)[
        _non_padding_mask(ordered["n_bits"].to_numpy())
    ]


def _build_responses(
    requests: pa.Table, is_duplicate: np.ndarray, n_bits: np.ndarray
) -> pa.Table:
    n_bytes = (n_bits + 7) // 8
    padded = np.zeros(8 * n_bytes.sum(), bool)
    padded[_non_padding_mask(n_bits)] = is_duplicate
    bitmaps = split_bytes(np.packbits(padded), np.cumsum(n_bytes) - n_bytes)
    return pa.table(
        {
            "sender": requests["sender"],
            "receiver": requests["receiver"],
            "n_bits": n_bits,
            "bits": bitmaps,
        }
    )


def _non_padding_mask(n_bits: np.ndarray) -> np.ndarray:
    """Return a mask of the data bits in concatenated bitmaps of lengths ``n_bits``, each padded to whole bytes."""
    return np.repeat(
        np.tile([True, False], len(n_bits)),
        np.column_stack([n_bits, -n_bits % 8]).ravel(),
    )
