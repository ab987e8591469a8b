from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.count_min import CountMinSketch
from rollcall.llm.tally import route_requests, plan_hop_spans


@pytest.mark.parametrize(
    "n_owners, fan_out, spans",
    [
        (1, 2, [1]),
        (16, 16, [1]),
        (17, 16, [5, 1]),
        (27, 3, [9, 3, 1]),
        (25_000_000, 2**14, [5000, 1]),
    ],
)
def test_adds_hop_only_when_fan_out_is_exceeded(n_owners, fan_out, spans):
    assert plan_hop_spans(n_owners, fan_out) == spans


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        plan_hop_spans(5, 1)


def test_routing_bounds_messages_and_keys_per_receiver():
    n_chunks = 200
    fan_out = 6
    n_keys = 600
    hot_key = 12_345
    count_min = CountMinSketch(1, n_chunks * 10_000, 10_000)
    spans = plan_hop_spans(n_chunks, fan_out)
    chunks = np.random.default_rng(0).integers(count_min.width, size=(n_chunks, n_keys))
    chunks[:, : n_keys // 3] = hot_key
    outboxes = {
        chunk_id: count_min.deal(keys, spans[0]) for chunk_id, keys in enumerate(chunks)
    }
    for span, next_span in zip(spans, [*spans[1:], 1]):
        inboxes = defaultdict(list)
        for sender, (ranges, messages) in outboxes.items():
            assert len(messages) <= fan_out
            for row in route_requests(sender, span, ranges, messages).to_pylist():
                inboxes[row["receiver"]].append(row["question"])
        assert max(map(len, inboxes.values())) <= fan_out
        assert (
            max(len(count_min.unpack(pa.array(inbox))[0]) for inbox in inboxes.values())
            <= n_keys
        )
        outboxes = {
            receiver: count_min.pass_on(pa.array(inbox), next_span)
            for receiver, inbox in inboxes.items()
        }

    repeat_flags_by_key = {}
    for owner, (_, messages) in outboxes.items():
        keys, repeat_flags, _ = count_min.unpack(messages)
        assert (count_min.owners(keys) == owner).all()
        repeat_flags_by_key.update(zip(keys.tolist(), repeat_flags.tolist()))
    assert repeat_flags_by_key == {
        key: count > 1 for key, count in Counter(chunks.ravel().tolist()).items()
    }


def test_packing_round_trips_counters_of_petabyte_scale_sketch():
    count_min = CountMinSketch(depth=2, width=2**50, slice_size=2**23)
    counter_indices = np.array([0, 1, 2**32, 2**32, 2**45 + 1, 2**51 - 1])
    keys, repeat_flags, sizes = count_min.unpack(
        count_min.deal(counter_indices, span=2**22)[1]
    )
    assert keys.tolist() == [0, 1, 2**32, 2**45 + 1, 2**51 - 1]
    assert repeat_flags.tolist() == [False, False, True, False, False]
    assert sizes.tolist() == [3, 1, 1]
