"""Tests for exchanging packed entries between blocks and shards."""

import numpy as np
import pyarrow as pa
import pytest

from motorlake.llm.exchange import BLOCK, SHARD, Exchange
from tests.support import collect_sorted_tuples


def generate_sparse_entries(senders, receivers):
    """Generate about one entry per sender-receiver pair, for 400 senders and 400 receivers."""
    endpoints = np.random.default_rng(0).integers(0, 400, (2, 160_000), np.int32)
    entries = pa.table(
        {
            BLOCK: endpoints[0],
            SHARD: endpoints[1],
            "value": np.arange(endpoints.shape[1]),
        }
    )
    return entries.sort_by([(senders, "ascending"), (receivers, "ascending")])


@pytest.mark.parametrize("fan", [1, 7, 1000])
@pytest.mark.parametrize("count", [0, 1, 2000])
def test_pack_unpack_round_trip(fan, count):
    entries = generate_sparse_entries(BLOCK, SHARD)[:count]
    exchange = Exchange(fan)
    assert exchange.unpack(exchange.pack(entries, SHARD), SHARD).equals(entries)


@pytest.mark.parametrize(("senders", "receivers"), [(BLOCK, SHARD), (SHARD, BLOCK)])
def test_two_hop_exchange_delivers_all_entries_in_fewer_rows_than_one_hop(
    spark, senders, receivers
):
    entries = generate_sparse_entries(senders, receivers)
    exchange = Exchange(20)
    sent = exchange.pack(entries, receivers)
    received = exchange.relay(spark.createDataFrame(sent), senders, receivers).toArrow()
    assert (
        exchange.unpack(received, senders)
        .sort_by("value")
        .equals(entries.sort_by("value"))
    )
    assert collect_sorted_tuples(received, receivers, senders) == [
        (receiver_id, group) for receiver_id in range(400) for group in range(20)
    ]
    assert len(sent) + len(received) < len(Exchange().pack(entries, receivers)) / 6
