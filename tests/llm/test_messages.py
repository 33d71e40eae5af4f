"""Test that entries are routed to their shards, and replies back to their blocks, over any number of hops."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.support.arrays import pack, sort_order, unpack
from shelfcast.llm.support.messages import (
    Shards,
    sum_counts,
    sort_by_address,
    receive,
    send,
)
from shelfcast.llm.support.text import code_points, substring_hashes

NUMBERS = st.integers(0, 3) | st.integers(0, 2**30) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS), min_size=1, max_size=3), st.booleans())
def test_pack_unpack_round_trip(lists, presort):
    lists = [sorted(values) if presort else values for values in lists]
    assert [
        values.tolist()
        for values in unpack(pack(*[np.array(values, np.int64) for values in lists]))
    ] == lists


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_sort_order_is_stable(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert sort_order(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_substring_hash_is_independent_of_surrounding_text():
    standalone = substring_hashes(code_points("abc"), np.array([0]), np.array([3]))
    embedded = substring_hashes(
        code_points("xxabcabd"), np.array([2, 5]), np.array([5, 8])
    )
    assert standalone[0] == embedded[0] != embedded[1]


@pytest.mark.parametrize("fan_out", [3, 256])
def test_routes_entries_to_shards_and_replies_to_blocks(spark, tmp_path, fan_out):
    shards = Shards(20, lambda entries: entries[0] % 19, fan_out)

    def build_entries(block):
        entries = [
            np.arange(block["block"], 200),
            np.ones(200 - block["block"], np.int64),
        ]
        return sort_by_address(shards.addresses(entries), entries)

    def sum_shard_counts(shard, entries):
        return pa.table(
            {"shard": [shard], "n": [int(entries[1].sum()) if entries else 0]}
        )

    def check_replies(block, replies):
        keys = build_entries(block.to_pylist()[0])[1][0]
        return pa.table(
            {"is_right": [np.array_equal(replies[0], 100 * keys + keys % 19)]}
        )

    blocks_df = spark.range(6, numPartitions=2).selectExpr("id AS block")
    messages_df = send(blocks_df, build_entries)
    assert messages_df.count() <= 6 * fan_out
    expected = np.bincount(
        np.concatenate([np.arange(block, 200) for block in range(6)]) % 19, minlength=20
    )
    assert dict(
        shards.apply(
            messages_df, sum_counts, sum_shard_counts, "shard bigint, n bigint"
        ).collect()
    ) == dict(enumerate(expected))
    replies_df = shards.answer(
        messages_df, lambda shard, entries: [100 * entries[0] + shard], str(tmp_path)
    )
    assert (
        receive(blocks_df, replies_df, check_replies, "is_right boolean").collect()
        == [(True,)] * 6
    )
