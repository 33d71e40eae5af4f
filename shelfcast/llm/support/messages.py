"""Join corpus blocks with index shards by exchanging packed messages.

With one row per word or n-gram, Spark's per-row overhead would far exceed the actual computation. Instead, all of a
block's entries for one destination are shuffled as one ``(shard, block, payload)`` row of compressed integer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from shelfcast.llm.support.arrays import (
    list_array,
    offsets,
    pack,
    run_starts,
    iter_runs,
    sort_order,
    unpack,
)
from shelfcast.storage.workspace import stored

MESSAGE_SCHEMA = "shard int, block bigint, payload binary"
FAN_OUT = 256

_BUNDLE_SCHEMA = "shard int, senders array<bigint>, payloads array<binary>"
_BUNDLE_BYTES = 1 << 22

Columns = Sequence[np.ndarray]
Combiner = Callable[[Columns], Columns]


@dataclass(frozen=True)
class Shards:
    """The shard layout of an index, with the partition function that maps each entry to its shard.

    A block sends at most ``fan_out`` messages regardless of the shard count, which keeps messages large. With more
    shards than that, each message is addressed to a shard range, where it is bundled with others and repartitioned.
    """

    n_shards: int
    shard_of: Callable[[Columns], np.ndarray]
    fan_out: int = FAN_OUT

    def addresses(self, entries: Columns) -> np.ndarray:
        """Return the first-hop address (a shard or shard range) of each entry."""
        return self.shard_of(entries) // self._range_widths()[0]

    def apply(
        self,
        messages: DataFrame,
        combine: Combiner,
        shard_fn: Callable[[int, Columns], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``shard_fn`` with each shard's id and all its entries. An empty shard gets an empty column list.

        ``combine`` pre-aggregates bundles at intermediate hops, so an entry sent by every block does not cause skew.
        """

        def process_shard(shard_messages: pa.Table) -> pa.Table:
            return shard_fn(
                shard_messages["shard"][0].as_py(),
                _unpack_entries(shard_messages["payload"].drop_null().to_pylist())[0],
            )

        for width in self._range_widths()[1:]:
            messages = send(
                _bundle_messages(messages), partial(self._forward, width, combine)
            )
        all_shards = messages.sparkSession.range(
            self.n_shards, numPartitions=1
        ).selectExpr("int(id) AS shard")
        messages = messages.unionByName(all_shards, allowMissingColumns=True)
        return (
            messages.repartitionById(self.n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )

    def answer(
        self,
        requests: DataFrame,
        lookup_fn: Callable[[int, Columns], Columns],
        folder: str,
    ) -> DataFrame:
        """Look up each entry in its shard with ``lookup_fn``. Intermediate tables are written to ``folder``.

        Any task can open any shard, so requests to a hot shard are split across tasks.
        """

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle in iter_rows(_iter_bundles(batches)):
                entries, sizes = _unpack_entries(bundle["payloads"])
                yield _pack_replies(bundle, sizes, lookup_fn(bundle["shard"], entries))

        hops = []
        for width in self._range_widths()[1:]:
            hops.append((width, stored(_bundle_messages(requests), folder)))
            requests = send(hops[-1][1], partial(self._forward, width, list))
        replies = _partition_by_shard(requests).mapInArrow(
            process_requests, MESSAGE_SCHEMA
        )
        for width, bundles in reversed(hops):
            replies = receive(
                bundles, replies, partial(self._hand_back, width), MESSAGE_SCHEMA
            )
        return replies

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.n_shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _forward(
        self, width: int, combine: Combiner, bundle: dict
    ) -> tuple[np.ndarray, Columns]:
        entries = combine(_unpack_entries(bundle["payloads"])[0])
        return sort_by_address(self.shard_of(entries) // width, entries)

    def _hand_back(
        self, width: int, bundle_row: pa.Table, results: Columns
    ) -> pa.Table:
        (bundle,) = bundle_row.to_pylist()
        entries, sizes = _unpack_entries(bundle["payloads"])
        request_order = sort_order(sort_order(self.shard_of(entries) // width))
        return pa.table(
            _pack_replies(
                bundle, sizes, [column.take(request_order) for column in results]
            )
        )


def sum_counts(entries: Columns) -> Columns:
    """Group entries by all columns except the last, and sum the counts in the last column."""
    order = sort_order(*entries[:-1])
    *keys, counts = (column.take(order) for column in entries)
    group_starts = np.flatnonzero(run_starts(*keys))
    return [
        *[key.take(group_starts) for key in keys],
        np.add.reduceat(counts, group_starts),
    ]


def deduplicate_entries(entries: Columns) -> Columns:
    """Drop duplicate entries."""
    return sum_counts([*entries, np.zeros_like(entries[0])])[:-1]


def sort_by_address(
    addresses: np.ndarray, entries: Columns
) -> tuple[np.ndarray, Columns]:
    """Sort entries by their addresses."""
    order = sort_order(addresses)
    return addresses.take(order), [column.take(order) for column in entries]


def build_message_batch(
    block_id: int, addresses: np.ndarray, entries: Columns
) -> pa.RecordBatch:
    """Pack a block's entries into one message per address. The entries must be sorted by address."""
    slices = list(iter_runs(addresses))
    return _pack_messages(
        [int(addresses[rows.start]) for rows in slices],
        [block_id] * len(slices),
        entries,
        slices,
    )


def send(
    blocks: DataFrame, route_fn: Callable[[dict], tuple[np.ndarray, Columns]]
) -> DataFrame:
    """Convert each row of ``blocks`` to messages. ``route_fn`` returns the row's sorted addresses and entries."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_message_batch(block["block"], *route_fn(block))
            for block in iter_rows(batches)
        )

    return blocks.mapInArrow(build_messages, MESSAGE_SCHEMA)


def receive(
    blocks: DataFrame,
    replies: DataFrame,
    block_fn: Callable[[pa.Table, Columns], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``block_fn`` with each block's row and the results for its entries, in request order."""

    def process_replies(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return block_fn(
            block,
            _unpack_entries(block_replies.sort_by("shard")["payload"].to_pylist())[0],
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_replies, schema)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert large rows to Python dicts one at a time."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _unpack_entries(payloads: Iterable[bytes]) -> tuple[list[np.ndarray], list[int]]:
    """Unpack payloads and return the concatenated columns and the entry count of each payload."""
    unpacked = [unpack(payload) for payload in payloads]
    return [np.concatenate(chunks) for chunks in zip(*unpacked)], [
        len(columns[0]) for columns in unpacked
    ]


def _pack_messages(
    shard_ids: list[int],
    block_ids: list[int],
    entries: Columns,
    slices: Iterable[slice],
) -> pa.RecordBatch:
    payloads = [pack(*[column[rows] for column in entries]) for rows in slices]
    schema = pa.schema(
        {"shard": pa.int32(), "block": pa.int64(), "payload": pa.binary()}
    )
    return pa.record_batch([shard_ids, block_ids, payloads], schema=schema)


def _pack_replies(bundle: dict, sizes: list[int], results: Columns) -> pa.RecordBatch:
    bounds = offsets(sizes)
    return _pack_messages(
        [bundle["shard"]] * len(sizes),
        bundle["senders"],
        results,
        map(slice, bounds, bounds[1:]),
    )


def _partition_by_shard(messages: DataFrame) -> DataFrame:
    return messages.hint("rebalance", "shard").sortWithinPartitions("shard")


def _bundle_messages(messages: DataFrame) -> DataFrame:
    return (
        _partition_by_shard(messages)
        .mapInArrow(_iter_bundles, _BUNDLE_SCHEMA)
        .withColumn("block", monotonically_increasing_id())
    )


def _iter_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group messages with the same address into single-row bundles of up to a few megabytes."""
    for batch in batches:
        chunk_ids = (
            offsets(pc.binary_length(batch["payload"]).to_numpy())[:-1] // _BUNDLE_BYTES
        )
        for rows in iter_runs(batch["shard"].to_numpy(), chunk_ids):
            messages = batch[rows]
            senders, payloads = (
                list_array(messages[name], [len(messages)])
                for name in ("block", "payload")
            )
            yield pa.record_batch(
                {
                    "shard": messages["shard"][:1],
                    "senders": senders,
                    "payloads": payloads,
                }
            )
