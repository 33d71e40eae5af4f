"""Build a sharded vocabulary of any size and encode corpora as blocks of word ids.

A block is one row holding a few megabytes of whole documents, with ``tokens`` dictionary-encoded against
the block's distinct ``words``. Only these dictionaries are shuffled to the vocabulary shards, as one packed
message per block and shard, so frequent words do not cause skew. Words are identified
by a 63-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from shelfcast.llm.support.array_files import map_arrays, write_arrays
from shelfcast.llm.support.arrays import list_array, pack, unpack
from shelfcast.llm.support.corpus import count_partitions, texts
from shelfcast.llm.support.messages import Columns, Shards, sum_counts, receive, send
from shelfcast.llm.support.text import split_words, iter_text_blocks
from shelfcast.storage.workspace import stored

_END_HASH = 0
_BLOCK_SCHEMA = "doc_id array<bigint>, learn array<boolean>, length array<bigint>, tokens binary, words binary"


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Split texts on ASCII whitespace, lowercase ASCII letters and append an end token to each text.

    ``words`` holds the sorted hashes and their counts in the documents selected by ``is_training``. The
    ``block`` ids are nondeterministic until the result is materialized.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_tokenize_block, iter_text_blocks(batches, block_bytes))

    flagged_docs = texts(docs, coalesce(is_training, lit(False)).alias("learn"))
    return flagged_docs.mapInArrow(
        tokenize_partition, f"{_BLOCK_SCHEMA}, n_words bigint"
    ).withColumn("block", monotonically_increasing_id())


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and ids in files sharded by hash range. Frequent words get small ids; unknown words map to 0."""

    folder: str
    n_shards: int
    fan_out: int
    n_tokens: int = 0
    n_words: int = 0

    @classmethod
    def build(
        cls,
        blocks: DataFrame,
        folder: str,
        entries_per_shard: int,
        fan_out: int,
        scratch: str,
    ) -> Vocabulary:
        """Count the training words in materialized ``build_token_blocks`` output and write them to ``folder``."""
        vocabulary = cls(
            folder,
            count_partitions(
                blocks.agg(F.sum("n_words")).first()[0], entries_per_shard
            ),
            fan_out,
        )

        def route_word_counts(block: dict) -> tuple[np.ndarray, Columns]:
            hashes, counts = unpack(block["words"])
            return vocabulary._addressed([hashes[counts > 0], counts[counts > 0]])

        messages = send(blocks.select("block", "words"), route_word_counts)
        shard_stats = vocabulary._shards.apply(
            messages, sum_counts, vocabulary._write, "n_tokens bigint, n_words bigint"
        )
        n_tokens, n_words = (
            stored(shard_stats, scratch)
            .agg(F.sum("n_tokens"), F.sum("n_words"))
            .first()
        )
        return replace(vocabulary, n_tokens=n_tokens, n_words=n_words)

    def encode(self, blocks: DataFrame, scratch: str) -> DataFrame:
        """Encode materialized ``build_token_blocks`` output, replacing ``words`` with sorted ids and their counts."""

        def encode_block(block: pa.Table, results: Columns) -> pa.Table:
            ids, first_indices, inverse_indices = np.unique(
                results[0], return_index=True, return_inverse=True
            )
            tokens = inverse_indices.take(unpack(block["tokens"][0].as_py())[0])
            block = block.drop_columns("tokens").append_column(
                "tokens", [[pack(tokens)]]
            )
            return block.append_column(
                "words", [[pack(ids, results[1][first_indices])]]
            )

        requests = send(
            blocks.select("block", "words"),
            lambda block: self._addressed(unpack(block["words"])[:1]),
        )
        replies = self._shards.answer(requests, self._look_up, scratch)
        blocks_without_words = blocks.select(
            "block", "doc_id", "learn", "length", "tokens"
        )
        return receive(
            blocks_without_words,
            replies,
            encode_block,
            f"block bigint, {_BLOCK_SCHEMA}",
        )

    @property
    def _shards(self) -> Shards:
        return Shards(
            self.n_shards,
            lambda entries: (entries[0] >> 32) * self.n_shards >> 31,
            self.fan_out,
        )

    def _addressed(self, entries: Columns) -> tuple[np.ndarray, Columns]:
        return self._shards.addresses(entries), entries

    def _write(self, shard_id: int, entries: Columns) -> pa.Table:
        hashes, counts = sum_counts(entries or np.zeros((2, 0), np.int64))
        ids = np.zeros_like(hashes)
        ids[np.argsort(-counts, kind="stable")] = (
            1 + shard_id + self.n_shards * np.arange(len(hashes))
        )
        write_arrays(
            self._path(shard_id),
            {"hashes": hashes, "ids": _downcast(ids), "counts": _downcast(counts)},
        )
        return pa.table({"n_tokens": [counts.sum()], "n_words": [len(hashes)]})

    def _look_up(self, shard_id: int, entries: Columns) -> Columns:
        arrays = map_arrays(self._path(shard_id))
        if not len(arrays["hashes"]):
            return [np.zeros_like(entries[0])] * 2
        indices = arrays["hashes"][:-1].searchsorted(entries[0])
        is_known = arrays["hashes"].take(indices) == entries[0]
        return [arrays[name].take(indices) * is_known for name in ("ids", "counts")]

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/words-{shard_id:06d}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
    words, n_words = split_words(pc.ascii_lower(block["text"]))
    words = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes, inverse_indices = np.unique(
        np.append((hashes >> 1).view(np.int64), _END_HASH), return_inverse=True
    )
    tokens = inverse_indices[
        np.insert(words.indices.to_numpy(), np.cumsum(n_words), len(words.dictionary))
    ]
    is_training = np.repeat(block["learn"].to_numpy(zero_copy_only=False), n_words + 1)
    doc_columns = {
        "doc_id": block["doc_id"],
        "learn": block["learn"],
        "length": n_words + 1,
    }
    return pa.record_batch(
        {name: list_array(values, [len(block)]) for name, values in doc_columns.items()}
        | {
            "tokens": [pack(tokens)],
            "words": [
                pack(hashes, np.bincount(tokens[is_training], minlength=len(hashes)))
            ],
            "n_words": [len(hashes)],
        }
    )
