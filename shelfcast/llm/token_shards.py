"""Store a tokenized corpus as grammar-compressed shard files that support random access.

A folder contains ``shards/<name>.arrow`` and a Parquet ``manifest``. Each shard stores the arrays of a
``PairGrammar``, its ``doc_ids`` and the documents' token offsets (``bounds``). The manifest records each
shard's global token offset (``start``). It is written last, and only the shards it lists are read,
so failed or retried tasks are safe.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.pair_grammar import PairGrammar
from shelfcast.llm.support.array_files import map_arrays, write_arrays
from shelfcast.llm.support.arrays import list_array, offsets
from shelfcast.llm.support.broadcasting import broadcast_object
from shelfcast.llm.support.corpus import texts
from shelfcast.llm.support.messages import iter_rows
from shelfcast.llm.support.text import iter_text_blocks
from shelfcast.llm.tokenizing import BlockTokenizer
from shelfcast.operators.partitioning import series_task_count
from shelfcast.operators.running import RunningAggregate, with_running_aggregates
from shelfcast.storage.workspace import (
    path_exists,
    qualified_path,
    scratch_folder,
    stored,
)

_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, number bigint, "
    "n_docs bigint, n_tokens bigint, n_rules bigint, n_bytes bigint"
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_text_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, write the token ids in ``doc_id`` order and return the manifest.

    An empty or null text is encoded as just ``eos_token_id``. Rows with the same ``doc_id``, such as copies in a
    data mix, are all written, ordered by text. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = qualified_path(spark, folder)
    require_no_existing_shards(spark, folder)
    tokenizer = broadcast_object(spark, BlockTokenizer(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for block_index, block in enumerate(
            iter_text_blocks(batches, shard_text_bytes)
        ):
            ids, lengths = tokenizer.value.encode(block["text"])
            grammar = PairGrammar.compress(
                np.insert(ids, np.cumsum(lengths), eos_token_id)
            )
            doc_ids = block["doc_id"].to_numpy()
            bounds = offsets(lengths + 1)
            file = f"shards/{uuid.uuid4().hex}.arrow"
            arrays = {"doc_ids": doc_ids, "bounds": bounds} | grammar._asdict()
            write_arrays(f"{folder}/{file}", arrays)
            location = {
                "file": file,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "number": block_index,
            }
            counts = {
                "n_docs": len(block),
                "n_tokens": bounds[-1],
                "n_rules": len(grammar.left),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    location
                    | counts
                    | {"n_bytes": sum(array.nbytes for array in arrays.values())}
                ]
            )

    sorted_docs = (
        texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    with scratch_folder(spark, "token-shards") as scratch:
        shards = stored(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), scratch
        )
        tokenizer.destroy()
        token_offset = RunningAggregate(F.sum, col("n_tokens"), include_current=False)
        manifest = with_running_aggregates(
            shards, [], ["first_doc_id", "number"], start=token_offset
        ).fillna({"start": 0})
        manifest.drop("number").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def require_no_existing_shards(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` already contains a completed corpus, so that long jobs can fail fast."""
    if path_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"There are token shards in {folder} already.")


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Decode a shard folder to ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    folder = qualified_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            shard = TokenShard(f"{folder}/{entry['file']}")
            ids = shard.tokens(0, shard.bounds[-1])
            lengths = np.diff(shard.bounds)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer((4 * shard.bounds).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                ids_column = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            else:
                ids_column = list_array(ids.view(np.int32), lengths)
            starts = entry["start"] + shard.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids_column,
                }
            )

    shards = (
        spark.read.parquet(f"{folder}/manifest")
        .select("file", "start")
        .repartition(series_task_count(spark) // 2)
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return shards.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


class TokenShard:
    """Random-access reader for one shard file, intended for training data loaders."""

    def __init__(self, path: str) -> None:
        arrays = map_arrays(path)
        self.doc_ids = arrays.pop("doc_ids")
        self.bounds = arrays.pop("bounds")
        self._grammar = PairGrammar(**arrays)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)``. The range may cross document boundaries."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"The shard has {self.bounds[-1]} ids, so none from {start} to {stop}."
            )
        return self._grammar.expand(start, stop)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in ``doc_ids``."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])
