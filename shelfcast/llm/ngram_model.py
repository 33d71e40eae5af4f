"""An n-gram language model over a whole corpus, stored as memory-mapped Elias-Fano tries.

No n-gram is pruned. The model is sharded by the first two words of an n-gram, and no machine ever
holds more than a shard: scoring sends each block's distinct n-grams to the shards and gets one byte per
probability back.

The model uses two-stage smoothing (Zhai and Lafferty, 2002). A context ``h`` with count ``c(h)`` has the
weight ``w = max_weight * c(h) / (c(h) + prior)``, and

    P(word | h) = w * c(h, word) / c(h) + (1 - w) * P(word | h without its first word)

down to the unigram probability ``(c(word) + 0.5) / (N + 0.5 * (V + 1))`` for N tokens and vocabulary size V,
which reserves probability mass for unknown words. The context of a document's first word is the end token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelfcast.llm.elias_fano import Trie, build_trie_levels
from shelfcast.llm.support.array_files import map_arrays, write_arrays
from shelfcast.llm.support.arrays import (
    offsets,
    concat_ranges,
    run_starts,
    hash_rows,
    sort_order,
    unpack,
)
from shelfcast.llm.support.corpus import count_partitions
from shelfcast.llm.support.messages import (
    FAN_OUT,
    Columns,
    Shards,
    sum_counts,
    iter_rows,
    receive,
    send,
)
from shelfcast.llm.vocabulary import Vocabulary, build_token_blocks
from shelfcast.storage.workspace import (
    unique_folder_path,
    path_exists,
    qualified_path,
    scratch_folder,
    stored,
)

# Maximum number of frequent word pairs that are split across several shards to reduce skew.
_MAX_SPLIT_PAIRS = 1_000
_PATHS_PER_LOOKUP = 1 << 14


@dataclass(frozen=True)
class NgramSettings:
    """Model order and smoothing parameters. The remaining fields limit the work per task and do not affect scores."""

    order: int = 3
    max_weight: float = 0.5
    prior: float = 20.0
    tokens_per_shard: int = 1_000_000
    block_bytes: int = 1 << 22
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if (
            min(self.order, self.fan_out) < 2
            or not 0 < self.max_weight < 1
            or self.prior <= 0
        ):
            raise ValueError(
                "order and fan_out must be at least 2, max_weight between 0 and 1, and prior above 0"
            )


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. ``split_pairs`` holds the hashes and counts of the word pairs that span several shards."""

    settings: NgramSettings
    vocabulary: Vocabulary
    split_pairs: tuple[tuple[int, int], ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        settings: NgramSettings = NgramSettings(),
    ) -> NgramModel:
        """Train on all documents, without deduplicating them, and save the model to a new ``folder``."""
        with scratch_folder(docs.sparkSession, "ngrams") as scratch:
            return _fit_model(docs, lit(True), folder, settings, scratch)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model saved in ``folder``."""
        metadata = json.loads(spark.read.text(f"{folder}/description").first()[0])
        vocabulary = Vocabulary(
            **metadata["vocabulary"] | {"folder": qualified_path(spark, folder)}
        )
        return cls(
            NgramSettings(**metadata["settings"]),
            vocabulary,
            tuple(map(tuple, metadata["split_pairs"])),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, including duplicates.

        Returns ``doc_id``, ``n_tokens`` (the words plus one end token), ``n_known`` (tokens seen in training),
        and the text's log10 probability under the unigram model (``base_score``) and the full model (``score``).
        """
        with scratch_folder(docs.sparkSession, "ngrams") as scratch:
            tokenized = stored(
                build_token_blocks(docs, lit(False), self.settings.block_bytes), scratch
            )
            return self._score(
                stored(self.vocabulary.encode(tokenized, scratch), scratch), scratch
            ).drop("learned")

    @property
    def quantisation_step(self) -> float:
        """The log10 step between the 255 quantised probabilities, which cover the full range of possible values."""
        return (
            math.log10(
                (self.vocabulary.n_tokens + 1 + self.settings.prior)
                / self.settings.max_weight
            )
            / 254
        )

    @property
    def n_shards(self) -> int:
        """The number of trie files."""
        return count_partitions(
            self.vocabulary.n_tokens, self.settings.tokens_per_shard
        )

    @property
    def _shards(self) -> Shards:
        return Shards(self.n_shards, self._shard_of, self.settings.fan_out)

    def _shard_of(self, paths: Columns) -> np.ndarray:
        """Assign shards by hashing the first two words. Frequent pairs are salted with the third to reduce skew."""
        hashes = hash_rows(paths[0], paths[1])
        if self.split_pairs and self.settings.order > 2:
            hashes += paths[2] % (
                1 + 4 * self._split_counts(hashes) // self.settings.tokens_per_shard
            )
        return hashes.astype(np.uint32) % np.uint32(self.n_shards)

    def _score(self, blocks: DataFrame, scratch: str) -> DataFrame:
        def get_distinct_ngrams(block: dict) -> tuple[np.ndarray, Columns]:
            ids = unpack(block["words"])[0]
            (addresses, *paths), _, _ = self._distinct_paths(
                unpack(block["tokens"])[0], ids
            )
            return addresses, [ids.take(words) for words in paths]

        requests = send(blocks.select("block", "tokens", "words"), get_distinct_ngrams)
        replies = stored(self._shards.answer(requests, self._look_up, scratch), scratch)
        schema = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
        return stored(receive(blocks, replies, self._sum_up, schema))

    def _distinct_paths(
        self, tokens: np.ndarray, ids: np.ndarray
    ) -> tuple[Columns, np.ndarray, np.ndarray]:
        """Return the shard addresses and words of the distinct n-grams, the token sort order, and the n-gram counts.

        A token's n-gram starts at the previous token and is padded with the end token.
        """
        tokens = tokens.astype(np.int32)
        paths = [np.roll(tokens, 1), tokens]
        while len(paths) < self.settings.order:
            paths.append(
                np.where(paths[-1] == tokens[-1:], paths[-1], np.roll(paths[-1], -1))
            )
        columns = [self._shards.addresses([ids.take(words) for words in paths]), *paths]
        order = sort_order(*columns)
        columns = [column.take(order) for column in columns]
        starts = np.flatnonzero(run_starts(*columns[1:]))
        return (
            [column.take(starts) for column in columns],
            order,
            np.diff(starts, append=len(order)),
        )

    def _counted_paths(self, block: dict) -> tuple[np.ndarray, Columns]:
        """Return a block's training n-grams, each with its first word's global count and its own count in the block."""
        ids, word_counts = unpack(block["words"])
        (addresses, *paths), _, counts = self._distinct_paths(
            _get_training_tokens(block), ids
        )
        return addresses, [
            *[ids.take(words) for words in paths],
            word_counts.take(paths[0]),
            counts,
        ]

    def _write_shard(self, shard: int, entries: list[np.ndarray]) -> pa.Table:
        columns = entries or [np.zeros(0, np.int64)] * (self.settings.order + 2)
        order = sort_order(*columns[:-2])
        for i, column in enumerate(columns):
            columns[i] = column.take(order)
        *paths, first_word_counts, path_counts = columns
        arrays, context_counts = {}, None
        for level, (sequences, rows, parents) in enumerate(build_trie_levels(paths)):
            counts = (
                np.add.reduceat(path_counts, rows) if level else first_word_counts[rows]
            )
            if level == 1 and self.split_pairs:
                counts = np.maximum(
                    counts,
                    self._split_counts(hash_rows(paths[0][rows], paths[1][rows])),
                )
            if level > 0:
                probs = (
                    self.settings.max_weight
                    * counts
                    / (context_counts[parents] + self.settings.prior)
                )
                arrays[f"probabilities_{level}"] = _quantize_codes(
                    1 - np.log10(probs) / self.quantisation_step
                )
            if 0 < level < len(paths) - 1:
                arrays[f"weights_{level}"] = _quantize_codes(
                    255 * counts / (counts + self.settings.prior)
                )
            arrays, context_counts = arrays | sequences, counts
        write_arrays(self._path(shard), arrays)
        return pa.table(
            {
                "n_ngrams": [len(context_counts)],
                "n_bytes": [sum(arr.nbytes for arr in arrays.values())],
            }
        )

    def _look_up(self, shard: int, paths: Columns) -> Columns:
        """Return the quantised probabilities along each trie path, followed by the context weights."""
        arrays = map_arrays(self._path(shard))
        depth = self.settings.order
        fields = [("probabilities", n) for n in range(1, depth)] + [
            ("weights", n) for n in range(1, depth - 1)
        ]
        trie = Trie(arrays, depth)
        codes = np.empty((len(fields), len(paths[0])), np.uint8)
        for rows in np.array_split(
            sort_order(*paths), count_partitions(len(paths[0]), _PATHS_PER_LOOKUP)
        ):
            nodes = trie.walk([words.take(rows) for words in paths])
            for field_codes, (name, level) in zip(codes, fields):
                field_codes[rows] = arrays[f"{name}_{level}"].take(nodes[level])
        return list(codes)

    def _sum_up(self, block: pa.Table, codes: Columns) -> pa.Table:
        """Interpolate token probabilities from the shortest context up and sum the log probabilities per document."""
        settings, (tokens,) = self.settings, unpack(block["tokens"][0].as_py())
        ids, word_counts = unpack(block["words"][0].as_py())
        doc_id, is_training, lengths = (
            block[name][0].values for name in ("doc_id", "learn", "length")
        )
        doc_starts = offsets(lengths.to_numpy())[:-1]
        positions = concat_ranges(0, lengths.to_numpy())
        _, order, path_counts = self._distinct_paths(tokens, ids)
        path_idx = np.empty_like(order)
        path_idx[order] = np.repeat(np.arange(len(path_counts)), path_counts)

        codebook = np.append(0, 10 ** (-self.quantisation_step * np.arange(255)))
        unigram_probs = (word_counts + 0.5) / (
            self.vocabulary.n_tokens + 0.5 * (self.vocabulary.n_words + 1)
        )
        word_weights = (
            settings.max_weight * word_counts / (word_counts + settings.prior)
        )
        probs = (
            codebook[codes[0][path_idx]]
            + (1 - word_weights)[np.roll(tokens, 1)] * unigram_probs[tokens]
        )
        for lag in range(1, settings.order - 1):
            lagged_idx = np.roll(path_idx, lag)
            has_context = positions >= lag
            weight = (
                settings.max_weight / 255 * codes[settings.order - 2 + lag][lagged_idx]
            )
            probs = np.where(
                has_context,
                codebook[codes[lag][lagged_idx]] + (1 - weight) * probs,
                probs,
            )
        per_token = {
            "n_known": np.sign(word_counts)[tokens],
            "base_score": np.log10(unigram_probs)[tokens],
            "score": np.log10(np.minimum(probs, 1)),
        }
        per_document = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        return pa.table(
            {"doc_id": doc_id, "learned": is_training, "n_tokens": lengths}
            | per_document
        )

    def _split_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Return the count of each pair that is split across shards, and 0 for the others."""
        hashes, counts = self._split_table
        indices = hashes[:-1].searchsorted(pairs)
        return counts[indices] * (hashes[indices] == pairs)

    @cached_property
    def _split_table(self) -> np.ndarray:
        return np.array(sorted(self.split_pairs), np.int64).T.copy()

    def _path(self, shard: int) -> str:
        return f"{self.vocabulary.folder}/trie-{shard:06d}.arrow"


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str | None = None,
    settings: NgramSettings = NgramSettings(),
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows where ``is_training`` is true and score all rows, tokenizing each text only once.

    The scores are those of ``NgramModel.score``, plus a ``learned`` column. With no training rows, every
    token maps to the single unknown word and all scores are 0.
    """
    with scratch_folder(docs.sparkSession, "ngrams") as scratch:
        model, blocks = _fit_model(docs, is_training, folder, settings, scratch)
        return model, model._score(blocks, scratch)


def _fit_model(
    docs: DataFrame,
    is_training: Column,
    folder: str | None,
    settings: NgramSettings,
    scratch: str,
) -> tuple[NgramModel, DataFrame]:
    """Write the vocabulary, the tries and finally the ``description`` metadata that marks the model as complete."""
    spark = docs.sparkSession
    folder = qualified_path(spark, folder or unique_folder_path(spark, "ngram-model"))
    if path_exists(spark, f"{folder}/description"):
        raise FileExistsError(f"There is a model in {folder} already.")
    with scratch_folder(spark, "words") as vocab_scratch:
        tokenized = stored(
            build_token_blocks(docs, is_training, settings.block_bytes), vocab_scratch
        )
        vocabulary = Vocabulary.build(
            tokenized,
            folder,
            settings.tokens_per_shard,
            settings.fan_out,
            vocab_scratch,
        )
        blocks = stored(vocabulary.encode(tokenized, vocab_scratch), scratch)
    model = NgramModel(settings, vocabulary)
    if model.n_shards > 1:
        model = replace(
            model, split_pairs=_find_frequent_pairs(blocks, settings.tokens_per_shard)
        )
    messages = send(blocks.drop("doc_id"), model._counted_paths)
    shard_stats = model._shards.apply(
        messages, sum_counts, model._write_shard, "n_ngrams bigint, n_bytes bigint"
    )
    size = (
        stored(shard_stats, scratch)
        .agg(*[F.sum(name).alias(name) for name in shard_stats.columns])
        .first()
        .asDict()
    )
    spark.range(1, numPartitions=1).select(
        lit(json.dumps(asdict(model) | size))
    ).write.text(f"{folder}/description")
    return model, blocks


def _find_frequent_pairs(
    blocks: DataFrame, min_count: int
) -> tuple[tuple[int, int], ...]:
    """Find word pairs frequent enough to fill a shard among the per-block heavy hitters, then count them exactly."""

    def count_pairs(
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        def count_per_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                words = unpack(block["words"])[0][_get_training_tokens(block)]
                pairs, counts = np.unique(
                    hash_rows(np.roll(words, 1), words), return_counts=True
                )
                yield pa.record_batch({"pair": pairs, "n": counts}).filter(
                    predicate(pairs, counts)
                )

        block_counts = blocks.drop("doc_id").mapInArrow(
            count_per_block, "pair bigint, n bigint"
        )
        return block_counts.groupBy("pair").agg(F.sum("n").alias("n"))

    candidates = count_pairs(
        lambda _, counts: counts * _MAX_SPLIT_PAIRS >= counts.sum()
    ).filter(col("n") > min_count)
    hot_keys = [
        row["pair"]
        for row in candidates.orderBy(desc("n"), "pair")
        .limit(_MAX_SPLIT_PAIRS)
        .collect()
    ]
    return (
        tuple(
            sorted(
                map(
                    tuple,
                    count_pairs(lambda pairs, _: np.isin(pairs, hot_keys)).collect(),
                )
            )
        )
        if hot_keys
        else ()
    )


def _get_training_tokens(block: dict) -> np.ndarray:
    return unpack(block["tokens"])[0][np.repeat(block["learn"], block["length"])]


def _quantize_codes(codes: np.ndarray) -> np.ndarray:
    """Round the codes of a trie level to uint8, prepending a 0 for the missing-node sentinel."""
    return np.append(0, np.rint(codes)).astype(np.uint8)
