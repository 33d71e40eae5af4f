"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Similar vectors have the same nearest pivots, in roughly the same order. Each vector is therefore added to the
posting lists of its nearest pivots, along with the pivot's rank. A query reads the posting lists of its own
nearest pivots, ranks the candidates by Spearman's footrule, and reranks only the top ones by exact distance.

Vectors are hash-partitioned by id into segments, each with its own inverted index. This avoids skew from hot
pivots or duplicate vectors, and splits a search into one small task per (segment, query block) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    size,
    try_divide,
    xxhash64,
)

from shelfcast.llm.support.array_files import map_arrays, write_arrays
from shelfcast.llm.support.arrays import offsets, concat_ranges, sort_order
from shelfcast.llm.support.corpus import deduplicate_by_id, count_partitions
from shelfcast.llm.support.model_files import read_model, write_model
from shelfcast.operators.partitioning import series_task_count
from shelfcast.storage.workspace import (
    unique_folder_path,
    list_folder,
    qualified_path,
    scratch_folder,
    stored,
)

_VECTORS_PER_STEP = 1_024
_PIVOTS_FILE = "pivots.arrow"


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a permutation index.

    The pivots are distinct vectors from a sample of at most ``2 * n_pivots`` rows. Every row is indexed
    by its ``prefix`` nearest pivots.
    """

    n_pivots: int = 2_048
    prefix: int = 128
    vectors_per_segment: int = 16_384
    queries_per_block: int = 256


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index made up of in-memory pivots and a folder of segment files."""

    settings: IndexSettings
    pivots: np.ndarray
    folder: str
    n_segments: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: IndexSettings = IndexSettings(),
        folder: str | None = None,
    ) -> PermutationIndex:
        """Index ``vectors(vec_id, embedding)`` into an empty or new ``folder``, by default under the shared folder.

        Rows with a null id are dropped, as are vectors that are null, zero, non-finite or not of the most
        common dimension. Rows are deduplicated by id, keeping the greatest vector.
        """
        spark = vectors.sparkSession
        folder = qualified_path(
            spark, folder or unique_folder_path(spark, "permutation-index")
        )
        if list_folder(spark, folder):
            raise FileExistsError(f"The folder {folder} is not empty.")
        valid_df = _clean_vectors(vectors)
        size_mode = (
            valid_df.groupBy(size("embedding").alias("n"))
            .count()
            .orderBy(desc("count"), "n")
            .first()
        )
        n_dimensions, n_vectors = size_mode or (1, 0)
        valid_df = valid_df.filter(size("embedding") == n_dimensions)
        sample = (
            valid_df.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(2 * settings.n_pivots)
            .toArrow()
        )
        sample = _to_embedding_matrix(sample, n_dimensions)
        pivots = sample[
            np.sort(np.unique(sample, axis=0, return_index=True)[1])[
                : settings.n_pivots
            ]
        ]
        index = cls(
            settings,
            pivots,
            folder,
            count_partitions(n_vectors, settings.vectors_per_segment),
        )
        index._write_parts(valid_df, index.n_segments, folder, index._postings)
        # Write the pivots file last so that an incomplete index cannot be loaded.
        metadata = {"settings": asdict(settings), "n_segments": index.n_segments}
        write_model(spark, f"{folder}/{_PIVOTS_FILE}", metadata, pivots=pivots)
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PermutationIndex:
        """Load an existing index from ``folder``."""
        metadata, arrays = read_model(spark, f"{folder}/{_PIVOTS_FILE}")
        settings = IndexSettings(**metadata["settings"])
        return cls(
            settings,
            arrays["pivots"],
            qualified_path(spark, folder),
            metadata["n_segments"],
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_share: float = 0.08,
        min_rerank: int = 384,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each row of ``queries(vec_id, embedding)``.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance in double
        precision. The query's own id is excluded, and ties go to the smaller id. Queries are filtered and
        deduplicated like indexed rows. In each segment, the ``rerank_share`` of vectors with the lowest footrule
        distance (at least ``min_rerank``) is reranked by exact distance; a share of 1 is a brute-force search.
        """
        spark = queries.sparkSession
        valid_df = _clean_vectors(queries).filter(
            size("embedding") == self.pivots.shape[1]
        )
        n_blocks = count_partitions(valid_df.count(), self.settings.queries_per_block)
        n_pairs = self.n_segments * n_blocks
        folder = self.folder
        with scratch_folder(spark, "queries") as scratch:
            scratch = qualified_path(spark, scratch)
            self._write_parts(
                valid_df,
                n_blocks,
                scratch,
                lambda _, pivot_ids: {"nearest": pivot_ids.ravel()},
            )

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for pair_id in (
                    pair_id for batch in batches for pair_id in batch["id"].to_pylist()
                ):
                    segment = map_arrays(_part_path(folder, pair_id // n_blocks))
                    n_rerank = max(
                        min_rerank, k + 1, round(rerank_share * len(segment["ids"]))
                    )
                    yield _search_segment(
                        segment,
                        map_arrays(_part_path(scratch, pair_id % n_blocks)),
                        k,
                        n_rerank,
                    )

            pairs = spark.range(
                n_pairs, numPartitions=min(n_pairs, series_task_count(spark))
            )
            matches = pairs.mapInArrow(
                search_partition, "query_id bigint, vec_id bigint, score double"
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            )
            return stored(
                matches.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(col("rank") <= k)
            )

    def recall(self, queries: DataFrame, k: int = 10, **search_options: float) -> float:
        """Return the recall@k of ``search`` against a brute-force search, or 1 if there are no true neighbours."""
        approx = self.search(queries, k, **search_options).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        exact = self.search(queries, k, rerank_share=1.0).join(
            approx, ["query_id", "vec_id"], "left"
        )
        return exact.agg(
            coalesce(try_divide(count("hit"), count("*")), lit(1.0))
        ).first()[0]

    def _postings(
        self, matrix: np.ndarray, pivot_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build a segment's posting lists and count the duplicates that precede each vector."""
        rows, ranks = np.divmod(
            sort_order(pivot_ids.ravel()), max(pivot_ids.shape[1], 1)
        )
        _, group_ids, group_sizes = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        return {
            "bounds": offsets(
                np.bincount(pivot_ids.ravel(), minlength=len(self.pivots))
            ),
            "rows": rows.astype(np.min_scalar_type(len(pivot_ids))),
            "ranks": ranks.astype(np.min_scalar_type(self.settings.prefix)),
            "copies_before": concat_ranges(0, group_sizes)[
                sort_order(sort_order(group_ids.ravel()))
            ],
        }

    def _write_parts(
        self,
        vectors: DataFrame,
        n_parts: int,
        folder: str,
        build_arrays: Callable[[np.ndarray, np.ndarray], dict],
    ) -> None:
        """Hash-partition vectors by id and write one file per partition, sorted by id.

        ``build_arrays`` takes a partition's vectors and their nearest pivots and returns extra arrays to store.
        """
        spark = vectors.sparkSession

        def write_partition(partition: pa.Table) -> pa.Table:
            rows = partition.filter(partition["vec_id"].is_valid()).sort_by("vec_id")
            matrix = _to_embedding_matrix(rows, self.pivots.shape[1])
            arrays = {"ids": rows["vec_id"].to_numpy(), "vectors": matrix.ravel()}
            arrays |= build_arrays(matrix, self._nearest_pivots(matrix))
            write_arrays(_part_path(folder, partition["part"][0].as_py()), arrays)
            return pa.table({"n_rows": [len(rows)]})

        all_parts = spark.range(n_parts, numPartitions=1).selectExpr("int(id) AS part")
        partitioned = vectors.withColumn(
            "part", pmod(xxhash64("vec_id"), n_parts).cast("int")
        )
        partitioned = partitioned.unionByName(
            all_parts, allowMissingColumns=True
        ).repartitionById(n_parts, "part")
        partitioned.groupBy("part").applyInArrow(write_partition, "n_rows bigint").agg(
            F.sum("n_rows")
        ).collect()

    def _nearest_pivots(self, matrix: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, sorted by distance."""
        pivots = self.pivots.astype(float)
        pivot_ids = np.zeros(
            (len(matrix), min(self.settings.prefix, len(pivots))), np.int32
        )
        for start in range(0, len(matrix) if len(pivots) else 0, _VECTORS_PER_STEP):
            batch_slice = slice(start, start + _VECTORS_PER_STEP)
            distance_scores = (pivots * pivots).sum(axis=1) - 2 * matrix[
                batch_slice
            ].astype(float) @ pivots.T
            top_ids = np.argpartition(distance_scores, pivot_ids.shape[1] - 1, axis=1)[
                :, : pivot_ids.shape[1]
            ]
            order = np.take_along_axis(distance_scores, top_ids, axis=1).argsort(axis=1)
            pivot_ids[batch_slice] = np.take_along_axis(top_ids, order, axis=1)
        return pivot_ids


def footrule_distances(
    segment: dict[str, np.ndarray], pivot_ids: np.ndarray
) -> np.ndarray:
    """Return the footrule distance from a ranked pivot list to every vector in a segment.

    A pivot missing from a list is ranked one past its end. All disjoint lists are then the same
    distance apart, so only the postings of the query's own pivots have to be read.
    """
    prefix = len(pivot_ids)
    sizes = np.diff(segment["bounds"])[pivot_ids]
    postings = concat_ranges(segment["bounds"][pivot_ids], sizes)
    weights = prefix - np.maximum(
        segment["ranks"][postings], np.repeat(np.arange(prefix), sizes)
    )
    overlap_scores = np.bincount(
        segment["rows"][postings], weights, len(segment["ids"])
    ).astype(np.int64)
    return prefix * (prefix + 1) - 2 * overlap_scores


def _search_segment(
    segment: dict, block: dict, k: int, n_rerank: int
) -> pa.RecordBatch:
    ids = segment["ids"]
    matches = {"query_id": [], "vec_id": [], "score": []}
    if len(ids) and len(block["ids"]):
        vectors = segment["vectors"].reshape(len(ids), -1)
        queries, pivot_lists = (
            block[name].reshape(len(block["ids"]), -1)
            for name in ("vectors", "nearest")
        )
        # Keep only the first k + 1 copies of a vector: later ones lose every tie and would displace other candidates.
        eligible_rows = np.flatnonzero(segment["copies_before"] <= k)
        for query_id, query, pivot_ids in zip(
            block["ids"].tolist(), queries, pivot_lists
        ):
            sort_keys = (
                footrule_distances(segment, pivot_ids)[eligible_rows] * len(ids)
                + eligible_rows
            )
            rows = np.sort(
                np.partition(sort_keys, min(n_rerank, len(sort_keys)) - 1)[:n_rerank]
                % len(ids)
            )
            rows = rows[ids[rows] != query_id]
            distances = np.sqrt(
                np.square(vectors[rows].astype(float) - query.astype(float)).sum(axis=1)
            )
            top_k = np.argsort(distances, kind="stable")[:k]
            matches["query_id"] += [query_id] * len(top_k)
            matches["vec_id"] += ids[rows[top_k]].tolist()
            matches["score"] += distances[top_k].tolist()
    return pa.record_batch(
        matches,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    has_no_nulls = array_contains("embedding", float("inf")).isNotNull()
    is_finite = (max_value < float("inf")) & (min_value > float("-inf"))
    valid_df = vectors.filter(
        has_no_nulls & is_finite & ((max_value != 0) | (min_value != 0))
    )
    return deduplicate_by_id(
        valid_df.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding"),
        "vec_id",
    )


def _to_embedding_matrix(rows: pa.Table, n_dimensions: int) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), n_dimensions)
    )


def _part_path(folder: str, partition_id: int) -> str:
    return f"{folder}/vectors-{partition_id:06d}.arrow"
