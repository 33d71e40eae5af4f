"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.permutation_index import (
    IndexSettings,
    PermutationIndex,
    footrule_distances,
)
from shelfcast.llm.queries import nearest_neighbours
from tests.llm.corpus import with_clashing_columns


def make_vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def exact_nearest_neighbours(matrix, query_index, k=10):
    distances = np.linalg.norm(matrix.astype(float) - matrix[query_index], axis=1)
    return [
        (int(row), distances[row])
        for row in np.argsort(distances, kind="stable")
        if row != query_index
    ][:k]


def test_footrule_ranks_missing_pivots_at_prefix_length():
    # The vectors have the pivot lists (0, 1), (1, 0), (2, 3) and (0, 2).
    postings = {
        "bounds": [0, 3, 5, 7, 8],
        "rows": [0, 1, 3, 0, 1, 2, 3, 2],
        "ranks": [0, 1, 0, 1, 0, 0, 1, 1],
    }
    segment = {name: np.array(values) for name, values in postings.items()} | {
        "ids": np.arange(4)
    }
    assert footrule_distances(segment, np.array([0, 1])).tolist() == [0, 2, 6, 2]


def test_recall_on_unclustered_vectors_across_segments(spark):
    matrix = np.random.default_rng(0).normal(size=(20_000, 64)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = make_vectors(spark, enumerate(matrix))
    index = PermutationIndex.build(
        vectors_df, IndexSettings(vectors_per_segment=8000, queries_per_block=40)
    )
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    retrieved = {
        (row["query_id"], row["vec_id"]) for row in index.search(queries_df).collect()
    }
    ground_truth = {
        (query, row)
        for query in range(0, 20_000, 200)
        for row, _ in exact_nearest_neighbours(matrix, query)
    }
    assert (
        len(retrieved) == len(ground_truth)
        and len(retrieved & ground_truth) / len(ground_truth) >= 0.9
    )
    assert index.recall(queries_df) == pytest.approx(
        len(retrieved & ground_truth) / len(ground_truth)
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = make_vectors(
        spark,
        [
            (vec_id, [1.0, 2.0] if vec_id % 3 else [vec_id, 1.0])
            for vec_id in range(900)
        ],
    )
    index = PermutationIndex.build(vectors_df, IndexSettings(vectors_per_segment=300))
    neighbours = (
        index.search(vectors_df.filter("vec_id = 2"), k=4, min_rerank=1)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, neighbours)) == [
        (2, 1, 1, 0),
        (2, 2, 4, 0),
        (2, 3, 5, 0),
        (2, 4, 7, 0),
    ]


def test_saved_index_round_trips_and_is_not_overwritten(spark, tmp_path):
    vectors_df = make_vectors(spark, [(vec_id, [vec_id, 1.0]) for vec_id in range(50)])
    index_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        PermutationIndex.load(spark, index_dir)
    PermutationIndex.build(
        vectors_df,
        IndexSettings(n_pivots=8, prefix=4, vectors_per_segment=20),
        index_dir,
    )
    with pytest.raises(FileExistsError):
        PermutationIndex.build(vectors_df, folder=index_dir)
    neighbours_df = PermutationIndex.load(spark, index_dir).search(
        vectors_df.filter("vec_id = 7"), k=2
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (7, 1, 6, 1.0),
        (7, 2, 8, 1.0),
    ]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = make_vectors(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = PermutationIndex.build(
        vectors_df, IndexSettings(vectors_per_segment=1, queries_per_block=1)
    ).search(vectors_df)
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_handles_empty_index_and_empty_queries(spark):
    vectors_df = make_vectors(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors(spark, [])
    assert PermutationIndex.build(empty_df).search(vectors_df).collect() == []
    assert PermutationIndex.build(vectors_df).search(empty_df).collect() == []


def test_query_returns_exact_distances_in_rank_order(spark, sample_dir):
    table = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toArrow()
    )
    ids = table["vec_id"].to_pylist()
    matrix = np.array(table["embedding"].to_pylist())
    expected = [
        (ids[query], rank, ids[row], pytest.approx(distance, rel=1e-12))
        for query in range(len(ids))
        if ids[query] % 100 == 0
        for rank, (row, distance) in enumerate(
            exact_nearest_neighbours(matrix, query), 1
        )
    ]
    assert (
        sorted(map(tuple, nearest_neighbours(spark, sample_dir).collect())) == expected
    )
