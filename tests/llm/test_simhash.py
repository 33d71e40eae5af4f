"""Test SimHash fingerprints, near-duplicate pairs and groups against brute-force pairwise Hamming distances."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm.queries import group_near_duplicates
from shelfcast.llm.simhash import (
    VantageTree,
    find_close_pairs,
    compute_fingerprints,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from shelfcast.llm.support.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_id,
    make_documents,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text, width=3):
    words = ascii_words(text)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_simhash(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        "É é " * 9,
        generate_text(0, 20_000),
    ]
    rows = collect_by_id(
        compute_fingerprints(make_documents(spark, enumerate(texts)), width)
    )
    assert [rows[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))] == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [2, 5])
def test_every_close_pair_is_found_once_across_shards(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(200)] + [0] * 100
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(1200)
    ]
    points = list({rng.choice(centres) ^ mask for mask in flip_masks})
    table = pa.table(
        {
            "node": range(len(points)),
            "fingerprint": np.array(points, np.uint64).view(np.int64),
        }
    )
    close_pairs_df = find_close_pairs(
        spark.createDataFrame(table), max_distance, points_per_shard=40
    )
    all_pairs = (
        (a, b, (points[a] ^ points[b]).bit_count())
        for a, b in combinations(range(len(points)), 2)
    )
    assert sorted(map(tuple, close_pairs_df.collect())) == [
        pair for pair in all_pairs if pair[2] <= max_distance
    ]


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    _, leaves, _ = VantageTree(points, 10).leaves(points[:100], 2)
    assert len(leaves) / 100 < 0.05 * 2**10


def test_candidate_leaf_count_stays_small_in_deep_tree():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    _, leaves, _ = VantageTree(points, 15).leaves(points[:500], 2)
    assert len(leaves) / 500 < 70


@pytest.mark.parametrize("varying_bits", [14, 64])
def test_leaves_are_balanced_regardless_of_which_bits_vary(varying_bits):
    points = np.unique(
        np.random.default_rng(0).integers(0, 2**varying_bits, 10_000, np.uint64)
    )
    assert (
        np.bincount(VantageTree(points, 6).homes(points)).max() < 3 * len(points) / 2**6
    )


def test_leaf_lower_bound_never_exceeds_hamming_distance():
    points = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    tree = VantageTree(points, 8)
    lower_bounds = np.full((len(points), 2**8), 65)
    point_indices, leaves, packed_bounds = tree.leaves(points, 100)
    lower_bounds[point_indices, leaves] = (
        packed_bounds.view(np.uint8).reshape(-1, 8).sum(axis=1)
    )
    assert (
        lower_bounds[:, tree.homes(points)]
        <= np.bitwise_count(points[:, None] ^ points)
    ).all()


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, n) for n in range(200, 300)],
        *[(-1, n) for n in range(400, 450)],
    ]
    edges += [(700, 700), (801, 800), (800, 801)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(7),
        links_per_task=40,
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (8, generate_text(2, 50)),
        (9, None),
        (10, " "),
        (None, text),
    ]
    docs_df = make_documents(spark, rows)
    groups_df = find_near_duplicate_groups(docs_df)
    assert {
        doc_id: row["component_id"] for doc_id, row in collect_by_id(groups_df).items()
    } == {5: 5, 7: 5, 8: 8, 9: 9, 10: 9}
    assert sorted(collect_by_id(remove_near_duplicates(docs_df, groups_df))) == [
        5,
        8,
        9,
    ]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    fingerprints = {
        doc_id: reference_simhash(row["text"]) for doc_id, row in docs.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert edges and sorted(
        map(tuple, group_near_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)
