"""Tests for the line similarity join against brute-force pairwise edit distances."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import similar_lines as line_join
from shelfcast.llm.edit_distance import banded_distance
from shelfcast.llm.similar_lines import (
    LineSettings,
    remove_similar_lines,
    similar_lines,
)
from shelfcast.llm.support.text import code_points
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    edit_distance,
    apply_random_edits,
    generate_text,
    reference_connected_components,
)


@settings(max_examples=600, deadline=None)
@given(
    st.text("ab😀", max_size=25),
    st.integers(0, 7),
    st.integers(0, 5),
    st.randoms(use_true_random=True),
)
def test_banded_distance_matches_edit_distance_up_to_limit(text, n_edits, limit, rng):
    edited = "".join(apply_random_edits(text, n_edits, "ab😀", rng))
    assert banded_distance(code_points(text), code_points(edited), limit) == min(
        edit_distance(text, edited), limit + 1
    )


@pytest.mark.parametrize(
    "options",
    [
        LineSettings(),
        LineSettings(
            max_edits=2, min_similarity=0, entries_per_shard=500, lines_per_tile=4
        ),
    ],
    ids=["default", "tiled"],
)
def test_links_and_components_match_brute_force(spark, options):
    rng = random.Random(options.max_edits)
    base_lines = (
        [generate_text(seed, 1 + seed % 6) for seed in range(12)]
        + [generate_text(50, 6)] * 6
        + ["a" * 20]
    )
    variants = [
        "".join(
            apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), "abé😀 ", rng)
        )
        for _ in range(240)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(variants[start : start + 6]) for start in range(0, 240, 6)],
    ]
    lines_by_position = {
        (doc_id, match.start()): match[0].strip()
        for doc_id, text in enumerate(texts)
        for match in re.finditer(r"[^\n]+", text or "")
        if match[0].strip()
    }
    first_positions = {
        line: position for position, line in reversed(lines_by_position.items())
    }
    expected = {
        (*sorted([first_positions[a], first_positions[b]]), distance)
        for a, b in combinations(first_positions, 2)
        if abs(len(a) - len(b)) <= options.max_edits
        and (distance := edit_distance(a, b)) <= options.max_edits
        and 1 - distance / max(len(a), len(b)) >= options.min_similarity - 1e-9
    }
    lines_df, links_df = similar_lines(make_documents(spark, enumerate(texts)), options)
    assert len(expected) > 100
    assert sorted(
        (tuple(a), tuple(b), distance) for a, b, distance in links_df.collect()
    ) == sorted(expected)
    components = reference_connected_components(
        first_positions.values(), [link[:2] for link in expected]
    )
    degrees = Counter(position for link in expected for position in link[:2])
    assert {
        (row["doc_id"], row["start"]): (tuple(row["kept"]), row["n_links"])
        for row in lines_df.collect()
    } == {
        position: (components[first_positions[line]], degrees[first_positions[line]])
        for position, line in lines_by_position.items()
    }


def test_keeps_only_earliest_line_per_component(spark):
    long_line = generate_text(0, 20_000)
    rows = [
        (1, f"the quick brown fox\n\ncat\n{long_line}"),
        (2, "cut\n  the quack brown fix \r\n\nown line"),
        (2, "cut\n  the quack brown fix \r\n\nown line"),
        (3, f"#{long_line[:-1]}#\ncat"),
        (4, None),
        (None, "own line"),
    ]
    cleaned = collect_by_id(remove_similar_lines(make_documents(spark, rows)))
    assert {doc_id: row["text"] for doc_id, row in cleaned.items()} == {
        1: rows[0][1],
        2: "cut\n\nown line",
        3: "",
        4: "",
    }
    assert cleaned[2]["removed"] == [
        {"start": 4, "end": 28, "kept_doc_id": 1, "kept_start": 0}
    ]
    assert [
        (row["n_lines"], row["n_links"], row["n_removed"])
        for _, row in sorted(cleaned.items())
    ] == [
        (3, 2, 0),
        (3, 1, 1),
        (2, 1, 2),
        (0, 0, 0),
    ]


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    max_group_sizes = []
    original_verify = line_join._verify
    texts = [
        f"{'the same long beginning ' * 3}{rng.getrandbits(160):040x}"
        for _ in range(3000)
    ]

    def verify_spy(buckets, options):
        max_group_sizes.append(buckets.agg(F.max("group_size")).first()[0])
        return original_verify(buckets, options)

    monkeypatch.setattr(line_join, "_verify", verify_spy)
    docs = make_documents(spark, enumerate([*texts, texts[7][:-2] + "xy"]))
    assert similar_lines(docs, LineSettings(lines_per_tile=100))[1].collect() == [
        ((7, 0), (3000, 0), 2)
    ]
    assert max_group_sizes[0] < 1000


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents(spark, [])).collect() == []
