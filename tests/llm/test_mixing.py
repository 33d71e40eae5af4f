"""Test mixing targets against iterative redistribution, and that pivotal rounding preserves totals and probabilities."""

import random
from collections import Counter, defaultdict

import numpy as np
from pytest import approx

from shelfcast.llm.mixing import apply_mix, plan_mix
from shelfcast.llm.queries import training_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_words, collect_by_id, make_documents


def reference_mixing_targets(sizes, weights, volume, max_copies):
    targets, remaining = {}, volume * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in pending_sources)
        capped = {
            s: max_copies * sizes[s]
            for s in pending_sources
            if weights[s] * scale > max_copies * sizes[s]
        }
        targets |= capped or {
            source: weights[source] * scale for source in pending_sources
        }
        remaining -= sum(capped.values())
    return targets


def weights(spark, **by_source):
    return spark.createDataFrame(
        list(by_source.items()), "source string, weight double"
    )


def test_training_mix_targets_and_totals_match_reference(spark):
    rng = random.Random(0)
    sources = ["hot"] * 10 + ["b", "b", "b", "Z", "é", "\uffff", "😀", "", None, None]
    texts = [
        *EDGE_CASE_TEXTS,
        *["w " * rng.randint(1, 90) for _ in range(1200)],
        "long " * 5000,
    ]
    rows = [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ] + [(-1, "", None, "wordless")]
    plan = collect_by_id(training_mix(make_documents(spark, rows)))
    assert plan == collect_by_id(
        training_mix(make_documents(spark, rows[::-1], n_partitions=5))
    )
    rows_by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        assert plan[doc_id]["size"] == len(ascii_words(text))
        rows_by_source[source].append(plan[doc_id])
    sorted_sources = [
        *sorted(source for source in rows_by_source if source is not None),
        None,
    ]
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_mixing_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, source_rows in rows_by_source.items():
        assert [*{(row["source_size"], row["target"]) for row in source_rows}] == [
            (sizes[source], approx(targets[source]))
        ]
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )


def test_multilevel_rounding_preserves_total_and_inclusion_probabilities(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, "w " * (1 + 9 * (doc_id % 2)), None, "a") for doc_id in range(6000)],
    )
    plan = (
        plan_mix(docs_df, weights(spark, a=1.0), volume=1.3, fan_in=8)
        .toArrow()
        .to_pandas()
    )
    assert abs(plan["taken"].sum() - 1.3 * 33_000) <= 5
    np.testing.assert_allclose(plan.groupby("size")["copies"].mean(), 1.3, atol=0.03)


def test_different_seeds_sample_different_documents(spark):
    docs_df = make_documents(spark, [(doc_id, "w", None, "a") for doc_id in range(100)])
    samples = [
        set(
            collect_by_id(
                plan_mix(docs_df, weights(spark, a=1.0), 0.5, seed=seed).where(
                    "copies = 1"
                )
            )
        )
        for seed in (1, 2)
    ]
    assert len(samples[0]) == len(samples[1]) == 50 and samples[0] != samples[1]


def test_mix_upsamples_documents_and_skips_unweighted_sources(spark):
    rows = [
        (1, "a b", None, "a"),
        (1, "a b", None, "a"),
        (2, "c d", None, "b"),
        (3, None, None, "a"),
    ]
    docs_df = make_documents(
        spark, [*rows, (4, "e f", None, "c"), (None, "x", None, "a")]
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, weights(spark, a=1.0, c=0.0), volume=5, max_copies=3)
    )
    assert mixed_df.columns == docs_df.columns and Counter(
        row["doc_id"] for row in mixed_df.collect()
    ) == {1: 3}


def test_empty_input_returns_no_rows(spark):
    assert training_mix(make_documents(spark, [])).collect() == []
