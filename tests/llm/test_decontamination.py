"""Test contamination detection against brute-force edit distances for every document and benchmark item."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.decontamination import (
    contamination_report,
    find_contamination,
    remove_contaminated,
)
from shelfcast.llm.edit_distance import find_best_match
from shelfcast.llm.queries import find_benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    edit_distance,
    apply_random_edits,
    lowercase_word_spans,
    generate_text,
)


def words(text):
    return [word for word, _, _ in lowercase_word_spans(text)]


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


@settings(max_examples=400, deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_best_match_has_minimum_edit_distance(pattern, text):
    distance, start, end = find_best_match(pattern, text)
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )


@pytest.mark.parametrize("chars_per_pass", [10**6, 300])
def test_leaks_match_brute_force(spark, chars_per_pass):
    rng = random.Random(0)
    items = [generate_text(seed, 5 + 2 * seed, n_kinds=12) for seed in range(12)]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(100, 170):
        leaked_words = apply_random_edits(
            rng.choice(items).split(), rng.randint(0, 8), ["😀é", "x"], rng
        )
        padding = generate_text(seed, rng.choice([0, 20]), n_kinds=12)
        texts.append(
            f"{padding} {rng.choice([' ', ',  ', chr(10)]).join(leaked_words).upper()} {padding}"
        )
    leaks_df = find_contamination(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(items)),
        0.25,
        5,
        chars_per_pass,
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := edit_distance(words(item), words(text), anywhere=True))
        <= len(words(item)) // 4
    ]
    leaks = sorted(map(tuple, leaks_df.collect()))
    assert 20 < len(expected) < 70 and [leak[:3] for leak in leaks] == expected
    for doc_id, item_id, distance, start, end in leaks:
        assert (
            edit_distance(words(items[item_id]), words(texts[doc_id][start:end]))
            == distance
        )


def test_handles_edge_case_items_long_texts_and_duplicate_rows(spark):
    item = "which of these is the largest planet"
    padding = generate_text(0, 200_000)
    benchmark_df = make_benchmark(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "the"), (None, "a b c d e f")],
    )
    contaminated_text = f"{padding} {item}? {item}"
    docs_df = make_documents(
        spark,
        [
            (1, contaminated_text),
            (1, contaminated_text),
            (2, "the a b c d e f"),
            (3, None),
            (None, item),
        ],
    )
    leaks_df = find_contamination(docs_df, benchmark_df)
    report = collect_by_id(contamination_report(docs_df, leaks_df))
    assert {doc_id: row["n_items"] for doc_id, row in report.items()} == {
        1: 1,
        2: 0,
        3: 0,
    }
    start = len(padding) + 1
    assert report[1]["leaks"] == [
        {"start": start, "end": start + len(item), "item_id": 1, "distance": 0}
    ]
    assert sorted(collect_by_id(remove_contaminated(docs_df, leaks_df))) == [2, 3]
    assert (
        find_contamination(docs_df, make_benchmark(spark, [])).collect()
        == find_contamination(make_documents(spark, []), benchmark_df).collect()
        == []
    )


def test_short_items_require_exact_match(spark):
    benchmark_df = make_benchmark(spark, [(1, "Who first wrote Hamlet?"), (2, "7 x 8")])
    texts = [
        "Quiz: WHO first wrote Hamlet, and when",
        "who first read Hamlet",
        "a 7 x 8 room\n7 x 8?\nso",
        "7 x 8 m",
    ]
    docs_df = make_documents(spark, enumerate([*texts, "7 x 8"]))
    leaks_df = find_contamination(docs_df, benchmark_df)
    assert sorted(map(tuple, leaks_df.collect())) == [
        (0, 1, 0, 6, 28),
        (2, 2, 0, 13, 18),
        (4, 2, 0, 0, 5),
    ]
    assert sorted(collect_by_id(remove_contaminated(docs_df, leaks_df))) == [1, 3]


def test_finds_cjk_items_in_unsegmented_text(spark):
    long_item = "太阳系中体积最大的行星是哪一颗行星"
    short_item = "日本の首都はどこ"
    texts = [
        f"请问{long_item}呢",
        f"x {long_item.replace('大', '小')}",
        f"さて{short_item}ですか",
        short_item.replace("首", "古"),
        "行星",
    ]
    leaks_df = find_contamination(
        make_documents(spark, enumerate(texts), 1),
        make_benchmark(spark, [(1, long_item), (2, short_item)]),
    )
    assert sorted(map(tuple, leaks_df.collect())) == [
        (0, 1, 0, 2, 19),
        (1, 1, 1, 2, 19),
        (2, 2, 0, 2, 10),
    ]


def test_query_flags_only_documents_containing_benchmark_items(
    spark, larger_sample_dir
):
    benchmark_rows = spark.read.parquet(
        f"{larger_sample_dir}/benchmark.parquet"
    ).collect()
    items = [" ".join(words(row["text"])) for row in benchmark_rows]
    docs = collect_by_id(spark.read.parquet(f"{larger_sample_dir}/documents.parquet"))
    normalised = {doc_id: " ".join(words(row["text"])) for doc_id, row in docs.items()}
    flags = {
        doc_id: row["contaminated"]
        for doc_id, row in collect_by_id(
            find_benchmark_leaks(spark, larger_sample_dir)
        ).items()
    }
    assert any(flags.values()) and flags == {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalised.items()
    }
