"""Test that each pipeline stage takes effect on both typical and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.support.corpus import DOCUMENT_COLUMNS
from shelfcast.llm.token_shards import read_token_shards
from shelfcast.storage.workspace import list_folder, shared_folder, stored
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_TEXT = generate_text(500, 20)
CLEAN_DOCUMENTS = [
    (
        doc_id,
        generate_text(doc_id, 80, *(["qrstuvwxyz"] if doc_id % 2 else [])),
        "xy"[doc_id % 2],
        f"source{doc_id % 3}",
    )
    for doc_id in range(60)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    bad_texts = [
        "1 2 3",
        None,
        CLEAN_DOCUMENTS[0][1].upper(),
        f"{generate_text(7, 9)} {BENCHMARK_TEXT}",
    ]
    bad_rows = [(doc_id, text, "x") for doc_id, text in enumerate(bad_texts, 100)]
    make_documents(
        spark, [*CLEAN_DOCUMENTS, *bad_rows, (104, generate_text(104, 80), None)]
    ).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def ids(rows):
    return Counter(row["doc_id"] for row in rows.select("doc_id").collect())


def test_each_stage_consumes_previous_stage_output(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for stage in STAGES.values():
        results.append(stored(stage(spark, results[-1], folder)))
    raw, identified, deduplicated, decontaminated, mixed, written = map(ids, results)
    assert [
        sorted(a - b)
        for a, b in [
            (raw, identified),
            (identified, deduplicated),
            (deduplicated, decontaminated),
        ]
    ] == [
        [100, 101],
        [102],
        [103],
    ]
    assert (
        results[4].distinct().exceptAll(results[0].select(*DOCUMENT_COLUMNS)).isEmpty()
    )
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and abs(mixed.total() - 1.5 * len(decontaminated)) <= 2
    )
    assert written == mixed and all(
        tuple(df.columns) == DOCUMENT_COLUMNS for df in results[1:-1]
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), results[-1])


def test_cli_writes_shards_and_cleans_up_intermediate_text(
    spark, folder, tmp_path, capsys
):
    shared_dir = shared_folder(spark)
    args = ["--data", folder, "--out", str(tmp_path)]
    entries_before = set(list_folder(spark, shared_dir))
    corpus_pipeline.main(args, spark)
    written = ids(read_token_shards(spark, str(tmp_path)))
    assert written and f"Wrote {written.total()} documents" in capsys.readouterr().out
    leftover_schemas = [
        spark.read.parquet(f"{shared_dir}/{name}").columns
        for name in set(list_folder(spark, shared_dir)) - entries_before
    ]
    assert len(leftover_schemas) <= len(STAGES) and not any(
        "text" in columns for columns in leftover_schemas
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(["--data", "never opened", *args[2:]], spark)


@pytest.mark.parametrize(
    ("name", "null_text", "repeated_row"),
    [
        ("language_id", {0}, {2}),
        ("simhash_near_dedup", {1}, {1}),
        ("benchmark_decontamination", {1}, {2}),
        ("source_mixing", {0}, {1, 2}),
        ("token_output", {1}, {2}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, null_text, repeated_row
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (300, generate_text(300, 50_000)),
        (None, CLEAN_DOCUMENTS[1][1]),
        CLEAN_DOCUMENTS[0],
    ]
    id_counts = ids(
        STAGES[name](
            spark, make_documents(spark, [*CLEAN_DOCUMENTS, *edge_case_rows]), folder
        )
    )
    assert (
        id_counts[200] in null_text
        and id_counts[0] in repeated_row
        and id_counts[300]
        and None not in id_counts
    )
    assert STAGES[name](spark, make_documents(spark, []), folder).collect() == []
