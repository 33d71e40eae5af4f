"""Tests that token shards round-trip the token IDs produced by encoding each full text."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import tokenizing
from shelfcast.llm.pair_grammar import PairGrammar
from shelfcast.llm.queries import TOKENIZER_FILE, tokenize_documents
from shelfcast.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

PIECES = [
    *"aB9'.,!-<|> \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u0301\u0338éΣİ語😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 5), max_size=4), st.integers(1, 200)),
        max_size=20,
    ),
    st.data(),
)
def test_grammar_round_trips_any_input_slice(repeats, data):
    ids = np.array(
        [token for pattern, count in repeats for token in pattern * count], np.uint32
    )
    grammar = PairGrammar.compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_track_expanded_lengths():
    grammar = PairGrammar.compress(np.tile(np.arange(100, 164, dtype=np.uint32), 500))
    n_terminals = len(grammar.terminals)
    assert len(grammar.sequence) < 100 and grammar.lengths.max() > 64
    assert (
        grammar.lengths[n_terminals:]
        == grammar.lengths[grammar.left] + grammar.lengths[grammar.right]
    ).all()


def test_grammar_supports_vocabulary_beyond_uint16_range():
    ids = np.tile(
        np.random.default_rng(0).permutation(200_000)[:70_000].astype(np.uint32), 6
    )
    grammar = PairGrammar.compress(ids)
    assert len(grammar.sequence) < len(ids) // 4
    assert np.array_equal(grammar.expand(69_990, 300_001), ids[69_990:300_001])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 3000)
    rng = random.Random(0)
    tokenizer = tokenizing.BlockTokenizer(tokenizer_file(name))
    for _ in range(6):
        texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(500)]
        ids, lengths = tokenizer.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == reference_encode(texts, name)
    assert tokenizer.encode(pa.array(["", ""]))[1].tolist() == [0, 0]
    assert tokenizer._works_by_word == (name == TOKENIZER_FILE)


def test_shards_contain_all_rows_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed % 7, 300) for seed in range(30)],
        generate_text(1, 30_000),
    ]
    rows = [(7 * i % 41 - 5, text) for i, text in enumerate(texts)] + [
        (3, "twice"),
        (3, "twice"),
    ]
    output_dir = str(tmp_path / "tokens")
    docs = make_documents(spark, [*rows, (None, "no id")])
    manifest = (
        write_token_shards(docs, output_dir, tokenizer_file(), 2, shard_text_bytes=4000)
        .orderBy("start")
        .collect()
    )
    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected = [[*ids, 2] for ids in reference_encode(text for _, text in rows)]
    written = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert [(row["doc_id"], row["ids"]) for row in written] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row["start"] + row["n_tokens"] for row in written] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()

    largest = max(manifest, key=lambda entry: entry["n_tokens"])
    shard = TokenShard(f"{output_dir}/{largest['file']}")
    expected_tokens = np.concatenate(expected)[largest["start"] :]
    assert len(manifest) > 5 and largest["n_bytes"] < 1.5 * largest["n_tokens"]
    assert (
        shard.tokens(20_001, 20_100).tolist() == expected_tokens[20_001:20_100].tolist()
    )
    assert shard.document(0).tolist() == expected_tokens[: shard.bounds[1]].tolist()
    with pytest.raises(IndexError):
        shard.tokens(0, largest["n_tokens"] + 1)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, tokenizer_file(), 2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(
            make_documents(spark, []), str(tmp_path), tokenizer_file(), 2
        ).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_tokenize_documents_returns_offsets_and_checksums(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected, offset = [], 0
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(), reference_encode(table["text"].to_pylist())
    ):
        expected.append(
            (
                doc_id,
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        offset += len(ids) + 1
    assert (
        sorted(map(tuple, tokenize_documents(spark, sample_dir).collect())) == expected
    )
