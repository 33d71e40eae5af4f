"""Test the sharded trie n-gram model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.llm.elias_fano import EliasFano, Trie, encode, build_trie_levels
from shelfcast.llm.ngram_model import NgramModel, NgramSettings, fit_and_score
from shelfcast.llm.queries import score_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_id,
    make_documents,
    generate_text,
)

END = None


class ReferenceNgramModel:
    """In-memory model with the same smoothing as ``NgramModel`` and, if ``step`` is set, the same quantisation."""

    def __init__(self, texts, options, step=None):
        self.options = options
        self.step = step
        self.ngrams = Counter()
        self.contexts = Counter()
        for text in texts:
            for word, contexts in self._positions(text):
                self.contexts.update(contexts)
                self.ngrams.update((context, word) for context in contexts)
        self.n_words = sum(not context for context, _ in self.ngrams)

    def _positions(self, text):
        tokens = [END, *ascii_words(text), END]
        for i in range(1, len(tokens)):
            yield tokens[i], [
                tuple(tokens[i - n : i]) for n in range(min(self.options.order, i + 1))
            ]

    def score(self, text):
        max_weight = self.options.max_weight
        prior = self.options.prior
        totals = np.zeros(4)
        for word, contexts in self._positions(text):
            prob = unigram_prob = (self.ngrams[(), word] + 0.5) / (
                self.contexts[()] + 0.5 * (self.n_words + 1)
            )
            for context in contexts[1:]:
                weighted_prob = (
                    max_weight
                    * self.ngrams[context, word]
                    / (self.contexts[context] + prior)
                )
                weight = self.contexts[context] / (self.contexts[context] + prior)
                if self.step and weighted_prob:
                    weighted_prob = 10 ** (
                        self.step * round(math.log10(weighted_prob) / self.step)
                    )
                if self.step and len(context) > 1:
                    weight = (
                        round(
                            255
                            * self.contexts[context]
                            / (self.contexts[context] + prior)
                        )
                        / 255
                    )
                prob = weighted_prob + (1 - max_weight * weight) * prob
            totals += (
                1,
                self.ngrams[(), word] > 0,
                math.log10(unigram_prob),
                math.log10(min(prob, 1)),
            )
        return totals.tolist()


def extract_metrics(row):
    return [row[name] for name in ("n_tokens", "n_known", "base_score", "score")]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_supports_indexing_and_successor_queries(gaps, extra_targets):
    values = np.cumsum(gaps)
    sequence = EliasFano(encode(values))
    targets = np.array([*values, *(values + 1), *extra_targets])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == values.searchsorted(targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 1000 * 2**10, 1000))
    assert 8 * encode(values).nbytes < 1000 * (10 + 2.6)


def test_trie_finds_child_only_under_its_parent():
    levels = build_trie_levels(np.array([[1, 2], [1, 5], [3, 1], [3, 2]]).T)
    trie = Trie(
        {
            name: array
            for sequences, _, _ in levels
            for name, array in sequences.items()
        },
        2,
    )
    *_, leaves = trie.walk(
        np.array([[1, 5], [1, 6], [1, 7], [2, 2], [3, 0], [3, 1], [3, 2], [9, 9]]).T
    )
    assert leaves.tolist() == [2, 0, 0, 0, 0, 3, 4, 0]


@pytest.mark.parametrize(("order", "fan_out"), [(2, 256), (3, 2), (4, 256)])
def test_scores_match_reference_across_shards(spark, order, fan_out):
    skewed_text = " ".join(f"of the {word}" for word in generate_text(99, 1500).split())
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(seed % 30, 5 * seed) for seed in range(40)],
        skewed_text,
        skewed_text.upper(),
    ]
    options = NgramSettings(
        order=order, tokens_per_shard=1000, block_bytes=5000, fan_out=fan_out
    )
    model, scores_df = fit_and_score(
        make_documents(spark, enumerate(texts)), col("doc_id") % 3 > 0, settings=options
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    quantised = ReferenceNgramModel(train_texts, options, model.quantisation_step)
    exact = ReferenceNgramModel(train_texts, options)
    assert model.n_shards > 5 and [count for _, count in model.split_pairs] == [
        exact.ngrams[("of",), "the"]
    ]
    assert (model.vocabulary.n_tokens, model.vocabulary.n_words) == (
        exact.contexts[()],
        exact.n_words,
    )
    rows = collect_by_id(scores_df)
    for doc_id, text in enumerate(texts):
        assert extract_metrics(rows[doc_id]) == pytest.approx(
            quantised.score(text), rel=1e-9
        )
        assert (
            abs(rows[doc_id]["score"] - exact.score(text)[3])
            < 0.01 * rows[doc_id]["n_tokens"]
        )


def test_saved_model_scores_unseen_and_duplicate_rows(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    texts = [generate_text(seed, 60) for seed in range(10)]
    model = NgramModel.fit(make_documents(spark, enumerate(texts)), model_dir)
    docs_df = make_documents(
        spark, [(1, texts[0]), (1, texts[0]), (2, "never seen"), (None, texts[1])]
    )
    scores_df = NgramModel.load(spark, model_dir).score(docs_df)
    reference = ReferenceNgramModel(texts, model.settings, model.quantisation_step)
    expected = [
        pytest.approx(reference.score(text))
        for text in (texts[0], texts[0], "never seen")
    ]
    assert [
        extract_metrics(row) for row in scores_df.orderBy("doc_id").collect()
    ] == expected
    assert_same_rows(scores_df, model.score(docs_df.coalesce(1)))
    with pytest.raises(FileExistsError):
        NgramModel.fit(docs_df, model_dir)


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores_df = fit_and_score(
        make_documents(spark, [(1, "a b")]), lit(None).cast("boolean")
    )
    assert extract_metrics(scores_df.first()) == [3, 0, 0, 0]
    assert fit_and_score(make_documents(spark, []), lit(True))[1].collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_sample_dir):
    rows = collect_by_id(score_documents(spark, larger_sample_dir)).values()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        for row in rows
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
