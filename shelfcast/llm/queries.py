"""Entry points that run each corpus operator with production settings on the full tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfcast.llm.decontamination import contamination_report, find_contamination
from shelfcast.llm.language_id import LanguageClassifier
from shelfcast.llm.mixing import assign_cyclic_weights, plan_mix
from shelfcast.llm.ngram_model import fit_and_score
from shelfcast.llm.permutation_index import PermutationIndex
from shelfcast.llm.repeated_text import remove_repeated_text
from shelfcast.llm.secret_scan import RULES, scan_secrets
from shelfcast.llm.simhash import find_near_duplicate_groups
from shelfcast.llm.similar_lines import remove_similar_lines
from shelfcast.llm.support.corpus import read_documents, read_table
from shelfcast.llm.token_shards import read_token_shards, write_token_shards
from shelfcast.storage.workspace import unique_folder_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's rule-based secret matches and list all detected spans as ``kind:start:end``.

    ``base_sha256`` hashes only the rule-based spans, so it is unaffected by changes to the entropy thresholds.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split."""
    model, scores = fit_and_score(
        read_documents(spark, sf_dir), ~_is_held_out(n_folds=5, fold=1)
    )
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and return per-document checksums."""
    return token_checksums(read_table(spark, sf_dir, "documents"))


def token_checksums(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids.

    ``folder`` defaults to a new folder in the shared workspace. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    folder = folder or unique_folder_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(docs, folder, tokenizer_file, END_OF_DOCUMENT)
    tokens_df = read_token_shards(docs.sparkSession, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def dedup_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and 50-word passages, keeping the first occurrence of each."""
    return remove_repeated_text(read_documents(spark, sf_dir))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents with a classifier trained on a 75% split."""
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", "lang", _is_held_out(4, 2).alias("held_out")
    )
    classifier = LanguageClassifier.fit(docs.filter("NOT held_out"))
    return classifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 approximate nearest neighbours of every 100th ``vec_id``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 25% of an item's words."""
    docs = read_documents(spark, sf_dir)
    return contamination_report(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def dedup_similar_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep one line per cluster of lines that are identical or within an edit distance of 3."""
    return remove_similar_lines(read_documents(spark, sf_dir))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = training_mix(read_documents(spark, sf_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, with at most two copies of each document."""
    weights = assign_cyclic_weights(
        docs.filter(col("doc_id").isNotNull()), SOURCE_WEIGHTS
    )
    return plan_mix(docs, weights, MIX_VOLUME, MAX_COPIES)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
