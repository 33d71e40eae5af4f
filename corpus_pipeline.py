"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the document columns. Rows with a null ``doc_id`` are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.llm.decontamination import find_contamination, remove_contaminated
from shelfcast.llm.language_id import UNDETERMINED, LanguageClassifier
from shelfcast.llm.mixing import apply_mix
from shelfcast.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    token_checksums,
    training_mix,
)
from shelfcast.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from shelfcast.llm.support.corpus import DOCUMENT_COLUMNS, read_documents, read_table
from shelfcast.llm.token_shards import require_no_existing_shards
from shelfcast.session import session_builder
from shelfcast.storage.workspace import scratch_folder, stored

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep documents scoring at least ``MIN_LANGUAGE_SCORE``.

    Texts that are null or have no letters are dropped, as are all rows if none is labelled. Duplicate rows are kept.
    """
    docs = _select_documents(docs)
    scored = LanguageClassifier.fit(docs).predict(docs)
    return _select_documents(
        scored.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Texts without words form one group."""
    docs = _select_documents(docs)
    return remove_near_duplicates(
        docs, find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item from ``sf_dir``. Empty texts and duplicates are kept."""
    docs = _select_documents(docs)
    return remove_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Texts without words are dropped."""
    docs = _select_documents(docs)
    return apply_mix(docs, training_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write token shards to ``folder`` or the shared folder, and return the location and checksum of each row and copy."""
    return token_checksums(docs, folder)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("source_mixing", resample_by_source),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def write_training_set(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but write the token shards to ``folder``, which must not already contain shards."""
    require_no_existing_shards(spark, folder)
    return _run_stages(
        spark,
        sf_dir,
        [*STAGES[:-1], ("token_output", partial(write_tokens, folder=folder))],
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, on the given session or a new one."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder with the documents and the benchmark",
    )
    parser.add_argument(
        "--out", required=True, metavar="PATH", help="folder for the token shards"
    )
    options = parser.parse_args(argv)
    checksums = write_training_set(
        spark or session_builder("corpus-pipeline").getOrCreate(),
        options.data,
        options.out,
    )
    n_rows, n_tokens = checksums.agg(count("*"), F.sum("n_tokens")).first()
    print(f"Wrote {n_rows} documents with {n_tokens or 0} tokens to {options.out}")


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable]],
    folder: str | None = None,
) -> DataFrame:
    """Materialize each stage's output and then delete its input, so at most two copies of the corpus are stored."""
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (name, stage) = stages
    with scratch_folder(spark, f"before-{name}") as scratch_dir:
        return stored(
            stage(
                spark, _run_stages(spark, sf_dir, upstream_stages, scratch_dir), sf_dir
            ),
            folder,
        )


def _select_documents(df: DataFrame) -> DataFrame:
    return df.filter(col("doc_id").isNotNull()).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
