"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import unicodedata
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\n\na\n",
    "İstanbul ΟΔΟΣ ß 😀 e\u0301 \u00a0 語語",
    "nul\x00here",
    "12 34",
]

# Column names that the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = (
    "_salt anchor block component_id copies count digest_high end fingerprint first group_size kept key label "
    "lang_pred learn line node part place rank rate removed row score secrets shard size source_key start target word"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build documents from ``(doc_id, text)`` and optionally ``lang`` and ``source``, with clashing columns added."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop", n_kinds: int = 400
) -> str:
    """Generate text with Zipf-like word frequencies from a vocabulary of ``n_kinds`` random words."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 7)))
        for _ in range(n_kinds)
    ]
    return " ".join(
        text_rng.choices(
            vocabulary, [1 / (rank + 3) for rank in range(n_kinds)], k=n_words
        )
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def lowercase_word_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(word, start, end)`` for each run of letters, marks and digits, with the word lowercased."""
    normalised = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in text or ""
    )
    return [(match[0], *match.span()) for match in re.finditer("[^ ]+", normalised)]


def edit_distance(source: Sequence, target: Sequence, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance; with ``anywhere``, ``source`` may match any substring of ``target``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_symbol in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_symbol in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_symbol != target_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    items: Sequence, n_edits: int, choices: Sequence, rng: random.Random
) -> list:
    """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[position : position + n_deleted] = rng.choices(choices, k=n_inserted)
    return items


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
